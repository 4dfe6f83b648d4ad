"""Byte-level BPE: text to token ids and back, with the merges done by DuckDB.

Every task holds an in-memory DuckDB.  A recursive query keeps one row per
token position of each distinct piece (see :mod:`quarry.llm.pretokens`), joins
neighbouring tokens to the merge table, and contracts the leftmost pair of
lowest rank of every piece until no piece has a pair left.  Decoding joins ids
to their bytes and concatenates them with an ordered aggregate.  Both work on
distinct pieces only, and each Python worker remembers a bounded number of them.
"""

from __future__ import annotations

import base64
import hashlib
import os
from array import array

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.batches import add_columns, texts
from quarry.llm.parts import lots, replace_parts
from quarry.llm.pretokens import byte_starts
from quarry.session import table

#: Contractions of one piece per query, and token positions a query may go through.
ROUNDS, POSITIONS = 48, 1_500_000
#: Bytes of text or ids worked on at once.
LOT = 3_000_000

# State: round i, piece w, offset p and id t of a token, offset q and id u of the next one (-1: none), and the
# id r of their merge.  ``low`` packs the lowest r of a piece with its leftmost p and the left token's length.
ENCODE_SQL = f"""
WITH RECURSIVE tokens(i, w, p, t, q, u, r) AS (
  SELECT 0, w, p, t, q, u, id FROM start LEFT JOIN merges ON pair = (t << 32) + u
  UNION ALL
  (WITH lowest AS (
     SELECT w, min((r << 44) | (p << 10) | (q - p)) AS low FROM tokens WHERE r IS NOT NULL GROUP BY w
   ), chosen AS (
     SELECT lowest.w, low >> 44 AS id, (low >> 10) & 17179869183 AS l, y.p AS r, y.q AS after, y.u AS following
     FROM lowest JOIN tokens y ON y.w = lowest.w AND y.p = ((low >> 10) & 17179869183) + (low & 1023)
   ), contracted AS (
     SELECT i + 1 AS i, s.w, s.p,
       CASE WHEN s.p = c.l THEN id ELSE s.t END AS t,
       CASE WHEN s.p = c.l THEN after ELSE s.q END AS q,
       CASE WHEN s.p = c.l THEN following WHEN s.q = c.l THEN id ELSE s.u END AS u,
       s.p = c.l OR s.q = c.l AS changed, s.r
     FROM tokens s JOIN chosen c ON s.w = c.w
     WHERE s.p <> c.r AND s.i < {ROUNDS}
   )
   SELECT i, w, p, t, q, u, CASE WHEN changed THEN m.id ELSE r END
   FROM contracted LEFT JOIN merges m ON m.pair = CASE WHEN changed AND u >= 0 THEN (t << 32) + u END)
)
SELECT w, p, t, q, u, r FROM tokens JOIN (SELECT w, max(i) AS i FROM tokens GROUP BY w) USING (w, i)
"""

DECODE_SQL = """
SELECT w, string_agg(bytes, '' ORDER BY p) AS bytes FROM ids JOIN vocabulary ON id = t GROUP BY w ORDER BY w
"""


class Codec:
    """Encodes pieces and decodes runs of ids for one vocabulary of ``{token bytes: rank}``."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.encoded: dict[bytes, bytes] = {}
        self.decoded: dict[bytes, bytes] = {}
        self.byte_ids = np.array([ranks[bytes([b])] for b in range(256)], np.int64)
        self.spaced = np.zeros(max(ranks.values()) + 1, bool)
        self.spaced[[i for t, i in ranks.items() if t[:1] == b" "]] = True
        pairs, merged = array("q"), array("q")
        for t, i in ranks.items():
            for k in range(1, len(t)):
                if t[:k] in ranks and t[k:] in ranks:
                    pairs.append((ranks[t[:k]] << 32) + ranks[t[k:]])
                    merged.append(i)
        self.db = duckdb.connect(config={"threads": 1, "memory_limit": "500MB", "allocator_flush_threshold": "16MB"})
        self._store("merges", {"pair": np.frombuffer(pairs, np.int64), "id": np.frombuffer(merged, np.int64)})
        # Bytes stand as Latin-1 characters, which the ordered aggregate can join.
        self._store("vocabulary", {"id": list(ranks.values()), "bytes": [t.decode("latin-1") for t in ranks]})

    def _store(self, name: str, columns: dict[str, list | np.ndarray]) -> None:
        self.db.register("given", pa.table(columns))
        self.db.execute(f"CREATE TABLE {name} AS SELECT * FROM given")
        self.db.unregister("given")

    def encode(self, texts: list[str]) -> pa.Array:
        """Ids of each text, as little-endian unsigned 32-bit integers in a binary array."""
        raws = [t.encode("utf-8", "replace") for t in texts]
        return replace_parts(raws, [byte_starts(t) for t in texts], self.encoded, self._encode_pieces)

    def decode(self, packed: list[bytes]) -> pa.Array:
        """Bytes of each text from its packed ids.  A part runs from one token with a leading space to the next."""
        cuts = [np.flatnonzero(self.spaced[np.frombuffer(ids, "<u4")]) * 4 for ids in packed]
        starts = [np.concatenate(([0], c[c > 0])) if ids else c for ids, c in zip(packed, cuts)]
        return replace_parts(packed, starts, self.decoded, self._decode_runs)

    def _encode_pieces(self, pieces: list[bytes]) -> dict[bytes, bytes]:
        known = {p: self.ranks[p].to_bytes(4, "little") for p in pieces if p in self.ranks}
        merge = sorted((p for p in pieces if p not in known), key=len)
        for lot in lots(merge, lambda p: len(p) * min(len(p), ROUNDS), POSITIONS):
            known.update(zip(lot, self._merge(lot)))
        return known

    def _merge(self, pieces: list[bytes]) -> list[bytes]:
        sizes = np.fromiter(map(len, pieces), np.int64, len(pieces))
        w = np.repeat(np.arange(len(pieces)), sizes)
        p = np.arange(len(w)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        t = self.byte_ids[np.frombuffer(b"".join(pieces), np.uint8)]
        u = np.append(t[1:], -1)
        u[np.cumsum(sizes) - 1] = -1
        rows, done = {"w": w, "p": p, "t": t, "q": p + 1, "u": u}, []
        while len(rows["w"]):
            self.db.register("start", pa.table(rows))
            found = self.db.sql(ENCODE_SQL).to_arrow_table()
            out = {k: found[k].to_numpy() for k in "wptqu"}
            going = np.zeros(len(pieces), bool)  # pieces that still have a pair after the last round
            going[out["w"][found["r"].is_valid().to_numpy()]] = True
            more = going[out["w"]]
            done.append([out[k][~more] for k in "wpt"])
            rows = {k: v[more] for k, v in out.items()}
        w, p, t = (np.concatenate(x) for x in zip(*done))
        ids = t[np.lexsort((p, w))].astype("<u4").tobytes()
        ends = (np.cumsum(np.bincount(w, minlength=len(pieces))) * 4).tolist()
        return [ids[a:b] for a, b in zip([0, *ends], ends)]

    def _decode_runs(self, runs: list[bytes]) -> dict[bytes, bytes]:
        known = {}
        for lot in lots(runs, len, 8_000_000):
            sizes = np.fromiter(map(len, lot), np.int64, len(lot)) // 4
            t = np.frombuffer(b"".join(lot), "<u4").astype(np.int64)
            self.db.register("ids", pa.table({"w": np.repeat(np.arange(len(lot)), sizes), "p": np.arange(len(t)), "t": t}))
            found = self.db.sql(DECODE_SQL).to_arrow_table()["bytes"].to_pylist()
            known.update(zip(lot, (s.encode("latin-1") for s in found)))
        return known


def read_ranks(path: str) -> dict[bytes, int]:
    """``{token bytes: rank}`` from a file of base64 tokens and ranks, one pair a line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines) if token}


_codecs: dict[str, Codec] = {}


def codec(ranks: dict[bytes, int]) -> Codec:
    """This Python worker's codec for a vocabulary, kept from task to task."""
    key = hashlib.sha256(b"\n".join(ranks)).hexdigest()
    if key not in _codecs:
        _codecs.clear()
        _codecs[key] = Codec(ranks)
    return _codecs[key]


def encode(docs: DataFrame, ranks: Broadcast, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Adds ``token_ids`` (binary: little-endian unsigned 32-bit ids) and ``n_tokens`` of each whole text.

    No special tokens are added or recognised.  Null and empty texts have no
    tokens.  Rows are independent, so repeated rows give repeated results.
    """

    def prepare():
        coder = codec(ranks.value)

        def compute(batch):
            ids = coder.encode(texts(batch, text))
            return {"token_ids": ids, "n_tokens": pc.divide(pc.binary_length(ids), 4)}

        return compute

    return add_columns(docs, "token_ids binary, n_tokens bigint", prepare, keep, LOT)


def decode(encoded: DataFrame, ranks: Broadcast, ids: str = "token_ids", keep: list[str] | None = None) -> DataFrame:
    """Adds ``decoded`` (binary), the bytes that packed token ids stand for; null ids give no bytes."""

    def prepare():
        coder = codec(ranks.value)

        def compute(batch):
            packed = [b or b"" for b in batch.column(batch.schema.get_field_index(ids)).to_pylist()]
            return {"decoded": coder.decode(packed)}

        return compute

    return add_columns(encoded, "decoded binary", prepare, keep, LOT)


def ranks_of(spark: SparkSession, tokenizer_dir: str | None = None, name: str = "byte_bpe_50k.tiktoken") -> Broadcast:
    """The vocabulary file ``name`` of ``tokenizer_dir`` (default: the folder in ``TOKENIZER_DIR``), sent to all tasks."""
    return spark.sparkContext.broadcast(read_ranks(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)))


def round_trip(docs: DataFrame, ranks: Broadcast, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Adds what :func:`encode` and then :func:`decode` add, with one codec and one pass through Python."""

    def prepare():
        coder = codec(ranks.value)

        def compute(batch):
            ids = coder.encode(texts(batch, text))
            return {"token_ids": ids, "n_tokens": pc.divide(pc.binary_length(ids), 4), "decoded": coder.decode(ids.to_pylist())}

        return compute

    return add_columns(docs, "token_ids binary, n_tokens bigint, decoded binary", prepare, keep, LOT)


def document_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encodes every document, decodes its ids again, and returns the token count and digests of both."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    return round_trip(docs, ranks_of(spark), keep=["doc_id"]).select(
        "doc_id", "n_tokens",
        F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"),
    )
