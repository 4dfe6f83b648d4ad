"""Language identification of mixed-language text by Viterbi decoding over words.

A word's script narrows down the languages it may belong to.  For these, the
word's character trigrams give a score.  The best path through all words of a
text, where each change of language costs ``SWITCH``, labels it in spans.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.batches import add_columns, fold_of, texts
from quarry.llm.pretokens import LETTER, character_classes
from quarry.session import table

#: First code points of the scripts told apart; each reaches to the next.  Unlisted letters count as the script before.
SCRIPTS = {
    "latin": 0x0041, "greek": 0x0370, "cyrillic": 0x0400, "armenian": 0x0530, "hebrew": 0x0590, "arabic": 0x0600,
    "indic": 0x0900, "thai": 0x0E00, "tibetan": 0x0F00, "georgian": 0x10A0, "hangul jamo": 0x1100, "ethiopic": 0x1200,
    "khmer": 0x1780, "latin extended": 0x1E00, "greek extended": 0x1F00, "kana": 0x3040, "han": 0x3400, "hangul": 0xAC00,
    "forms": 0xD7B0, "han extended": 0x20000,
}
_FIRST = np.array(list(SCRIPTS.values()))
#: Trigram counters, cost of a change of language in nats, and least share of a script's letters for a candidate.
BUCKETS, SWITCH, CANDIDATE = 1 << 16, 12.0, 1e-3
#: Words decoded at once.
LOT_CHARACTERS = 16_000_000


def _letters(points: np.ndarray) -> np.ndarray:
    """Script number of each code point, counted from 1; 0 if it is no letter."""
    return np.where(character_classes()[points] == LETTER, np.maximum(np.searchsorted(_FIRST, points, "right"), 1), 0)


def _trigrams(points: np.ndarray) -> np.ndarray:
    """Counter of the trigram around each character but the first and last."""
    p = points.astype(np.uint64)
    mixed = (p[:-2] * np.uint64(0x9E3779B1) + p[1:-1]) * np.uint64(0x85EBCA77) + p[2:]
    return ((mixed * np.uint64(0xC2B2AE3D27D4EB4F)) >> np.uint64(48)).astype(np.int64)


def _points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "replace"), np.uint32).astype(np.int64)


@dataclass(frozen=True)
class Languages:
    """Names, log-probability of each trigram in each language, and the languages that use each script."""

    names: list[str]
    trigrams: np.ndarray
    allowed: np.ndarray


def learn(docs: DataFrame, text: str = "text", lang: str = "lang") -> Languages:
    """Counts the trigrams and scripts of all documents whose ``lang`` is not null."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = defaultdict(lambda: np.zeros(BUCKETS + len(SCRIPTS) + 1, np.int64))
        for batch in batches:
            by: dict[str, list[str]] = defaultdict(list)
            for t, name in zip(texts(batch, text), batch.column(batch.schema.get_field_index(lang)).to_pylist()):
                by[name].append(t.lower())
            for name, ts in by.items():
                points = _points(" " + " ".join(" ".join(ts).split()) + " ")
                script = _letters(points)
                totals[name][:BUCKETS] += np.bincount(_trigrams(points)[script[1:-1] > 0], minlength=BUCKETS)
                totals[name][BUCKETS:] += np.bincount(script, minlength=len(SCRIPTS) + 1)
        for name, total in totals.items():
            at = np.flatnonzero(total)
            yield pa.RecordBatch.from_pydict({"lang": [name] * len(at), "at": at, "n": total[at]})

    known = docs.where(F.col(lang).isNotNull()).select(text, lang)
    found = known.mapInArrow(count, "lang string, at bigint, n bigint").groupBy("lang", "at").agg(F.sum("n").alias("n")).toArrow()
    names = sorted(set(found["lang"].to_pylist()))
    place = {name: i for i, name in enumerate(names)}
    counts = np.zeros((len(names), BUCKETS + len(SCRIPTS) + 1))
    counts[[place[x] for x in found["lang"].to_pylist()], found["at"].to_numpy()] = found["n"].to_numpy()
    trigrams, scripts = counts[:, :BUCKETS] + 0.5, counts[:, BUCKETS:]
    share = scripts / np.maximum(scripts.sum(1, keepdims=True), 1)
    return Languages(names, np.log(trigrams / trigrams.sum(1, keepdims=True)).T.copy(), (share >= CANDIDATE).T.copy())


def _word_scores(words: list[str], languages: Languages) -> tuple[np.ndarray, np.ndarray]:
    """Score of each word in each language, and its number of letters."""
    points = _points(" " + " ".join(words) + " ")
    script, inner = _letters(points), np.arange(1, len(points) - 1)
    starts = np.concatenate(([0], np.cumsum([len(w) + 1 for w in words])[:-1]))
    used = script[inner] > 0
    scores = np.add.reduceat(np.where(used[:, None], languages.trigrams[_trigrams(points)], 0), starts)
    letters = np.add.reduceat(used.astype(np.int64), starts)
    allowed = languages.allowed[np.maximum.reduceat(script[inner], starts)]
    # Languages that do not use the word's script are out, unless none does: then the word tells nothing.
    scores = np.where(allowed, scores, scores.min(1, keepdims=True) - 2 * SWITCH)
    return np.where(allowed.any(1, keepdims=True) & (letters > 0)[:, None], scores, 0), letters


def _best_paths(scores: np.ndarray, words: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Language of every word, all texts side by side, the longest first.  ``words`` are rows of ``scores``."""
    order = np.argsort(-sizes, kind="stable")
    first, sizes = (np.cumsum(sizes) - sizes)[order], sizes[order]
    steps = int(sizes[0]) if len(sizes) else 0
    live = np.searchsorted(-sizes, -np.arange(steps), "left")  # texts longer than each position
    stay = np.ones((len(words), scores.shape[1]), bool)
    best = np.zeros(len(words), np.int16)
    value = np.zeros((len(sizes), scores.shape[1]))
    for t in range(steps):
        n = live[t]
        at, v = first[:n] + t, value[:n]
        if t:
            top = v.argmax(1)
            change = v[np.arange(n), top] - SWITCH
            best[at], stay[at] = top, v >= change[:, None]
            v = np.maximum(v, change[:, None])
        value[:n] = v + scores[words[at]]
    path = np.zeros(len(words), np.int16)
    state = value.argmax(1)
    for t in range(steps - 1, -1, -1):
        n = live[t]
        at = first[:n] + t
        path[at] = state[:n]
        state[:n] = np.where(stay[at, state[:n]], state[:n], best[at])
    return path


def identify(docs: DataFrame, languages: Languages, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Adds the language of each whole text.

    ``lang_pred`` is the one with most letters, ``score`` its share of the
    letters, and ``lang_spans`` holds language, first word and end word of each
    stretch.  Texts that are null or have no letter are ``und`` with score 0.
    """
    sent = docs.sparkSession.sparkContext.broadcast(languages)
    fields = "lang_pred string, score double, lang_spans array<struct<lang:string,start:bigint,end:bigint>>"

    def label(lot: list[str], known: Languages) -> Iterator[tuple[str, float, list]]:
        split = [t.lower().split() for t in lot]
        number = {w: i for i, w in enumerate(set(chain.from_iterable(split)))}
        if not number or not known.names:
            yield from (("und", 0.0, []) for _ in lot)
            return
        scores, letters = _word_scores(list(number), known)
        sizes = np.array([len(ws) for ws in split])
        words = np.fromiter(map(number.__getitem__, chain.from_iterable(split)), np.int64, int(sizes.sum()))
        path = _best_paths(scores, words, sizes)
        doc, many = np.repeat(np.arange(len(lot)), sizes), len(known.names)
        share = np.bincount(doc * many + path, letters[words], len(lot) * many).reshape(-1, many)
        cuts = np.flatnonzero((np.diff(path) != 0) & (np.diff(doc) == 0)) + 1
        ends = np.cumsum(sizes)
        for d, (own, a, b) in enumerate(zip(share, (ends - sizes).tolist(), ends.tolist())):
            if not own.any():
                yield "und", 0.0, []
                continue
            edges = [a, *cuts[np.searchsorted(cuts, a) : np.searchsorted(cuts, b)].tolist(), b]
            spans = [{"lang": known.names[path[x]], "start": x - a, "end": y - a} for x, y in zip(edges, edges[1:])]
            top = int(own.argmax())
            yield known.names[top], float(own[top] / own.sum()), spans

    def prepare():
        known = sent.value

        def compute(batch):
            whole, found, a, size = texts(batch, text), [], 0, 0
            for b, t in enumerate(whole, 1):
                size += len(t)
                if size >= LOT_CHARACTERS or b == len(whole):
                    found += label(whole[a:b], known)
                    a, size = b, 0
            return dict(zip(("lang_pred", "score", "lang_spans"), zip(*found))) if found else dict.fromkeys(("lang_pred", "score", "lang_spans"), [])

        return compute

    return add_columns(docs, fields, prepare, keep)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, from a model that has not seen one fold in five."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    languages = learn(docs.where(fold_of("doc_id", 5) != 0))
    found = identify(docs.select("doc_id", "text"), languages, keep=["doc_id"])
    return found.select("doc_id", (fold_of("doc_id", 5) == 0).alias("held_out"), "lang_pred", "score")
