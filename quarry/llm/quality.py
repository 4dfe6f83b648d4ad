"""Document quality by regularised quadratic discriminant analysis of text statistics.

Each class, good and poor, is a Gaussian over transformed statistics of a
document's bytes, words and lines.  Class covariances shrink towards the common
one and towards a multiple of the identity.  A document's score comes from the
difference of its two log-densities, worked out with Cholesky factors that are
computed once per model.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.batches import add_columns, fold_of, texts
from quarry.session import cut_lineage, table

N_STATISTICS = 13
_UPPER, _LOWER, _DIGIT = (np.isin(np.arange(256), list(r)) for r in (range(65, 91), range(97, 123), range(48, 58)))
_STOPS = np.isin(np.arange(256), list(b".,;:'\"-()"))
_SIGNS = np.isin(np.arange(256), [b for b in range(33, 127) if not chr(b).isalnum()]) & ~_STOPS
_CLASSES = np.stack([_UPPER, _LOWER, _DIGIT, _STOPS, _SIGNS, np.arange(256) > 127]).astype(np.float64)


def statistics(text: str) -> np.ndarray:
    """Statistics of a whole text, each on a scale where ordinary prose is roughly normal."""
    raw = text.encode("utf-8", "replace")
    words, lines = raw.split(), [line for line in raw.split(b"\n") if line.strip()]
    n, n_words, n_lines = len(raw) + 1, len(words) + 1, len(lines) + 1
    shares = _CLASSES @ np.bincount(np.frombuffer(raw, np.uint8), minlength=256) / n
    repeats = sum(map(eq, words, words[1:])) / n_words
    return np.array([
        np.log(n_words), np.log(n / n_words), len(set(words)) / n_words * np.log(n_words), np.log(0.01 + repeats),
        *np.log(0.01 + shares), np.log(0.05 + 1 - len(set(lines)) / n_lines), np.log(n_words / n_lines),
        np.log(0.01 + sum(len(w) == 1 for w in words) / n_words),
    ])


def document_statistics(docs: DataFrame, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Adds ``statistics`` (array of doubles); a null text counts as an empty one."""
    return add_columns(
        docs, "statistics array<double>",
        lambda: lambda batch: {"statistics": [statistics(t) for t in texts(batch, text)]}, keep,
    )


@dataclass(frozen=True)
class Discriminant:
    """Two Gaussians: for class 0 and class 1 the mean, inverse Cholesky factor and constant of the log-density."""

    means: np.ndarray
    inverse_factors: np.ndarray
    constants: np.ndarray

    def score(self, rows: np.ndarray) -> np.ndarray:
        """Probability of class 1 for each row of statistics."""
        away = [(rows - m) @ f.T for m, f in zip(self.means, self.inverse_factors)]
        log0, log1 = (c - 0.5 * (z * z).sum(1) for c, z in zip(self.constants, away))
        return 1 / (1 + np.exp(np.clip(log0 - log1, -500, 500)))


def fit(rows: DataFrame, label: str = "label", pooled: float = 0.1, ridge: float = 0.02) -> Discriminant | None:
    """Learns from all rows of ``statistics`` and a 0/1 ``label``; other labels and nulls are left out.

    ``pooled`` is the share of the common covariance in each class's own, and
    ``ridge`` that of the identity.  Returns None if a class has fewer than two rows.
    """

    def moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((2, (N_STATISTICS + 1) ** 2))
        for batch in batches:
            y = batch.column(0).to_numpy(zero_copy_only=False)
            x = np.array(batch.column(1).to_pylist()).reshape(-1, N_STATISTICS)
            x = np.hstack([np.ones((len(x), 1)), x])
            for k in (0, 1):
                sums[k] += (x[y == k].T @ x[y == k]).ravel()
        yield pa.RecordBatch.from_pydict({"label": [0, 1], "sums": sums.tolist()})

    known = rows.where(F.col(label).isin(0, 1)).select(F.col(label).cast("int").alias("label"), "statistics")
    partial = known.mapInArrow(moments, "label bigint, sums array<double>").select("label", F.posexplode("sums"))
    total = np.zeros((2, (N_STATISTICS + 1) ** 2))
    for r in partial.groupBy("label", "pos").agg(F.sum("col").alias("s")).collect():
        total[r.label, r.pos] = r.s
    total = total.reshape(2, N_STATISTICS + 1, N_STATISTICS + 1)
    n = total[:, 0, 0]
    if n.min() < 2:
        return None
    means = total[:, 0, 1:] / n[:, None]
    own = total[:, 1:, 1:] / n[:, None, None] - means[:, :, None] * means[:, None, :]
    common = (own * n[:, None, None]).sum(0) / n.sum()
    size = np.trace(common) / N_STATISTICS
    shrunk = (1 - pooled - ridge) * own + pooled * common + (ridge * size + 1e-9) * np.eye(N_STATISTICS)
    factors = np.linalg.cholesky(shrunk)
    constants = np.log(n / n.sum()) - np.log(np.diagonal(factors, axis1=1, axis2=2)).sum(1)
    return Discriminant(means, np.linalg.inv(factors), constants)


def score(rows: DataFrame, model: Discriminant | None, keep: list[str] | None = None) -> DataFrame:
    """Adds ``score``, the probability that a document with these ``statistics`` is good (0.5 without a model)."""

    def compute(batch):
        x = np.array(batch.column(batch.schema.get_field_index("statistics")).to_pylist()).reshape(-1, N_STATISTICS)
        return {"score": np.full(len(x), 0.5) if model is None else model.score(x)}

    return add_columns(rows, "score double", lambda: compute, keep)


def learn(statistics_of: DataFrame, labels: DataFrame, key: str = "doc_id", folds: int = 3, held_out: int = 1) -> Discriminant | None:
    """Fits a model on the labelled documents outside the fold ``held_out``."""
    known = labels.where(fold_of(key, folds) != held_out).select(key, F.col("quality").alias("label"))
    return fit(statistics_of.select(key, "statistics").join(known, key))


def keep_good(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", least: float = 0.5) -> DataFrame:
    """The documents whose quality score is at least ``least``, unchanged; the model learns from ``labels``."""
    model = learn(cut_lineage(document_statistics(docs, text, keep=[key])), labels, key)
    if model is None:
        return docs.select("*")
    own = {c: "_text" if c == text else f"_own{i}" for i, c in enumerate(docs.columns)}
    scored = score(document_statistics(docs.toDF(*own.values()), "_text"), model)
    return scored.where(F.col("score") >= least).select(*[F.col(made).alias(c) for c, made in own.items()])


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, from a model that has not seen the labels of one fold in three."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    known = cut_lineage(document_statistics(docs, keep=["doc_id"]))
    scored = score(known, learn(known, table(spark, data_dir, "labels")), keep=["doc_id"])
    return scored.select(
        "doc_id", (fold_of("doc_id", 3) == 1).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )
