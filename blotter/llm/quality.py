"""Score document quality with a regularised quadratic discriminant.

Statistics of a text (its use of capitals, marks, repeated words and so on)
are transformed so that ordinary prose lies in a compact cloud.  Each class
of labelled documents gets a normal distribution whose covariance is shrunk
towards the common covariance and towards a sphere.  The score follows from
the difference of the two log-densities, whose Mahalanobis terms use
Cholesky factors computed once.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.llm.words import SPACED, slices, utf8, word_hashes
from blotter.session import store_rows
from blotter.sources.tables import read_input

STATISTICS = ["length", "capitals", "exclamations", "bars", "symbols", "digits", "full stops", "word length", "repeats", "variety"]


def text_statistics(texts: pa.Array) -> np.ndarray:
    """One row of transformed statistics for each text; null and empty texts have zeros."""
    data, bounds = utf8(texts)
    words, starts = word_hashes(texts, SPACED)
    out = np.zeros((len(texts), len(STATISTICS)))
    for k in range(len(texts)):
        own = words[starts[k] : starts[k + 1]]
        n = len(own)
        if not n:
            continue
        counts = np.bincount(data[bounds[k] : bounds[k + 1]], minlength=256)
        upper, lower = counts[65:91].sum(), counts[97:123].sum()
        symbols = counts[[ord(c) for c in "#$%&*<>=@[]^_{}~"]].sum()
        letters = upper + lower + counts[0xC0:].sum()
        repeats = np.count_nonzero(own[1:] == own[:-1])
        out[k] = (np.log1p(n) / 10, np.sqrt(upper / max(1, letters)), np.sqrt(min(1, counts[ord("!")] / n)), np.sqrt(min(1, counts[ord("|")] / n)),
                  np.sqrt(min(1, symbols / n)), np.sqrt(min(1, counts[48:58].sum() / n)), np.sqrt(min(1, counts[ord(".")] / n)),
                  min(3, np.log1p(letters / n)), np.sqrt(repeats / n), np.log1p(len(np.unique(own))) / np.log1p(n))
    return out


class Discriminant(NamedTuple):
    """Means, inverse Cholesky factors and log constants of the classes 0 and 1, and the score's scale."""

    means: np.ndarray
    inverses: np.ndarray
    constants: np.ndarray
    slope: float
    offset: float

    def contrast(self, x: np.ndarray) -> np.ndarray:
        """Log-density of class 1 less that of class 0, priors included."""
        density = [c - 0.5 * (((x - m) @ inverse.T) ** 2).sum(axis=1) for m, inverse, c in zip(self.means, self.inverses, self.constants)]
        return density[1] - density[0]

    def score(self, x: np.ndarray) -> np.ndarray:
        """Chance of class 1, strictly between 0 and 1 and rising with the contrast."""
        z = np.clip(self.slope * np.arcsinh(self.contrast(x)) + self.offset, -36, 36)
        return 1 / (1 + np.exp(-z))


def fit_discriminant(x: np.ndarray, y: np.ndarray, pooled: float = 0.1, spherical: float = 0.01) -> Discriminant:
    """Fit to rows ``x`` with labels ``y``.

    ``pooled`` and ``spherical`` are the shares of the common covariance and
    of a sphere of equal mean variance in each class's covariance.  The
    contrast is scaled to a probability by a logistic fit on the same rows.
    With one class only, its share of all rows (at most 0.99) is the score.
    """
    groups = [x[y == k] for k in (0, 1)]
    if min(map(len, groups)) == 0:
        share = np.log(99.0) * (len(groups[1]) > 0) - np.log(99.0) * (len(groups[0]) > 0)
        size = x.shape[1]
        return Discriminant(np.zeros((2, size)), np.zeros((2, size, size)), np.zeros(2), 0.0, share)
    means = np.stack([g.mean(axis=0) for g in groups])
    spreads = [(g - m).T @ (g - m) for g, m in zip(groups, means)]
    common = sum(spreads) / len(x)
    inverses, constants = [], []
    for spread, group in zip(spreads, groups):
        covariance = (1 - pooled) * spread / len(group) + pooled * common
        sphere = np.trace(covariance) / len(covariance) + 1e-9
        factor = np.linalg.cholesky((1 - spherical) * covariance + spherical * sphere * np.eye(len(covariance)))
        inverses.append(np.linalg.inv(factor))
        constants.append(np.log(len(group) / len(x)) - np.log(np.diag(factor)).sum())
    model = Discriminant(means, np.stack(inverses), np.array(constants), 1.0, 0.0)
    design = np.column_stack([np.arcsinh(model.contrast(x)), np.ones(len(x))])
    weights = np.array([1.0, 0.0])
    for _ in range(30):  # Newton steps with a weak pull to the start, so that separable classes have a solution
        p = 1 / (1 + np.exp(-np.clip(design @ weights, -36, 36)))
        slope = design.T @ (p - y) + 0.1 * (weights - [1, 0])
        weights = weights - np.linalg.solve((design * (p * (1 - p))[:, None]).T @ design + 0.1 * np.eye(2), slope)
    return model._replace(slope=float(max(weights[0], 1e-3)), offset=float(weights[1]))


def _statistics(batches):
    for whole in batches:
        for batch in slices(whole, "text"):
            rows = text_statistics(batch.column("text"))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(list(rows), pa.list_(pa.float64()))], names=["doc_id", "statistics"])


def score_quality(docs: DataFrame, labels: DataFrame, max_training_rows: int = 100_000, threshold: float = 0.3) -> DataFrame:
    """Score every document for how likely its quality label is 1.

    ``docs`` has ``doc_id`` and ``text``, ``labels`` ``doc_id`` and
    ``quality`` (0 or 1; others are ignored); other columns are ignored.
    One document in five, by the CRC-32 of its id as text, is held out and
    never learnt from.  The model learns from at most ``max_training_rows``
    labelled rows, those with the least hashes of their ids.  Returns one row for each
    document: ``doc_id``, ``held_out``, ``score`` from 0 to 1 and
    ``predicted`` (1 from ``threshold`` on).  Null and empty texts are scored
    by the statistics of a text without words.  Rows that repeat an id are
    scored each by itself; one with a null id is held out.
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(True))
    rows = store_rows(docs.select("doc_id", "text").mapInArrow(_statistics, f"doc_id {id_type}, statistics array<double>"))
    sample = (rows.filter(~held_out).join(labels.filter("quality in (0, 1)").select("doc_id", "quality"), "doc_id")
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_training_rows).select("statistics", "quality").toPandas())
    x = np.stack(sample["statistics"]) if len(sample) else np.empty((0, len(STATISTICS)))
    model = fit_discriminant(x, sample["quality"].to_numpy(dtype=np.int64))

    def scored(batches):
        for batch in batches:
            values = batch.column("statistics").flatten().to_numpy().reshape(-1, len(STATISTICS))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("held_out"), pa.array(model.score(values))],
                                             names=["doc_id", "held_out", "score"])

    return (rows.select("doc_id", held_out.alias("held_out"), "statistics")
            .mapInArrow(scored, f"doc_id {id_type}, held_out boolean, score double")
            .withColumn("predicted", (F.col("score") >= threshold).cast("int")))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all documents, learning from the labels table."""
    return score_quality(read_input(spark, data_dir, "documents"), read_input(spark, data_dir, "labels"))
