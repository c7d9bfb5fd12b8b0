"""A quality classifier: random Fourier features of document statistics.

Each text is described by a few counts and ratios.  Random cosine features of them
approximate a Gaussian kernel, so a ridge regression on the features is a kernel
regression whose normal equations are plain sums over the labelled rows.  Its raw
scores become probabilities by isotonic calibration.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

STATISTICS = (
    "log_bytes", "log_words", "word_bytes", "distinct_words", "top_word", "capitals", "digits", "full_stops",
    "commas", "marks", "symbols", "beyond_ascii", "line_words", "repeated_lines", "repeated_pairs", "compressed",
    "long_words", "short_words", "sentence_words")

FULL_STOPS, MARKS, SYMBOLS = b".", b"!?;:\"'()-", b"#*$%&|<>=_/\\{}[]@~^+"


def statistics(text: bytes) -> tuple[float, ...]:
    """The values of ``STATISTICS`` for a whole text; none depends on its language, source or id."""
    counts = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
    words = text.split()
    size, n = max(1, len(text)), max(1, len(words))
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    tally: dict[bytes, int] = {}
    for word in words:
        tally[word] = tally.get(word, 0) + 1
    lines = [line for line in text.split(b"\n") if line]
    stops = int(counts[list(FULL_STOPS)].sum())
    return (
        np.log1p(len(text)), np.log1p(len(words)), lengths.sum() / n, len(tally) / n, max(tally.values(), default=0) / n,
        counts[65:91].sum() / size, counts[48:58].sum() / size, stops / n, counts[44] / n,
        counts[list(MARKS)].sum() / n, counts[list(SYMBOLS)].sum() / n, counts[128:].sum() / size,
        np.log1p(len(words) / max(1, len(lines))), 1 - len(set(lines)) / max(1, len(lines)),
        1 - len(set(zip(words, words[1:]))) / max(1, len(words) - 1), len(zlib.compress(text, 1)) / size,
        (lengths > 12).sum() / n, (lengths < 4).sum() / n, np.log1p(len(words) / (stops + 1)))


def document_statistics(documents: DataFrame) -> DataFrame:
    """Rows (doc_id, statistics), one per document; null texts count as empty."""
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = [statistics(t.as_py() or b"") for t in batch["text"]]
            yield pa.record_batch([batch["doc_id"], pa.array(values, pa.list_(pa.float64()))], ["doc_id", "statistics"])

    id_type = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", F.col("text").cast("binary").alias("text")).mapInArrow(
        measure, f"doc_id {id_type}, statistics array<double>")


@dataclass
class Model:
    """Everything a score needs; a few hundred numbers whatever the training data's size."""

    centre: np.ndarray
    spread: np.ndarray
    directions: np.ndarray
    phases: np.ndarray
    weights: np.ndarray
    raw: np.ndarray
    probability: np.ndarray

    def features(self, values: np.ndarray) -> np.ndarray:
        scaled = np.clip((values - self.centre) / self.spread, -8, 8)
        cosines = np.sqrt(2 / len(self.phases)) * np.cos(scaled @ self.directions + self.phases)
        return np.c_[np.ones(len(values)), cosines]

    def scores(self, values: np.ndarray) -> np.ndarray:
        return np.interp(self.features(values) @ self.weights, self.raw, self.probability)


def _values(batch: pa.RecordBatch) -> np.ndarray:
    return batch["statistics"].flatten().to_numpy().reshape(batch.num_rows, -1)


def isotonic(raw: np.ndarray, positive: np.ndarray, count: np.ndarray) -> np.ndarray:
    """Rising probabilities for ascending scores, pooling neighbours that fall."""
    pools: list[list[float]] = []
    for p, n in zip(positive.tolist(), count.tolist()):
        pools.append([p, n, 1])
        while len(pools) > 1 and pools[-2][0] * pools[-1][1] >= pools[-1][0] * pools[-2][1]:
            last = pools.pop()
            pools[-1] = [x + y for x, y in zip(pools[-1], last)]
    return np.concatenate([np.full(int(k), p / n) for p, n, k in pools]) if pools else np.zeros(0)


def fit(labelled: DataFrame, features: int = 256, width: float = 6.0, ridge: float = 1e-3, bins: int = 400,
        seed: int = 7) -> Model:
    """Fit on rows (doc_id, statistics, label 0 or 1), all of them.

    Every task adds its rows to one matrix of the normal equations, and Spark
    sums the matrices cell by cell.  A quarter of the rows, chosen by a hash of
    their id, is kept out of the sums and calibrates the scores in ``bins`` steps.
    Without labelled rows every score is one half; with one label, its share.
    """
    rows = labelled.where("label is not null and statistics is not null")
    size = len(STATISTICS)
    moments = rows.select(F.count("*"), F.avg("label"), *(
        f(F.col("statistics")[i]) for i in range(size) for f in (F.avg, F.stddev_pop))).first()
    random = np.random.default_rng(seed)
    model = Model(
        np.array([m or 0.0 for m in moments[2::2]]), np.array([max(s or 0.0, 1e-6) for s in moments[3::2]]),
        random.normal(size=(size, features)) / width, random.uniform(0, 2 * np.pi, features),
        np.zeros(features + 1), np.array([0.0]), np.array([0.5 if moments[1] is None else float(moments[1])]))
    if moments[1] in (None, 0.0, 1.0):
        return model
    calibrates = F.pmod(F.xxhash64("doc_id"), F.lit(4)) == 0
    upper = np.triu_indices(features + 2)

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((features + 2, features + 2))
        for batch in batches:
            z = np.c_[model.features(_values(batch)), batch["label"].to_numpy()]
            total += z.T @ z
        yield pa.record_batch([pa.array(np.arange(len(upper[0]))), pa.array(total[upper])], ["cell", "value"])

    cells = rows.where(~calibrates).select("statistics", F.col("label").cast("double")).mapInArrow(
        sums, "cell long, value double").groupBy("cell").agg(F.sum("value").alias("value")).toPandas()
    total = np.zeros((features + 2, features + 2))
    total[upper[0][cells["cell"]], upper[1][cells["cell"]]] = cells["value"]
    total = np.triu(total) + np.triu(total, 1).T
    seen = max(total[0, 0], 1.0)
    penalty = ridge * seen * np.diag(np.r_[0.0, np.ones(features)] / features) + 1e-9 * seen * np.eye(features + 1)
    model.weights = np.linalg.solve(total[:-1, :-1] + penalty, total[:-1, -1])

    def raw_scores(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            raw = model.features(_values(batch)) @ model.weights
            yield pa.record_batch([pa.array(np.floor(np.clip(raw, -0.5, 1.5) * bins)), batch["label"]], ["bin", "label"])

    steps = rows.where(calibrates).select("statistics", F.col("label").cast("double")).mapInArrow(
        raw_scores, "bin double, label double").groupBy("bin").agg(
        F.sum("label").alias("positive"), F.count("*").alias("count")).orderBy("bin").toPandas()
    if len(steps):
        model.raw = (steps["bin"].to_numpy() + 0.5) / bins
        model.probability = isotonic(model.raw, steps["positive"].to_numpy(), steps["count"].to_numpy())
    return model


def score(described: DataFrame, model: Model, threshold: float = 0.3) -> DataFrame:
    """Rows (doc_id, score, predicted): the probability of label 1 and whether it reaches ``threshold``."""
    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = model.scores(_values(batch)) if batch.num_rows else np.zeros(0)
            yield pa.record_batch(
                [batch["doc_id"], pa.array(found), pa.array((found >= threshold).astype(np.int32))],
                ["doc_id", "score", "predicted"])

    id_type = described.schema["doc_id"].dataType.simpleString()
    return described.select("doc_id", "statistics").mapInArrow(scored, f"doc_id {id_type}, score double, predicted int")
