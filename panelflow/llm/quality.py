"""Quality rules: plain text statistics and a classifier trained on labelled rows.

The classifier is a logistic regression over hashed word and character
n-grams.  Its inputs are shares: the n-grams of each kind sum to one, so long
and short texts score alike.  Its probabilities are calibrated on rows that it
was not fitted on, and a text is kept from a fixed probability on.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelflow.llm.samples import training_sample
from panelflow.llm.textbytes import LOWER, NOT_SPACE, Texts, find_words, flat_texts, hash_words, mix, slices, sums, windows

BUCKET_BITS = 16
BUCKETS = 1 << BUCKET_BITS
CHAR_SIZE = 4
TRAINING_ROWS = 3_000
TRAINING_TASKS = 16
STEPS = 150
KEEP_FROM = 0.5

SYMBOLS = np.zeros(256, dtype=bool)
SYMBOLS[list(b"#*$%&|<>")] = True

STATISTICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


class QualityModel(NamedTuple):
    weights: np.ndarray
    bias: float
    slope: float
    shift: float


def grams(texts: Texts) -> list[tuple[np.ndarray, np.ndarray]]:
    """Buckets of the words, word pairs and character n-grams of all texts, each with its range per text."""
    words = find_words(texts, NOT_SPACE)
    hashes = hash_words(texts.data, words)
    pairs, first = windows(hashes, words.offsets, 2)
    data = texts.data.astype(np.uint64)
    n = max(0, len(data) - CHAR_SIZE + 1)
    codes = np.zeros(n, dtype=np.uint64)
    for k in range(CHAR_SIZE):
        codes = (codes << np.uint64(8)) | data[k:n + k]
    lengths = np.diff(texts.offsets)
    text = np.repeat(np.arange(len(lengths)), lengths)
    codes = codes[text[:n] == text[CHAR_SIZE - 1:]] if n else codes
    char_offsets = np.concatenate([[0], np.cumsum(np.maximum(lengths - CHAR_SIZE + 1, 0))])
    top = np.uint64(64 - BUCKET_BITS)
    return [(hashes >> top, words.offsets), (pairs >> top, np.searchsorted(first, words.offsets)),
            ((codes * np.uint64(0x9E3779B97F4A7C15)) >> top, char_offsets)]


def text_statistics(column: pa.Array) -> dict[str, np.ndarray]:
    """The base statistics of each text, NULL counting as empty."""
    texts = flat_texts(column)
    words = find_words(texts, NOT_SPACE)
    first_bytes = (texts.data & 0xC0) != 0x80
    triples, at = windows(hash_words(texts.data, words), words.offsets, 3)
    text = np.searchsorted(words.offsets, at, side="right").astype(np.uint64)
    _, kind, count = np.unique(mix(triples + text * np.uint64(0x9E3779B97F4A7C15)), return_inverse=True, return_counts=True)
    repeated = np.zeros(len(words.starts), dtype=bool)
    twice = at[count[kind] > 1]
    for k in range(3):
        repeated[twice + k] = True
    filled = [[line for line in (t or "").split("\n") if line.strip(" \t\x0b\x0c\r")] for t in column.to_pylist()]
    return {"n_words": np.diff(words.offsets), "word_chars": sums(NOT_SPACE[texts.data] & first_bytes, texts.offsets),
            "n_symbols": sums(SYMBOLS[texts.data], texts.offsets),
            "n_dup_lines": np.array([len(lines) - len(set(lines)) for lines in filled], dtype=np.int64),
            "n_repeat_words": sums(repeated, words.offsets)}


def fit(row: np.ndarray, bucket: np.ndarray, share: np.ndarray, good: np.ndarray) -> QualityModel:
    """Logistic regression by Adam steps, calibrated on every fifth row, which the steps leave out.

    Rows of one kind only teach nothing: every text then gets that kind, or is good if there are no rows.
    """
    if good.all() or not good.any():
        return QualityModel(np.zeros(BUCKETS, np.float32), 0.0, 0.0, 9.0 if good.all() else -9.0)
    fitted = np.arange(len(good)) % 5 != 0
    balance = np.where(good, 0.5 / good.mean(), 0.5 / (1 - good.mean())) * fitted / fitted.sum()
    weights, bias = np.zeros(BUCKETS), 0.0
    mean, square = np.zeros(BUCKETS), np.zeros(BUCKETS)
    for step in range(1, STEPS + 1):
        logit = np.bincount(row, weights[bucket] * share, len(good)) + bias
        error = (1 / (1 + np.exp(-np.clip(logit, -30, 30))) - good) * balance
        slope = np.bincount(bucket, error[row] * share, BUCKETS) + 1e-7 * weights
        mean = 0.9 * mean + 0.1 * slope
        square = 0.99 * square + 0.01 * slope ** 2
        weights -= (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-6)
        bias -= 0.1 * error.sum()
    logit = np.bincount(row, weights[bucket] * share, len(good))
    return QualityModel(weights.astype(np.float32), bias, *calibrate(logit[~fitted] + bias, good[~fitted]))


def calibrate(logit: np.ndarray, good: np.ndarray) -> tuple[float, float]:
    """Slope and shift that make the logits match how often the rows are good (Platt's smoothed targets)."""
    n_good, n_bad = good.sum(), (~good).sum()
    target = np.where(good, (n_good + 1) / (n_good + 2), 1 / (n_bad + 2))
    inputs, found = np.stack([logit, np.ones(len(logit))]), np.array([1.0, 0.0])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(found @ inputs, -30, 30)))
        curve = (inputs * (p * (1 - p) + 1e-9)) @ inputs.T + 1e-6 * np.eye(2)
        found = found - np.clip(np.linalg.solve(curve, inputs @ (p - target)), -1, 1)
    return float(found[0]), float(found[1])


def train(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> QualityModel:
    """Fit on about ``rows`` labelled documents; ``labels`` has doc_id and quality (1 good, 0 bad)."""
    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            texts = flat_texts(part.column("text"))
            lower = grams(Texts(LOWER[texts.data], texts.offsets))
            buckets, shares = [], []
            for k in range(part.num_rows):
                total = np.zeros(BUCKETS)
                for found, offsets in lower:
                    own = found[offsets[k]:offsets[k + 1]].astype(np.int64)
                    total += np.bincount(own, minlength=BUCKETS) / max(1, len(own))
                buckets.append(np.flatnonzero(total).astype(np.int32))
                shares.append(total[buckets[-1]].astype(np.float32))
            yield pa.RecordBatch.from_pydict({
                "doc_id": part.column("doc_id"), "good": part.column("good"),
                "buckets": pa.array(buckets, pa.list_(pa.int32())), "shares": pa.array(shares, pa.list_(pa.float32()))})

    labelled = labels.where("quality IS NOT NULL").select("doc_id", F.expr("quality = 1").alias("good"))
    sample = F.broadcast(training_sample(labelled, "doc_id", rows))
    table = (docs.select("doc_id", "text").join(sample, "doc_id").repartition(TRAINING_TASKS)
             .mapInArrow(features, "doc_id bigint, good boolean, buckets array<int>, shares array<float>")
             .toArrow().sort_by("doc_id").combine_chunks())
    good = table.column("good").to_numpy().astype(bool)
    lists = table.column("buckets").combine_chunks()
    row = np.repeat(np.arange(len(good)), np.diff(lists.offsets.to_numpy()))
    return fit(row, lists.flatten().to_numpy(), table.column("shares").combine_chunks().flatten().to_numpy(), good)


def probabilities(texts: Texts, model: QualityModel) -> np.ndarray:
    logit = np.full(len(texts.offsets) - 1, model.bias)
    for found, offsets in grams(Texts(LOWER[texts.data], texts.offsets)):
        logit += sums(model.weights[found.astype(np.int64)], offsets) / np.maximum(1, np.diff(offsets))
    return 1 / (1 + np.exp(-np.clip(model.slope * logit + model.shift, -30, 30)))


def assess(docs: DataFrame, model: QualityModel, keep_from: float = KEEP_FROM) -> DataFrame:
    """Per document: base statistics, base_failed, probability of good quality, and kept.

    A text fails the base rules with fewer than 50 words or with more than half
    of its words in repeated three-word windows; then it is not kept, whatever
    its probability.  NULL text counts as empty.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in slices(batches, "text", 1 << 20):
            found = text_statistics(rows.column("text"))
            yield pa.RecordBatch.from_pydict({"doc_id": rows.column("doc_id"), **found,
                                              "probability": probabilities(flat_texts(rows.column("text")), shared.value)})

    fields = "".join(f"{name} bigint, " for name in STATISTICS)
    scored = docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string")).mapInArrow(
        score, f"doc_id bigint, {fields}probability double")
    failed = F.expr("n_words < 50 OR 100 * n_repeat_words > 50 * n_words")
    return scored.withColumn("base_failed", failed).withColumn("kept", ~F.col("base_failed") & (F.col("probability") >= keep_from))
