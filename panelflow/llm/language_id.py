"""Language identification: multinomial naive Bayes over hashed character n-grams.

Training counts the n-grams of a bounded sample of labelled texts in parallel.
The log-probability matrix, one row per hash bucket and one column per
language, is broadcast, and each text's score is the sum of its n-grams' rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelflow.llm.batches import map_batches
from panelflow.llm.samples import training_sample
from panelflow.llm.textbytes import LOWER, Texts, flat_texts, slices, sums

BUCKETS = 1 << 15
SIZES = (2, 3, 4)
SCORED_BYTES = 1 << 20
TRAINING_ROWS = 40_000
TRAINING_TASKS = 16
UNDETERMINED = "und"
# How many times likelier evenly spread n-grams must be than the best language for a text to count as foreign.
FOREIGN_ODDS = 1e6


class LanguageModel(NamedTuple):
    languages: list[str]
    log_prior: np.ndarray
    log_prob: np.ndarray


def ngram_buckets(texts: Texts, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Bucket of every run of ``size`` bytes that lies within one text, and each text's range of runs."""
    data = LOWER[texts.data].astype(np.uint32)
    n = max(0, len(data) - size + 1)
    code = np.zeros(n, dtype=np.uint32)
    for k in range(size):
        code = (code << np.uint32(8)) | data[k:n + k]
    bucket = ((code + np.uint32(size)) * np.uint32(0x9E3779B1)) >> np.uint32(32 - 15)
    lengths = np.diff(texts.offsets)
    text = np.repeat(np.arange(len(lengths)), lengths)
    whole = text[:n] == text[size - 1:] if n else np.zeros(0, dtype=bool)
    return bucket[whole], np.concatenate([[0], np.cumsum(np.maximum(lengths - size + 1, 0))])


def train(labelled: DataFrame, rows: int = TRAINING_ROWS) -> LanguageModel:
    """Fit on about ``rows`` of the labelled (doc_id, text, lang) rows.

    Rows without text or language teach nothing.  The result has one count
    per bucket and language, whatever the corpus size.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[str, np.ndarray] = {}
        n_docs: dict[str, int] = {}
        for part in slices(batches, "text"):
            labels = np.array(part.column("lang").to_pylist(), dtype=object)
            for lang in set(labels.tolist()):
                texts = flat_texts(part.column("text").filter(pa.array(labels == lang)))
                n_docs[lang] = n_docs.get(lang, 0) + len(texts.offsets) - 1
                total = counts.setdefault(lang, np.zeros(BUCKETS, dtype=np.int64))
                for size in SIZES:
                    total += np.bincount(ngram_buckets(texts, size)[0], minlength=BUCKETS)
        for lang, total in counts.items():
            used = np.append(np.flatnonzero(total), BUCKETS)
            yield pa.RecordBatch.from_pydict({"lang": [lang] * len(used), "bucket": used.astype(np.int32),
                                              "n": np.append(total, n_docs[lang])[used]})

    usable = labelled.where("lang IS NOT NULL AND text IS NOT NULL").select("doc_id", "text", F.col("lang").cast("string"))
    sample = training_sample(usable, "doc_id", rows).select("text", "lang").repartition(TRAINING_TASKS)
    counted = (map_batches(sample, count, "lang string, bucket int, n bigint")
               .groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toArrow())
    languages = sorted(set(counted.column("lang").to_pylist()))
    column = {lang: k for k, lang in enumerate(languages)}
    table = np.zeros((BUCKETS + 1, len(languages)))
    table[counted.column("bucket").to_numpy(), [column[x] for x in counted.column("lang").to_pylist()]] = counted.column("n").to_numpy()
    grams = table[:-1] + 0.5
    return LanguageModel(languages, np.log(table[-1] / max(1, table[-1].sum())),
                         np.log(grams / grams.sum(axis=0)).astype(np.float32))


def predict(docs: DataFrame, model: LanguageModel, reject_foreign: bool = False) -> DataFrame:
    """Add lang_pred and score (the posterior probability of lang_pred, 0 to 1) to every row.

    A text that is NULL or has no letter is ``und`` with score 0, as is every
    text when the model knows no language.  With ``reject_foreign``, so is a
    text that no known language explains: one whose n-grams would be
    ``FOREIGN_ODDS`` times likelier if all buckets were equally common.  Columns named lang_pred or score
    are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    rest = docs.drop("lang_pred", "score")
    fields = "".join(f"`{f.name}` {f.dataType.simpleString()}, " for f in rest.schema)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        names = np.array([*known.languages, UNDETERMINED], dtype=object)
        for rows in slices(batches, "text", SCORED_BYTES):
            texts = flat_texts(rows.column("text"))
            total = np.tile(known.log_prior, (rows.num_rows, 1))
            even = np.full(rows.num_rows, -np.log(FOREIGN_ODDS))
            for size in SIZES:
                buckets, offsets = ngram_buckets(texts, size)
                even -= np.diff(offsets) * np.log(BUCKETS)
                total += sums(known.log_prob[buckets], offsets)
            lettered = rows.column("_lettered").to_numpy(zero_copy_only=False).astype(bool, copy=True)
            best, sure = np.full(rows.num_rows, len(known.languages)), np.zeros(rows.num_rows)
            if known.languages and reject_foreign:
                lettered &= (total - known.log_prior).max(axis=1) >= even
            if known.languages:
                best = np.where(lettered, total.argmax(axis=1), best)
                sure = np.where(lettered, 1 / np.exp(total - total.max(axis=1, keepdims=True)).sum(axis=1), 0.0)
            columns = [rows.column(k) for k in range(rows.num_columns - 1)]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(names[best].tolist(), pa.string()), pa.array(sure)],
                                             names=[*rows.schema.names[:-1], "lang_pred", "score"])

    lettered = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)).alias("_lettered")
    return map_batches(rest.select("*", lettered), score, f"{fields}lang_pred string, score double")
