"""Passages that occur more than once in a corpus, found by content-defined chunking.

A gear hash rolls over each text's bytes, and a chunk ends after a word where
the hash of the last 16 bytes is small.  Cuts depend on nothing else, so an
insertion changes the chunks around it and no others, and a passage copied
into another document is cut there in the same places.

A chunk is a few words long, and many short phrases recur by chance.  So from
each chunk on, as many chunks as make up a passage are compared together, by a
digest of their digests.  Two places with equal digests hold the same words in
the same order; overlapping ones are joined into spans.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelflow.llm.batches import map_batches
from panelflow.llm.textbytes import NOT_SPACE, Texts, find_words, flat_texts, mix, slices
from panelflow.sources.tables import Workspace, materialize

GEAR = (mix(np.arange(501, 757)) >> np.uint64(32)).astype(np.uint32)
WINDOW = 16
# One word in four ends a chunk.
CUT_BELOW = np.uint32(1 << 30)
PASSAGE_WORDS = 16

STRETCHES = "doc_id bigint, start int, end int, digest bigint"


def gear_hashes(data: np.ndarray) -> np.ndarray:
    """At each byte, the gear hash h = 2h + GEAR[byte] of the ``WINDOW`` bytes that end there."""
    h = GEAR[data]
    span = 1
    while span < WINDOW:
        earlier = h[:-span] << np.uint32(span)
        h = np.concatenate([h[:span], h[span:] + earlier])
        span *= 2
    # The low bits depend on the last few bytes only; multiplying lets all bytes of the window decide the top bits.
    return h * np.uint32(0x9E3779B1)


def chunk_ends(texts: Texts, ends: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Index of the last word of every chunk.  A text's last word always ends one."""
    n_words = np.diff(offsets)
    text_start = np.repeat(texts.offsets[:-1], n_words)
    cut = (gear_hashes(texts.data)[ends - 1] < CUT_BELOW) & (ends - text_start >= WINDOW)
    cut[offsets[1:][n_words > 0] - 1] = True
    return np.flatnonzero(cut)


def stretches(docs: DataFrame, min_words: int) -> DataFrame:
    """From each chunk on, the fewest whole chunks that hold ``min_words`` words: word range within the text and digest.

    Texts with fewer words, NULL and blank texts have none.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in slices(batches, "text"):
            texts = flat_texts(rows.column("text"))
            starts, ends, offsets = find_words(texts, NOT_SPACE)
            if not len(starts):
                continue
            last = chunk_ends(texts, ends, offsets)
            first = np.concatenate([[0], last[:-1] + 1])
            text = np.searchsorted(offsets, first, side="right") - 1
            data = memoryview(texts.data)
            digests = np.array([xxhash.xxh3_64_intdigest(data[a:b]) for a, b in zip(starts[first].tolist(), ends[last].tolist())], np.uint64)
            final = np.searchsorted(last, first + min_words - 1)
            whole = np.flatnonzero(first + min_words <= offsets[text + 1])
            final = final[whole]
            joined = digests[whole]
            for k in range(1, min_words):
                longer = np.flatnonzero(whole + k <= final)
                if not len(longer):
                    break
                joined[longer] = mix(joined[longer] * np.uint64(0x9E3779B97F4A7C15) + digests[whole[longer] + k])
            yield pa.RecordBatch.from_pydict({
                "doc_id": rows.column("doc_id").to_numpy()[text[whole]],
                "start": (first - offsets[text])[whole].astype(np.int32),
                "end": (last[final] + 1 - offsets[text[whole]]).astype(np.int32),
                "digest": joined.view(np.int64)})

    return map_batches(docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string")), cut, STRETCHES)


def united(found: DataFrame) -> DataFrame:
    """Word ranges of each document with overlapping and adjoining ones joined: doc_id, start, end."""
    in_text = Window.partitionBy("doc_id").orderBy("start", "end")
    reached = F.max("end").over(in_text.rowsBetween(Window.unboundedPreceding, -1))
    apart = F.coalesce(F.col("start") > reached, F.lit(True)).cast("int")
    return (found.withColumn("apart", apart).withColumn("span", F.sum("apart").over(in_text.rowsBetween(Window.unboundedPreceding, 0)))
            .groupBy("doc_id", "span").agg(F.min("start").alias("start"), F.max("end").alias("end")).drop("span"))


def repeated_passages(docs: DataFrame, min_words: int = PASSAGE_WORDS) -> DataFrame:
    """Documents with passages of at least ``min_words`` words in whole chunks that occur elsewhere too.

    Elsewhere is another document or another place of the same one.  Returns
    doc_id, n_repeated_words, n_surplus_words, spans and surplus_spans (word
    ranges, words ending at ASCII white space).  Surplus is every occurrence
    but the first, by doc_id and place.  The chunks at a passage's ends are
    usually cut elsewhere in other documents, so a span falls short of the
    passage by about four words on either side.  Documents without a repeated
    passage have no row.
    """
    with Workspace(docs.sparkSession, "passages") as work:
        place = F.struct("doc_id", "start")
        repeated = work.write(stretches(docs, min_words).groupBy("digest").agg(F.min(place).alias("first"), F.count(F.lit(1)).alias("n"))
                              .where("n > 1").select("digest", "first"))
        found = work.write(stretches(docs, min_words).join(repeated, "digest").select("doc_id", "start", "end", (place != F.col("first")).alias("surplus")))
        listed = lambda spans, words, name: united(spans).groupBy("doc_id").agg(
            F.sum(F.expr("end - start")).cast("bigint").alias(words), F.sort_array(F.collect_list(F.struct("start", "end"))).alias(name))
        every = listed(found, "n_repeated_words", "spans")
        surplus = listed(found.where("surplus"), "n_surplus_words", "surplus_spans")
        result = every.join(surplus, "doc_id", "left").select(
            "doc_id", "n_repeated_words", F.coalesce("n_surplus_words", F.lit(0)).alias("n_surplus_words"), "spans",
            F.coalesce("surplus_spans", F.expr("filter(spans, s -> false)")).alias("surplus_spans"))
        return materialize(result, "passages")
