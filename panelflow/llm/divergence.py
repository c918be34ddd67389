"""How far each source's word use lies from that of other sources in its language.

Only terms that enough documents of a language hold are compared.  They are
found by refining prefixes: documents are counted for the first four bytes of
all terms, then, among prefixes that enough documents hold, for the first 16,
64 and so on
until only whole terms are left.  The long tail of rare terms falls away with
its prefixes and is never grouped or shuffled as a whole.

A document's terms are sorted, so the first term with a given prefix is known
where the text is read, and the documents of a prefix are counted exactly by
adding up such first terms.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelflow.llm.batches import map_batches
from panelflow.llm.textbytes import LOWER, Texts, byte_table, find_words, flat_texts, slices
from panelflow.operators.joins import join_dimension
from panelflow.sources.tables import Workspace, materialize

# Terms are runs of letters; every character beyond ASCII counts as one.
TERM_BYTES = byte_table(bytes([*range(0x00, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)]))
LEAST_DOCUMENTS = 3
TOP_TERMS = 200
# Prefixes have 2^level bytes.
FIRST_LEVEL, LEVEL_STEP = 2, 2
# Terms are counted over so much text at a time; the more, the fewer rows are written.
SLICE_BYTES = 16 << 20
# Cells of one block of terms by sources; a block of squared differences takes 8 bytes a cell.
BLOCK_CELLS = 1 << 20

LOCAL_TERMS = "lang string, term string, first_docs array<bigint>, sources array<string>, counts array<bigint>"


def shared_lengths(terms: pa.Array, before: np.ndarray, after: np.ndarray) -> np.ndarray:
    """Length in bytes of the common prefix of terms ``before[i]`` and ``after[i]``."""
    _, offsets, data = terms.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(terms) + 1)
    data = np.frombuffer(data, np.uint8)
    shared = np.zeros(len(before), np.int64)
    a, b = offsets[before], offsets[after]
    room = np.minimum(offsets[before + 1] - a, offsets[after + 1] - b)
    active = np.arange(len(before))
    while len(active):
        active = active[shared[active] < room[active]]
        at = shared[active]
        active = active[data[a[active] + at] == data[b[active] + at]]
        shared[active] += 1
    return shared


def gathered(batches: Iterator[pa.RecordBatch], max_bytes: int) -> Iterator[pa.RecordBatch]:
    """Join batches until they hold about ``max_bytes``."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if held and sum(b.nbytes for b in held) + batch.nbytes > max_bytes:
            yield pa.concat_batches(held)
            held = []
        held.append(batch)
    if held:
        yield pa.concat_batches(held)


def local_terms(docs: DataFrame) -> DataFrame:
    """Terms of each slice of the documents, with their occurrences by source.

    ``first_docs[k]`` counts the documents in which the term is the first, in
    byte order, to start with its first 2^k bytes.  The last entry holds for
    all longer prefixes too.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in slices(gathered(batches, SLICE_BYTES), "text", SLICE_BYTES):
            texts = flat_texts(rows.column("text"))
            texts = Texts(LOWER[texts.data], texts.offsets)
            starts, ends, offsets = find_words(texts, TERM_BYTES)
            if not len(starts):
                continue
            letters = texts.data[TERM_BYTES[texts.data]]
            borders = np.concatenate([[0], np.cumsum(ends - starts)])
            words = pa.Array.from_buffers(pa.large_binary(), len(starts), [None, pa.py_buffer(borders), pa.py_buffer(letters)]).dictionary_encode()
            order = pc.array_sort_indices(words.dictionary)
            terms = words.dictionary.take(order)
            rank = np.empty(len(terms), np.int64)
            rank[order.to_numpy()] = np.arange(len(terms))

            doc = np.repeat(np.arange(rows.num_rows), np.diff(offsets))
            held, n = np.unique(doc * len(terms) + rank[words.indices.to_numpy()], return_counts=True)
            doc, term = np.divmod(held, len(terms))
            same = np.flatnonzero(doc[1:] == doc[:-1])
            level = np.zeros(len(held), np.int64)
            level[same + 1] = np.frexp(shared_lengths(terms, term[same], term[same + 1]))[1]

            langs, sources = rows.column("lang").dictionary_encode(), rows.column("source").dictionary_encode()
            in_lang, of_term = np.unique(langs.indices.to_numpy()[doc] * len(terms) + term, return_inverse=True)
            levels = int(level.max()) + 1
            first_docs = np.bincount(of_term * levels + level, minlength=len(in_lang) * levels).reshape(-1, levels).cumsum(axis=1)
            by_source, place = np.unique(of_term * len(sources.dictionary) + sources.indices.to_numpy()[doc], return_inverse=True)
            lists = np.searchsorted(by_source, np.arange(len(in_lang) + 1) * len(sources.dictionary))
            lang, term = np.divmod(in_lang, len(terms))
            yield pa.RecordBatch.from_pydict({
                "lang": langs.dictionary.take(pa.array(lang)), "term": terms.take(pa.array(term)).cast(pa.large_string()).cast(pa.string()),
                "first_docs": pa.ListArray.from_arrays(np.arange(len(in_lang) + 1, dtype=np.int32) * levels, first_docs.ravel()),
                "sources": pa.ListArray.from_arrays(lists.astype(np.int32), sources.dictionary.take(pa.array(by_source % len(sources.dictionary)))),
                "counts": pa.ListArray.from_arrays(lists.astype(np.int32), np.bincount(place, n, len(by_source)).astype(np.int64))})

    return map_batches(docs, count, LOCAL_TERMS)


def kept_terms(found: DataFrame, least: int, work: Workspace) -> DataFrame:
    """(lang, term) of the terms that at least ``least`` documents of the language hold."""
    found = found.select("lang", "term", "first_docs")
    remaining, level = found, FIRST_LEVEL
    while True:
        prefix = F.substring(F.col("term").cast("binary"), 1, 1 << level).alias("prefix")
        counted = remaining.groupBy("lang", prefix).agg(
            F.sum(F.expr(f"first_docs[least({level}, size(first_docs) - 1)]")).alias("n_docs"),
            F.max(F.octet_length("term") > 1 << level).alias("cut"))
        frequent = work.write(counted.where(F.col("n_docs") >= least))
        if frequent.where("cut").isEmpty():
            return frequent.select("lang", F.col("prefix").cast("string").alias("term"))
        remaining = join_dimension(found.withColumn("prefix", prefix), frequent.select("lang", "prefix"), ["lang", "prefix"], "left_semi")
        level += LEVEL_STEP


def per_billion(counts: np.ndarray, totals: np.ndarray) -> np.ndarray:
    """1 + floor(10^9 counts / totals) for counts up to totals, in three steps of 1000, so that no product overflows."""
    share = np.zeros(np.broadcast_shapes(counts.shape, totals.shape), np.int64)
    for _ in range(3):
        digits, counts = np.divmod(1000 * counts, totals)
        share = 1000 * share + digits
    return share + 1


def compared(held: DataFrame) -> DataFrame:
    """Distances of term shares: (lang, i, j, value) summed over each batch's terms, and (lang, i, term, value) for overused terms.

    ``held`` has one row per language and term: ``used`` lists the sources
    (by number) that hold the term with their counts, ``totals`` every source's
    smoothed total, and ``total`` that of the language.
    """
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs = batch.column("lang").dictionary_encode()
            for k, lang in enumerate(langs.dictionary):
                rows = batch.filter(pc.equal(langs.indices, k))
                totals = np.array(rows.column("totals")[0].as_py(), np.int64)
                step = max(1, BLOCK_CELLS // len(totals))
                sums = np.zeros((len(totals), len(totals)), np.int64)
                for first in range(0, rows.num_rows, step):
                    part = rows.slice(first, step)
                    used = part.column("used")
                    source, n = (column.to_numpy() for column in used.flatten().flatten())
                    counts = np.zeros((len(part), len(totals)), np.int64)
                    counts[np.repeat(np.arange(len(part)), pc.list_value_length(used).to_numpy()), source] = n
                    p = per_billion(counts + 1, totals)
                    for i in range(len(totals)):
                        sums[i] += ((p[:, i:i + 1] - p) ** 2 // p).sum(axis=0)
                    q = per_billion(counts.sum(axis=1, keepdims=True) + 1, part.column("total").to_numpy()[:, None])
                    term, source = np.nonzero((counts > 0) & (p > q))
                    yield pa.RecordBatch.from_pydict({
                        "lang": pa.repeat(lang, len(term)), "i": source.astype(np.int32), "j": pa.nulls(len(term), pa.int32()),
                        "term": part.column("term").take(pa.array(term)), "value": ((p - q) ** 2 // q)[term, source]})
                i, j = np.divmod(np.arange(sums.size, dtype=np.int32), len(totals))
                yield pa.RecordBatch.from_pydict({
                    "lang": pa.repeat(lang, len(i)), "i": i.astype(np.int32), "j": j.astype(np.int32),
                    "term": pa.nulls(len(i), pa.string()), "value": sums.ravel()})

    return map_batches(held, compare, "lang string, i int, j int, term string, value bigint")


def source_divergence(docs: DataFrame, least: int = LEAST_DOCUMENTS, top: int = TOP_TERMS) -> DataFrame:
    """(lang, source, part, item, value, rank): chi-square-like distances between sources, and the terms a source overuses.

    ``docs`` has text, lang and source; NULL counts as an empty string in each.
    Terms are runs of letters, with A-Z lower-cased.  A language keeps the
    terms that at least ``least`` of its documents hold.  A term's share p is
    1 + floor(10^9 (count + 1) / (all counts + kept terms)), and two shares
    differ by floor((p - q)^2 / q).

    Part ``pair`` has a row for each other source of the language, q being that
    source's shares, summed over all kept terms (0 if there are none).  Part
    ``term`` has the ``top`` terms that the source holds and uses more than the
    language as a whole.  Ranks go by value, then item.  An empty table gives
    no rows.  The pairs of a language grow with the square of its sources.
    """
    text = lambda name: F.coalesce(F.col(name).cast("string"), F.lit("")).alias(name)
    docs = docs.select(text("text"), text("lang"), text("source"))
    with Workspace(docs.sparkSession, "divergence") as work:
        found = work.write(local_terms(docs))
        kept = work.write(kept_terms(found, least, work))
        held = found.join(kept, ["lang", "term"]).select("lang", "term", F.explode(F.arrays_zip("sources", "counts")).alias("held"))
        counts = work.write(held.groupBy("lang", "term", F.col("held.sources").alias("source")).agg(F.sum("held.counts").alias("n")))
        terms = kept.groupBy("lang").agg(F.count(F.lit(1)).alias("terms"))
        totals = counts.groupBy("lang", "source").agg(F.sum("n").alias("total"))
        groups = docs.select("lang", "source").distinct().join(totals, ["lang", "source"], "left").join(terms, "lang", "left")
        sources = groups.fillna(0, ["total", "terms"]).groupBy("lang").agg(
            F.sort_array(F.collect_list(F.struct("source", F.expr("total + terms AS total")))).alias("sources"),
            (F.sum("total") + F.max("terms")).alias("total"))
        sources = work.write(sources)
        numbered = work.write(sources.select("lang", F.posexplode("sources").alias("i", "s")).select("lang", "i", "s.source"))

        held = join_dimension(counts, numbered, ["lang", "source"], "inner").groupBy("lang", "term").agg(F.collect_list(F.struct("i", "n")).alias("used"))
        held = join_dimension(held, sources.select("lang", F.col("sources.total").alias("totals"), "total"), "lang", "inner")
        distances = work.write(compared(held))
        sums = distances.where("j IS NOT NULL").groupBy("lang", "i", "j").agg(F.sum("value").alias("value"))
        other = numbered.select("lang", F.col("i").alias("j"), F.col("source").alias("item"))
        pairs = numbered.join(other, "lang").where("i <> j").join(sums, ["lang", "i", "j"], "left").select(
            "lang", "source", F.lit("pair").alias("part"), "item", F.coalesce("value", F.lit(0)).alias("value"))
        used = join_dimension(distances.where("j IS NULL"), numbered, ["lang", "i"], "inner").select(
            "lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), "value")

        in_group = Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item")
        ranked = lambda rows: rows.withColumn("rank", F.row_number().over(in_group))
        return materialize(ranked(pairs).union(ranked(used).where(F.col("rank") <= top)), "divergence")
