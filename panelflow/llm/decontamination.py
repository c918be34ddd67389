"""Find benchmark passages in a corpus through a distributed positional inverted index.

``build_index`` cuts the corpus into blocks of documents and stores, per
block, every term with the ascending list of its positions.  ``find_phrases``
looks benchmark phrases up in each block: it starts from the phrase's rarest
term there, shifts the position lists of the other terms by their offset in
the phrase, and keeps the positions that all lists share.  No document is
compared with a benchmark text, nothing is shuffled, and a phrase with a term
that a block lacks costs that block nothing.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelflow.llm.batches import map_batches
from panelflow.llm.textbytes import LOWER, Texts, byte_table, find_words, flat_texts, hash_words, slices
from panelflow.sources.tables import Workspace, materialize

# Letters, digits and everything outside ASCII; the texts are lower-cased first.
TERM_BYTES = byte_table(bytes(range(0x30)) + bytes(range(0x3A, 0x61)) + bytes(range(0x7B, 0x80)))

BLOCK_BYTES = 2 << 20
# Leaves room for a few words put into a phrase of 13.
NEAR_WORDS = 16
# Phrases are broadcast, at 8 bytes a word; larger sets of items are looked up in parts.
MOST_PHRASE_WORDS = 10_000_000

BLOCKS = "doc_ids array<bigint>, first array<int>, terms binary, lists binary, positions binary"
MATCHES = ("doc_id bigint, n_words bigint, n_hit bigint, item_ids array<string>, "
           "spans array<struct<start:int,end:int>>, near_item_ids array<string>")
MATCH = pa.schema([("doc_id", pa.int64()), ("n_words", pa.int64()), ("n_hit", pa.int64()), ("item_ids", pa.list_(pa.string())),
                   ("spans", pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))), ("near_item_ids", pa.list_(pa.string()))])


def term_hashes(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    lowered = Texts(LOWER[texts.data], texts.offsets)
    words = find_words(lowered, TERM_BYTES)
    return hash_words(lowered.data, words), words.offsets


def build_index(docs: DataFrame) -> DataFrame:
    """Positional index of (doc_id, text) rows, one row per block of documents.

    Positions count the words of a block, with one place left free after each
    document so that no phrase runs from one into the next.  ``first`` holds
    each document's first position and, at the end, the block's length.
    """
    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in slices(batches, "text", BLOCK_BYTES):
            hashes, offsets = term_hashes(flat_texts(rows.column("text")))
            n_words = np.diff(offsets)
            positions = np.arange(len(hashes)) + np.repeat(np.arange(len(n_words)), n_words)
            order = np.argsort(hashes, kind="stable")
            ordered = hashes[order]
            lists = np.flatnonzero(np.concatenate([[True], ordered[1:] != ordered[:-1]])) if len(hashes) else order
            first = (offsets + np.arange(len(offsets))).astype(np.int32)
            yield pa.RecordBatch.from_pydict({
                "doc_ids": pa.array([rows.column("doc_id").to_pylist()], pa.list_(pa.int64())),
                "first": pa.array([first], pa.list_(pa.int32())),
                "terms": pa.array([ordered[lists].tobytes()], pa.binary()),
                "lists": pa.array([np.append(lists, len(hashes)).astype(np.int32).tobytes()], pa.binary()),
                "positions": pa.array([positions[order].astype(np.int32).tobytes()], pa.binary())})

    return map_batches(docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string")), build, BLOCKS)


class Phrases:
    """Windows of ``length`` consecutive words of every item; a shorter item is one window."""

    def __init__(self, item_ids: list[str | None], texts: pa.Array, length: int) -> None:
        self.words, offsets = term_hashes(flat_texts(texts))
        n = np.diff(offsets)
        count = np.where(n == 0, 0, np.maximum(n - length + 1, 1))
        item = np.repeat(np.arange(len(n)), count)
        self.starts = offsets[item] + np.arange(len(item)) - np.repeat(np.cumsum(count) - count, count)
        self.lengths = np.minimum(n, length)[item]
        self.items = [item_ids[i] for i in item]


class Block:
    """One row of the index, opened for lookups."""

    def __init__(self, row: dict) -> None:
        self.doc_ids = np.array(row["doc_ids"], dtype=np.int64)
        self.first = np.array(row["first"], dtype=np.int64)
        self.terms = np.frombuffer(row["terms"], dtype=np.uint64)
        self.lists = np.frombuffer(row["lists"], dtype=np.int32)
        self.positions = np.frombuffer(row["positions"], dtype=np.int32)

    def places(self, words: np.ndarray) -> np.ndarray:
        """Index of each word's position list, -1 where the block lacks the word."""
        if not len(self.terms):
            return np.full(len(words), -1)
        at = np.minimum(np.searchsorted(self.terms, words), len(self.terms) - 1)
        return np.where(self.terms[at] == words, at, -1)

    def posting(self, place: int) -> np.ndarray:
        return self.positions[self.lists[place]:self.lists[place + 1]]

    def phrase(self, places: np.ndarray) -> np.ndarray:
        """First positions of all exact occurrences of the words whose lists are ``places``."""
        by_length = np.argsort(self.lists[places + 1] - self.lists[places], kind="stable")
        rarest = by_length[0]
        starts = self.posting(places[rarest]) - rarest
        for k in by_length[1:]:
            starts = starts[_contains(self.posting(places[k]), starts + k)]
            if not len(starts):
                break
        return starts

    def near(self, places: np.ndarray, distance: int) -> np.ndarray:
        """First positions of stretches of ``distance`` words in one document that hold all words, in any order."""
        places = np.unique(places)
        places = places[np.argsort(self.lists[places + 1] - self.lists[places], kind="stable")]
        rarest = self.posting(places[0])
        # A stretch lies around the rarest word, so places without the other words near it are left out first.
        centres = self._with_all(places[1:], rarest, distance - 1, distance - 1)
        doc = np.searchsorted(self.first, centres, side="right") - 1
        starts = np.unique(np.maximum(centres[:, None] - np.arange(distance), self.first[doc][:, None]))
        return self._with_all(places, starts, 0, distance - 1)

    def _with_all(self, places: np.ndarray, at: np.ndarray, before: int, after: int) -> np.ndarray:
        """Those positions with every word from ``before`` words before to ``after`` words after them in the same document."""
        for place in places:
            if not len(at):
                break
            doc = np.searchsorted(self.first, at, side="right")
            low = np.maximum(at - before, self.first[doc - 1])
            high = np.minimum(at + after, self.first[doc] - 2)
            others = self.posting(place)
            at = at[np.searchsorted(others, low) < np.searchsorted(others, high, side="right")]
        return at


def _contains(ascending: np.ndarray, values: np.ndarray) -> np.ndarray:
    at = np.minimum(np.searchsorted(ascending, values), len(ascending) - 1)
    return ascending[at] == values


def _spans(covered: np.ndarray) -> list[dict]:
    edges = np.flatnonzero(np.diff(np.concatenate([[0], covered, [0]]))).reshape(-1, 2).tolist()
    return [{"start": a, "end": b} for a, b in edges]


def find_phrases(index: DataFrame, items: DataFrame, length: int = 13, distance: int | None = None) -> DataFrame:
    """One row per indexed document: its words, those inside benchmark phrases, and the items they come from.

    ``items`` has item_id and text.  ``spans`` lists the hit word ranges.  With
    ``distance``, ``near_item_ids`` adds the items that have a window whose words
    all lie in one stretch of that many words, in any order.  NULL and
    wordless texts match nothing; an item without an id still hits but is not
    listed.  Items of more than about ``MOST_PHRASE_WORDS`` words are looked up
    in parts, and then each doc_id must be unique.
    """
    items = items.select(F.col("item_id").cast("string").alias("item_id"), F.col("text").cast("string").alias("text"))
    n_bytes = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n_parts = -(-n_bytes // (2 * MOST_PHRASE_WORDS))
    if n_parts <= 1:
        return look_up(index, items, length, distance)
    part = F.pmod(F.xxhash64("item_id", "text"), F.lit(n_parts))
    with Workspace(index.sparkSession, "phrases") as work:
        found = [work.write(look_up(index, items.where(part == k), length, distance)) for k in range(n_parts)]
        return materialize(united(found), "phrases")


def united(found: list[DataFrame]) -> DataFrame:
    """One row per document from the matches of several sets of items."""
    lists = ("item_ids", "spans", "near_item_ids")
    gathered = reduce(DataFrame.union, found).groupBy("doc_id").agg(
        F.first("n_words").alias("n_words"), *[F.flatten(F.collect_list(name)).alias(name) for name in lists])

    def unite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch.to_pylist()
            for row in rows:
                edges = np.zeros(row["n_words"] + 1, dtype=np.int64)
                np.add.at(edges, np.array([span["start"] for span in row["spans"]], dtype=np.int64), 1)
                np.add.at(edges, np.array([span["end"] for span in row["spans"]], dtype=np.int64), -1)
                covered = (np.cumsum(edges) > 0).astype(np.int64)
                row |= {"n_hit": int(covered.sum()), "spans": _spans(covered),
                        "item_ids": sorted(set(row["item_ids"])), "near_item_ids": sorted(set(row["near_item_ids"]))}
            yield pa.RecordBatch.from_pylist(rows, schema=MATCH)

    return map_batches(gathered, unite, MATCHES)


def look_up(index: DataFrame, items: DataFrame, length: int, distance: int | None) -> DataFrame:
    """``find_phrases`` for items that can be broadcast."""
    table = items.toArrow().combine_chunks()
    texts = table.column("text").combine_chunks()
    phrases = index.sparkSession.sparkContext.broadcast(Phrases(table.column("item_id").to_pylist(), texts, length))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted = phrases.value
        for batch in batches:
            for k in range(batch.num_rows):
                yield search(Block(batch.slice(k, 1).to_pylist()[0]), wanted, distance)

    return map_batches(index, find, MATCHES)


def search(block: Block, phrases: Phrases, distance: int | None) -> pa.RecordBatch:
    places = block.places(phrases.words)
    lacking = np.concatenate([[0], np.cumsum(places < 0)])
    possible = np.flatnonzero(lacking[phrases.starts + phrases.lengths] == lacking[phrases.starts])
    n_docs = len(block.doc_ids)
    edges = np.zeros(int(block.first[-1]) + 1, dtype=np.int64)
    found: dict[int, set] = {}
    close: dict[int, set] = {}
    for w in possible:
        a, n = phrases.starts[w], phrases.lengths[w]
        starts = block.phrase(places[a:a + n])
        np.add.at(edges, starts, 1)
        np.add.at(edges, starts + n, -1)
        hits = [(found, starts)] if distance is None else [(found, starts), (close, block.near(places[a:a + n], distance))]
        for kind, at in hits:
            for doc in np.unique(np.searchsorted(block.first, at, side="right") - 1).tolist():
                kind.setdefault(doc, set()).add(phrases.items[w])
    covered = (np.cumsum(edges) > 0).astype(np.int64)
    total = np.concatenate([[0], np.cumsum(covered)])
    named = lambda kind, doc: sorted(i for i in kind.get(doc, ()) if i is not None)
    return pa.RecordBatch.from_pydict({
        "doc_id": block.doc_ids,
        "n_words": np.diff(block.first) - 1,
        "n_hit": total[block.first[1:]] - total[block.first[:-1]],
        "item_ids": pa.array([named(found, d) for d in range(n_docs)], pa.list_(pa.string())),
        "spans": pa.array([_spans(covered[block.first[d]:block.first[d + 1]]) if d in found else [] for d in range(n_docs)],
                          pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))),
        "near_item_ids": pa.array([named(close, d) for d in range(n_docs)], pa.list_(pa.string()))})


def contamination(docs: DataFrame, items: DataFrame, index_path: str, length: int = 13, distance: int | None = None) -> DataFrame:
    """Index ``docs`` at ``index_path`` and report benchmark phrases per document.

    A document is contaminated when at least a twentieth of its words, and at
    least one, lie in benchmark phrases.  Items found only by ``distance`` are
    listed but do not count.
    """
    build_index(docs).write.parquet(index_path)
    found = find_phrases(docs.sparkSession.read.parquet(index_path), items, length, distance)
    return found.withColumn("contaminated", F.expr("n_hit > 0 AND 20 * n_hit >= n_words"))
