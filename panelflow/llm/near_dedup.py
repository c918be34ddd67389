"""Near-duplicate documents by min-max hashing of word shingles.

Each document's shingle set is hashed under 64 permutations, and both the
smallest and the largest value of each are kept: 128 signature values for the
price of 64.  Four values make a band, and documents with an equal band are
candidates.  With 32 bands, a pair at similarity 0.8 shares none in fewer than
one case in ten million.

A bucket of equal bands may hold any number of documents, so its pairs are
never listed.  Documents with equal shingle sets are first reduced to one.
Then each document is compared with its bucket's most central member, the one
that shares most bands with others, which puts most copies into one group.
Where a bucket still holds several groups, every member outside its largest
group is compared with all members of other groups.  Crowded buckets do this in
blocks of bounded size, which return no more links than they have members.
Every link is confirmed on the full shingle sets.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelflow.llm.batches import map_batches
from panelflow.llm.components import components
from panelflow.llm.textbytes import LOWER, NOT_SPACE, Texts, find_words, flat_texts, hash_words, mix, slices, windows
from panelflow.sources.tables import Workspace, materialize

PERMUTATIONS = 64
BAND_VALUES = 4
BANDS = 2 * PERMUTATIONS // BAND_VALUES
# Buckets up to this size list the pairs of different groups; larger ones compare blocks of members.
SMALL_BUCKET = 16
# Size of a block: documents, and shingles in all their sets.
BLOCK_DOCS = 256
BLOCK_SHINGLES = 1 << 19

FACTORS = (mix(np.arange(1, PERMUTATIONS + 1)) >> np.uint64(32)).astype(np.uint32) | np.uint32(1)
TERMS = (mix(np.arange(1001, PERMUTATIONS + 1001)) >> np.uint64(32)).astype(np.uint32)


def shingle_sets(column: pa.Array, words: int) -> list[np.ndarray]:
    """Sorted distinct hashes of each text's ``words``-word shingles; a shorter text is one shingle, an empty one none."""
    texts = flat_texts(column)
    texts = Texts(LOWER[texts.data], texts.offsets)
    found = find_words(texts, NOT_SPACE)
    hashes = hash_words(texts.data, found)
    joined, first = windows(hashes, found.offsets, words)
    bounds = np.searchsorted(first, found.offsets)
    sets = [np.unique(joined[a:b]) for a, b in zip(bounds[:-1], bounds[1:])]
    n_words = np.diff(found.offsets)
    for k in np.flatnonzero((n_words > 0) & (n_words < words)):
        own = hashes[found.offsets[k]:found.offsets[k + 1]]
        sets[k] = windows(own, np.array([0, len(own)]), len(own))[0]
    return sets


def min_max(shingles: np.ndarray) -> np.ndarray:
    """Smallest, then largest, hash of a non-empty set under each permutation."""
    low = np.full(PERMUTATIONS, np.iinfo(np.uint32).max, dtype=np.uint32)
    high = np.zeros(PERMUTATIONS, dtype=np.uint32)
    short = (shingles >> np.uint64(32)).astype(np.uint32)
    for k in range(0, len(short), 8192):
        values = short[None, k:k + 8192] * FACTORS[:, None] + TERMS[:, None]
        low = np.minimum(low, values.min(axis=1))
        high = np.maximum(high, values.max(axis=1))
    return np.concatenate([low, high])


def signatures(docs: DataFrame, words: int) -> DataFrame:
    """Per document: size and digest of its shingle set, and its band keys."""
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in slices(batches, "text"):
            sets = shingle_sets(rows.column("text"), words)
            values = np.array([min_max(s) if len(s) else np.zeros(2 * PERMUTATIONS, np.uint32) for s in sets]).astype(np.uint64)
            bands = np.tile(np.arange(BANDS, dtype=np.uint64), (len(sets), 1))
            for k in range(BAND_VALUES):
                bands = mix(bands * np.uint64(0x9E3779B97F4A7C15) + values[:, k::BAND_VALUES])
            yield pa.RecordBatch.from_pydict({
                "doc_id": rows.column("doc_id"),
                "n_shingles": np.array([len(s) for s in sets], dtype=np.int64),
                "digest": pa.array([hashlib.blake2b(s.tobytes(), digest_size=16).digest() for s in sets], pa.binary()),
                "bands": pa.array(list(bands.view(np.int64)), pa.list_(pa.int64()))})

    return map_batches(
        docs.select("doc_id", "text"), sign, "doc_id bigint, n_shingles bigint, digest binary, bands array<bigint>")


def full_sets(docs: DataFrame, words: int) -> DataFrame:
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in slices(batches, "text"):
            sets = [s.view(np.int64) for s in shingle_sets(rows.column("text"), words)]
            yield pa.RecordBatch.from_pydict({"doc_id": rows.column("doc_id"), "shingles": pa.array(sets, pa.list_(pa.int64()))})

    return map_batches(docs.select("doc_id", "text"), read, "doc_id bigint, shingles array<bigint>")


def confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose full sets share at least ``percent`` of their union."""
    left = sets.select(F.col("doc_id").alias("a"), F.col("shingles").alias("sa"))
    right = sets.select(F.col("doc_id").alias("b"), F.col("shingles").alias("sb"))
    shared = pairs.join(right, "b").join(left, "a").select(
        "a", "b", F.size(F.array_intersect("sa", "sb")).alias("both"), (F.size("sa") + F.size("sb")).alias("sizes"))
    return shared.where(F.expr(f"100 * both >= {percent} * (sizes - both)")).select("a", "b")


def central_pairs(members: DataFrame, work: Workspace) -> DataFrame:
    """Each bucket member with the bucket's member that shares most bands with other documents."""
    shared = work.write(members.groupBy("doc_id").agg(F.sum("size").alias("shared")))
    centres = work.write(members.join(shared, "doc_id").groupBy("band").agg(F.max_by("doc_id", F.struct("shared", "doc_id")).alias("centre")))
    return (members.select("band", "doc_id").join(centres, "band").where("doc_id <> centre")
            .select(F.col("centre").alias("a"), F.col("doc_id").alias("b")).distinct())


def split_buckets(members: DataFrame, groups: DataFrame, work: Workspace) -> DataFrame:
    """Members of the buckets that hold several groups; ``outside`` marks those outside the bucket's largest group."""
    placed = work.write(members.join(groups, members.doc_id == groups.id, "left").select(
        "band", "doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component")))
    sizes = placed.groupBy("band", "component").agg(F.count(F.lit(1)).alias("n"), F.sum("n_shingles").alias("shingles"))
    split = sizes.groupBy("band").agg(
        F.max(F.struct("n", "component", "shingles")).alias("top"), F.count(F.lit(1)).alias("groups"),
        F.sum("n").alias("size"), F.sum("shingles").alias("shingles")).where("groups > 1").select(
        "band", "size", "shingles", F.col("top.component").alias("largest"),
        F.expr("size - top.n").alias("size_outside"), F.expr("shingles - top.shingles").alias("shingles_outside"))
    return work.write(placed.join(split, "band").withColumn("outside", F.expr("component <> largest")).drop("largest"))


def pairs_across_groups(members: DataFrame) -> DataFrame:
    """Pairs (a, b) of members of the same bucket but of different groups."""
    other = members.where("outside").select("band", F.col("doc_id").alias("other_id"), F.col("component").alias("other_component"))
    return members.join(other, "band").where("component <> other_component").select(
        F.least("doc_id", "other_id").alias("a"), F.greatest("doc_id", "other_id").alias("b")).distinct()


def common_sizes(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """Number of common elements of every set on the left with every set on the right."""
    shared = np.intersect1d(np.concatenate(left), np.concatenate(right))
    both = np.zeros((len(left), len(right)))
    for k in range(0, len(shared), 4096):
        part = shared[k:k + 4096]
        sides = []
        for sets in (left, right):
            held = np.zeros((len(sets), len(part)), np.float32)
            for row, values in zip(held, sets):
                values = values[np.searchsorted(values, part[0]):np.searchsorted(values, part[-1], side="right")]
                place = np.searchsorted(part, values)
                row[place[part[place] == values]] = 1
            sides.append(held)
        both += sides[0] @ sides[1].T
    return both


def joining_links(groups_a: np.ndarray, groups_b: np.ndarray) -> list[int]:
    """Indexes of links between groups that suffice to join all groups which the links join."""
    parent = {}

    def root(x: int) -> int:
        while parent.setdefault(x, x) != x:
            parent[x] = x = parent[parent[x]]
        return x

    kept = []
    for k, (a, b) in enumerate(zip(groups_a.tolist(), groups_b.tolist())):
        a, b = root(a), root(b)
        if a != b:
            parent[a] = b
            kept.append(k)
    return kept


def meeting_blocks(members: DataFrame) -> DataFrame:
    """Members of crowded buckets in the blocks (band, i, j) that compare them.

    Members outside the largest group are on the left, all members on the
    right.  Each side is cut into as many blocks as it needs, and every block
    on the left meets every one on the right.  Where few members are outside,
    the others are therefore listed once, however many they are.
    """
    def blocks(docs: str, shingles: str) -> F.Column:
        return F.ceil(F.greatest(F.col(docs) / BLOCK_DOCS, F.col(shingles) / BLOCK_SHINGLES)).cast("int")

    placed = members.withColumns({"rows": blocks("size_outside", "shingles_outside"), "columns": blocks("size", "shingles")})
    own, every = "CAST(pmod(xxhash64(doc_id), {0}) AS INT) AS {1}", "explode(sequence(0, {0} - 1)) AS {1}"
    left = placed.where("outside").selectExpr("band", "doc_id", "component", "true AS on_left", own.format("rows", "i"), every.format("columns", "j"))
    right = placed.selectExpr("band", "doc_id", "component", "false AS on_left", every.format("rows", "i"), own.format("columns", "j"))
    return left.union(right)


def links_across_groups(members: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) that join the groups of each crowded bucket, found block by block, each in a task of its own."""
    def compare(table: pa.Table) -> pa.Table:
        on_left = table.column("on_left").to_numpy()
        ids, groups = table.column("doc_id").to_numpy(), table.column("component").to_numpy()
        a = b = np.zeros(0, np.int64)
        if on_left.any() and not on_left.all():
            shingles = [s.values.to_numpy().view(np.uint64) for s in table.column("shingles")]
            one, other = np.flatnonzero(on_left), np.flatnonzero(~on_left)
            both = common_sizes([shingles[k] for k in one], [shingles[k] for k in other])
            sizes = np.array([len(s) for s in shingles])
            union = sizes[one][:, None] + sizes[other][None, :] - both
            row, column = np.nonzero((100 * both >= percent * union) & (groups[one][:, None] != groups[other][None, :]))
            kept = joining_links(groups[one[row]], groups[other[column]])
            a, b = ids[one[row[kept]]], ids[other[column[kept]]]
        return pa.table({"a": np.minimum(a, b), "b": np.maximum(a, b)})

    return meeting_blocks(members).join(sets, "doc_id").groupBy("band", "i", "j").applyInArrow(compare, "a bigint, b bigint").distinct()


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """(doc_id, n_shingles, component_id, kept): groups of documents linked by similar shingle sets.

    ``docs`` has a unique integer doc_id and text; other columns are not read.
    A-Z is lower-cased and words end at ASCII white space.  Two documents are
    linked when their sets share at least ``percent`` of their union.  A group
    is named after its smallest doc_id, which is the one kept.  NULL, empty and
    blank texts have no shingle and are linked with nothing.
    """
    docs = docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
    with Workspace(docs.sparkSession, "near_dedup") as work:
        signed = work.write(signatures(docs, words))
        classes = work.write(signed.where("n_shingles > 0").groupBy("digest").agg(F.min("doc_id").alias("doc_id")))
        banded = work.write(signed.join(classes.select("doc_id"), "doc_id", "left_semi")
                            .select("doc_id", "n_shingles", F.explode("bands").alias("band")))
        buckets = work.write(banded.groupBy("band").agg(F.count(F.lit(1)).alias("size")).where("size > 1"))
        members = work.write(banded.join(buckets, "band"))
        compared = work.write(members.select("doc_id").distinct())
        sets = work.write(full_sets(docs.join(compared, "doc_id"), words))

        central = work.write(central_pairs(members, work))
        links = work.write(confirmed(central, sets, percent))
        grouped = components(links, work)

        split = split_buckets(members, grouped, work)
        tested = central.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
        close = work.write(pairs_across_groups(split.where(F.col("size") <= SMALL_BUCKET)).join(tested, ["a", "b"], "left_anti"))
        crowded = links_across_groups(split.where(F.col("size") > SMALL_BUCKET), sets, percent)
        more = work.write(confirmed(close, sets, percent).union(crowded))
        if not more.isEmpty():
            grouped = components(links.union(more), work)

        named = work.write(classes.join(grouped, classes.doc_id == grouped.id, "left").select(
            "digest", F.coalesce("component", "doc_id").alias("component_id")))
        result = signed.join(named, "digest", "left").select(
            "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
        return materialize(result.withColumn("kept", F.expr("doc_id = component_id")), "near_dedup")
