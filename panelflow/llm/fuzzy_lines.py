"""Near-identical lines across a corpus, by shared parts and by SimHash.

A line with one changed place keeps nearly half of its text before or after
it, and a line with several keeps some runs of words.  Lines therefore meet
under their first and last halves and under their runs of six words, counted
from either end; very short lines meet under what is left without one letter.

Long lines may also be shifted against each other by a word here and there.
Every line gets a 64-bit SimHash of its words.  Two hashes that differ in at
most three bits agree in at least two of five blocks, so lines also meet under
every pair of blocks.  A pair counts if its edit similarity is high enough.

Lines that meet too many others by hash meet again under four of seven blocks,
which tells unrelated lines apart.  What then still meets in large numbers are
mostly copies of one line with small changes.  Their pairs are not listed: each
line is compared with two central ones, and only lines that this leaves outside
their bucket's largest group are compared with all the others.

Texts move once: hashes are computed where the lines are read, and text is
fetched again only for lines with a candidate partner.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from itertools import accumulate, combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelflow.llm.components import components
from panelflow.sources.tables import Workspace, materialize

MOST_BITS = 3
SIMILARITY_PERCENT = 90
# Hashes of fewer words say little.
LEAST_WORDS = 5
PART_WORDS = 6
# Widths of the blocks that a hash is cut into, and how many of them two close hashes have in common.
BLOCKS = (13, 13, 13, 13, 12), 2
FINE_BLOCKS = (10, 9, 9, 9, 9, 9, 9), 4
# Buckets up to this size compare all their members.
SMALL_BUCKET = 32

# Spreads 4 bits to the lowest bit of four 16-bit counters, so one long sums four bits of the hashes.
SPREAD, LANES = 0x0000200040008001, 0x0001000100010001


def normalised(line: F.Column) -> F.Column:
    """Lower case, with every run of other characters than letters and digits as one space."""
    return F.trim(F.regexp_replace(F.lower(line), r"[^\p{L}\p{N}]+", " "))


def lines(docs: DataFrame) -> DataFrame:
    """Every line with a letter or digit: doc_id, its number from 0, and its normalised text."""
    split = docs.select("doc_id", F.posexplode(F.split("text", "\n", -1)).alias("line", "raw"))
    return split.select("doc_id", "line", normalised(F.col("raw")).alias("norm")).where("norm <> ''")


def hashed_lines(docs: DataFrame) -> DataFrame:
    """doc_id, line, line_id (hash of the normalised text), n_words and simhash of every line."""
    words = lines(docs).select("doc_id", "line", F.xxhash64("norm").alias("line_id"), F.explode(F.split("norm", " ")).alias("word"))
    hashed = words.select("doc_id", "line", "line_id", F.xxhash64(F.lit(7), "word").alias("h"))
    counters = [F.try_sum(F.expr(f"((shiftrightunsigned(h, {4 * g}) & 15L) * {SPREAD}L) & {LANES}L")).alias(f"c{g}") for g in range(16)]
    counted = hashed.groupBy("doc_id", "line", "line_id").agg(F.count(F.lit(1)).alias("n_words"), *counters)
    bits = [f"IF(2 * (shiftrightunsigned(c{g}, {16 * k}) & 65535L) > n_words, {1 << (4 * g + k)}L, 0L)"
            if 4 * g + k < 63 else f"IF(2 * (shiftrightunsigned(c{g}, {16 * k}) & 65535L) > n_words, shiftleft(1L, 63), 0L)"
            for g in range(16) for k in range(4)]
    return counted.select("doc_id", "line", "line_id", "n_words", F.coalesce(F.expr(" | ".join(bits)), F.lit(0)).alias("simhash"))


def block_keys(widths: tuple[int, ...], agreeing: int) -> F.Column:
    """One key per choice of ``agreeing`` blocks: the choice's number and the bits of its blocks."""
    blocks = list(zip(accumulate(widths, initial=0), widths))
    keys = []
    for n, chosen in enumerate(combinations(blocks, agreeing)):
        key = f"{n}L"
        for first, width in chosen:
            key = f"shiftleft({key}, {width}) | (shiftrightunsigned(simhash, {first}) & {(1 << width) - 1}L)"
        keys.append(F.expr(key))
    return F.array(*keys)


def part_keys(percent: int) -> F.Column:
    """Keys of the parts of ``norm`` that a similar line is likely to share.

    Up to 19 letters, 90 % leave room for one edit, and two such lines are
    equal once the right letter is left out of either or both.  Halves have
    lengths from a geometric series, two per line, so that lines of slightly
    different length have one in common.
    """
    tiny = "transform(sequence(0, n_chars), i -> xxhash64(0, concat(left(norm, i), substr(norm, i + 2))))"
    step = f"CAST(floor(ln({percent / 200} * n_chars) / ln(1.2)) AS INT)"
    length = "CAST(power(1.2, s) AS INT)"
    halves = f"flatten(transform(array({step}, {step} - 1), s -> array(xxhash64(1, s, left(norm, {length})), xxhash64(2, s, right(norm, {length})))))"
    runs = (f"flatten(transform(sequence(0, size(words) DIV {PART_WORDS} - 1), j -> array("
            f"xxhash64(3, j, slice(words, {PART_WORDS} * j + 1, {PART_WORDS})), "
            f"xxhash64(4, j, slice(words, size(words) - {PART_WORDS} * (j + 1) + 1, {PART_WORDS})))))")
    none = "CAST(array() AS array<bigint>)"
    return F.expr(f"concat(IF(n_chars < 20, {tiny}, {none}), IF(n_chars >= 18, {halves}, {none}), "
                  f"IF(size(words) >= {2 * PART_WORDS}, {runs}, {none}))")


def part_members(docs: DataFrame, percent: int, work: Workspace) -> DataFrame:
    """(key, line_id, mark, size) of the lines that share a part with others; ``mark`` is the line's length."""
    split = lines(docs).select(F.xxhash64("norm").alias("line_id"), "norm", F.char_length("norm").cast("bigint").alias("n_chars"),
                               F.split("norm", " ").alias("words"))
    keyed = split.select("line_id", F.col("n_chars").alias("mark"), F.explode(part_keys(percent)).alias("key"))
    buckets = work.write(keyed.groupBy("key").agg(F.min("line_id").alias("low"), F.max("line_id").alias("high"), F.count(F.lit(1)).alias("size"))
                         .where("low < high").select("key", "size"))
    return work.write(keyed.join(buckets, "key").distinct())


def close(left: str, right: str) -> F.Column:
    return F.bit_count(F.col(left).bitwiseXOR(F.col(right))) <= MOST_BITS


def as_long(percent: int) -> Callable[[str, str], F.Column]:
    """Whether two lengths allow the edit similarity."""
    return lambda left, right: 100 * F.least(left, right) >= percent * F.greatest(left, right)


def bucket_members(hashed: DataFrame, blocks: tuple[tuple[int, ...], int], work: Workspace) -> DataFrame:
    """(key, line_id, mark, size) of the lines that share a key with others; ``size`` counts the key's lines, ``mark`` is the hash."""
    keyed = hashed.select("line_id", F.col("simhash").alias("mark"), F.explode(block_keys(*blocks)).alias("key"))
    buckets = work.write(keyed.groupBy("key").agg(F.count(F.lit(1)).alias("size")).where("size > 1"))
    return work.write(keyed.join(buckets, "key"))


def pairs_within(members: DataFrame, near: Callable[[str, str], F.Column]) -> DataFrame:
    """All pairs (a, b) of the small buckets whose marks are ``near``."""
    small = members.where(F.col("size") <= SMALL_BUCKET)
    other = small.select("key", F.col("line_id").alias("other_id"), F.col("mark").alias("other_mark"))
    return small.join(other, "key").where((F.col("line_id") < F.col("other_id")) & near("mark", "other_mark")).select(
        F.col("line_id").alias("a"), F.col("other_id").alias("b"))


def pairs_with_centres(crowded: DataFrame, near: Callable[[str, str], F.Column], work: Workspace) -> DataFrame:
    """Close pairs of each line with its bucket's smallest and largest mark."""
    found = []
    for pick in (F.min_by, F.max_by):
        centres = work.write(crowded.groupBy("key").agg(pick(F.struct("line_id", "mark"), F.struct("mark", "line_id")).alias("centre"))
                             .select("key", F.col("centre.line_id").alias("centre"), F.col("centre.mark").alias("centre_mark")))
        found.append(crowded.join(centres, "key").where((F.col("line_id") != F.col("centre")) & near("mark", "centre_mark"))
                     .select(F.least("line_id", "centre").alias("a"), F.greatest("line_id", "centre").alias("b")))
    return found[0].union(found[1])


def pairs_across_groups(crowded: DataFrame, groups: DataFrame, near: Callable[[str, str], F.Column], work: Workspace) -> DataFrame:
    """Close pairs of lines of different groups in the same bucket.

    One line of each such pair lies outside the bucket's largest group, so the
    pairs inside that group are never formed.
    """
    placed = work.write(crowded.join(groups, crowded.line_id == groups.id, "left").select(
        "key", "line_id", "mark", F.coalesce("component", "line_id").alias("component")))
    sizes = placed.groupBy("key", "component").agg(F.count(F.lit(1)).alias("n"))
    largest = work.write(sizes.groupBy("key").agg(F.max_by("component", F.struct("n", "component")).alias("largest"), F.count(F.lit(1)).alias("n"))
                         .where("n > 1").select("key", "largest"))
    outside = placed.join(largest, "key").where("component <> largest").select(
        "key", F.col("line_id").alias("other_id"), F.col("mark").alias("other_mark"), F.col("component").alias("other_component"))
    return placed.join(outside, "key").where((F.col("component") != F.col("other_component")) & near("mark", "other_mark")).select(
        F.least("line_id", "other_id").alias("a"), F.greatest("line_id", "other_id").alias("b"))


def edit_similar(a: str, b: str, percent: int) -> F.Column:
    """Whether the edit distance is within ``100 - percent`` % of the longer text.

    The search stops at a literal bound, and its cost grows with that bound, so
    each length class has its own.
    """
    longer = f"greatest(char_length({a}), char_length({b}))"
    shorter = f"least(char_length({a}), char_length({b}))"
    sizes = [int(40 * 1.25 ** k) for k in range(36)]
    classes = " ".join(f"WHEN {longer} <= {size} THEN levenshtein({a}, {b}, {size * (100 - percent) // 100 + 1})" for size in sizes)
    # Beyond its bound levenshtein gives -1, which the mask turns into the largest integer.
    distance = f"(CASE {classes} ELSE levenshtein({a}, {b}) END) & {(1 << 31) - 1}"
    return F.expr(f"100 * {shorter} >= {percent} * {longer} AND 100L * ({distance}) <= (100 - {percent}) * {longer}")


def repeated_lines(docs: DataFrame, percent: int = SIMILARITY_PERCENT) -> DataFrame:
    """Lines to drop so that one occurrence of each group of near-identical lines stays.

    Returns doc_id, n_lines (lines with a letter or digit), dropped (their
    numbers from 0, ascending) for every document that loses a line.  The
    occurrence with the smallest doc_id, then line number, stays.  Lines with
    equal normalised text are always one group.  NULL and empty texts have no lines.
    """
    docs = docs.select("doc_id", "text")
    with Workspace(docs.sparkSession, "fuzzy_lines") as work:
        found = work.write(hashed_lines(docs))
        distinct = work.write(found.groupBy("line_id", "simhash", "n_words").agg(F.min("doc_id").alias("doc_id")))
        members = bucket_members(distinct.where(F.col("n_words") >= LEAST_WORDS), BLOCKS, work)
        busy = members.where(F.col("size") > SMALL_BUCKET).select("line_id", F.col("mark").alias("simhash")).distinct()
        fine = bucket_members(busy, FINE_BLOCKS, work)
        parts = part_members(docs, percent, work)
        of_crowd = lambda found: found.where(F.col("size") > SMALL_BUCKET).select("key", "line_id", "mark")
        crowds = [(of_crowd(fine), close), (of_crowd(parts), as_long(percent))]
        pairs = pairs_within(members, close).union(pairs_within(fine, close)).union(pairs_within(parts, as_long(percent)))
        for crowded, near in crowds:
            pairs = pairs.union(pairs_with_centres(crowded, near, work))
        pairs = work.write(pairs.distinct())

        sought = pairs.select(F.col("a").alias("line_id")).union(pairs.select("b"))
        for crowded, _ in crowds:
            sought = sought.union(crowded.select("line_id"))
        sought = sought.distinct()
        sought = work.write(sought.join(distinct, "line_id").select("line_id", "doc_id"))
        holders = work.write(sought.select("doc_id").distinct())
        texts = lines(docs.join(holders, "doc_id")).select("doc_id", F.xxhash64("norm").alias("line_id"), "norm")
        texts = work.write(texts.join(sought, ["line_id", "doc_id"]).groupBy("line_id").agg(F.min("norm").alias("norm")))
        left = texts.select(F.col("line_id").alias("a"), F.col("norm").alias("text_a"))
        right = texts.select(F.col("line_id").alias("b"), F.col("norm").alias("text_b"))
        similar = lambda found: found.join(left, "a").join(right, "b").where(edit_similar("text_a", "text_b", percent)).select("a", "b")

        links = work.write(similar(pairs))
        groups = components(links, work)
        across = [pairs_across_groups(crowded, groups, near, work) for crowded, near in crowds if not crowded.isEmpty()]
        if across:
            more = work.write(similar(reduce(DataFrame.union, across).distinct().join(pairs, ["a", "b"], "left_anti")))
            if not more.isEmpty():
                groups = components(links.union(more), work)

        grouped = found.join(groups, found.line_id == groups.id, "left").select(
            "doc_id", "line", F.coalesce("component", "line_id").alias("group_id"))
        grouped = work.write(grouped)
        firsts = work.write(grouped.groupBy("group_id").agg(F.count(F.lit(1)).alias("size"), F.min("doc_id").alias("first_doc")).where("size > 1"))
        shared = work.write(grouped.join(firsts, "group_id").select("doc_id", "line", "group_id", "first_doc"))
        first_lines = work.write(shared.where("doc_id = first_doc").groupBy("group_id").agg(F.min("line").alias("first_line")))
        surplus = shared.join(first_lines, "group_id").where("doc_id <> first_doc OR line <> first_line")
        dropped = work.write(surplus.groupBy("doc_id").agg(F.sort_array(F.collect_list("line")).alias("dropped")))
        counts = found.groupBy("doc_id").agg(F.count(F.lit(1)).alias("n_lines"))
        return materialize(counts.join(dropped, "doc_id").select("doc_id", "n_lines", "dropped"), "fuzzy_lines")
