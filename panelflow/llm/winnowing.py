"""Document fingerprints by winnowing.

A rolling hash covers every run of ``words`` consecutive words: each further
word shifts it by one bit and adds the word's own hash.  Of every ``window``
consecutive hashes the smallest is picked, the rightmost one if several are
equal.  Neighbouring windows mostly pick the same one, so about two in
``window + 1`` hashes make up the fingerprint.  Any passage of
``window + words - 1`` words that two texts share leaves a common hash in both
fingerprints, and the positions tell where.

The hashes of a text roll together: one step adds the next word to all of them.
A hash and its position are packed into one integer, so that the smallest
integer of a window is the hash to pick.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

GRAM_WORDS = 5
WINDOW = 8
# The upper 32 bits hold the hash; the lower ones count down from here, so that the later of two equal hashes is smaller.
LAST_POSITION = (1 << 31) - 1


def with_fingerprint(docs: DataFrame, text: str = "text", name: str = "marks", words: int = GRAM_WORDS, window: int = WINDOW) -> DataFrame:
    """Add the fingerprint of a text column: packed hashes by position, see ``positions`` and ``hashes``.

    Words are lower-cased and end at ASCII white space.  NULL, empty and blank
    texts have an empty fingerprint.  A text of fewer than ``words`` words has
    one hash, and one of fewer hashes than ``window`` keeps the smallest.
    Other columns stay; ``name`` is replaced if present.
    """
    kept = [F.col(f"`{c}`") for c in docs.columns if c != name]
    found = F.split(F.lower(F.coalesce(F.col(text), F.lit(""))), r"[\x20\x09-\x0D]+")
    rows = docs.select(*kept, F.transform(F.array_remove(found, ""), lambda word: F.xxhash64(word)).alias("_words"))
    rows = rows.select(*kept, F.expr(
        f"IF(size(_words) BETWEEN 1 AND {words - 1}, concat(_words, array_repeat(0L, {words} - size(_words))), _words)").alias("_words"))
    rows = rows.select(*kept, "_words", F.col("_words").alias("_rolled"))
    for k in range(1, words):
        rows = rows.select(*kept, "_words", F.expr(
            f"zip_with(_rolled, slice(_words, {k + 1}, size(_words)), (rolled, word) -> shiftleft(rolled, 1) ^ word)").alias("_rolled"))
    rows = rows.select(*kept, F.expr(
        f"transform(slice(_rolled, 1, greatest(size(_rolled) - {words - 1}, 0)), (rolled, i) -> (rolled & {-1 << 32}L) | ({LAST_POSITION}L - i))").alias("_least"))
    reach = 1
    while reach < window:
        step = min(reach, window - reach)
        rows = rows.select(*kept, F.expr(
            f"zip_with(_least, slice(_least, {step + 1}, size(_least)), (mark, later) -> least(mark, later))").alias("_least"))
        reach += step
    rows = rows.select(*kept, F.expr(f"slice(_least, 1, greatest(size(_least) - {window - 1}, least(size(_least), 1)))").alias("_least"))
    return rows.select(*kept, F.array_distinct("_least").alias(name))


def hashes(marks: str) -> F.Column:
    """The distinct hashes of a fingerprint."""
    return F.expr(f"array_distinct(transform({marks}, mark -> CAST(shiftright(mark, 32) AS INT)))")


def positions(marks: str) -> F.Column:
    """A fingerprint as (position, hash): the number of the first word of each picked run, from 0, and its hash."""
    return F.expr(f"transform({marks}, mark -> struct(CAST({LAST_POSITION}L - (mark & {(1 << 32) - 1}L) AS INT) AS position, "
                  "CAST(shiftright(mark, 32) AS INT) AS hash))")


def likeness(left: str, right: str) -> F.Column:
    """Share of two hash sets that both hold, from 0 to 1: twice the common hashes over all; 1 for two empty sets."""
    sizes = F.size(left) + F.size(right)
    return F.when(sizes == 0, F.lit(1.0)).otherwise(2.0 * F.size(F.array_intersect(left, right)) / sizes)
