"""Mix sources to target weights by Poisson replication."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelflow.operators.joins import attach_row, fits_broadcast
from panelflow.sources.tables import materialize

# A source's share of the mix grows with this power of its size, which lifts small sources.
SIZE_POWER = 0.7


def rates(sizes: DataFrame, power: float = SIZE_POWER) -> DataFrame:
    """Mean repetitions per document of each source, so that the mix is about as large as the corpus."""
    total = sizes.agg(F.sum("n").alias("all"), F.sum(F.pow("n", F.lit(power))).alias("lifted"))
    return attach_row(sizes, total).select("source", (F.pow("n", F.lit(power)) / F.col("lifted") * F.col("all") / F.col("n")).alias("rate"))


def poisson_steps(rate: F.Column) -> F.Column:
    """P(count <= k) for k = 0, 1, ... until no double below 1 is left above it.

    Terms are built from their logarithms, so large rates don't underflow.
    """
    most = (rate + 12 * F.sqrt(rate) + 30).cast("int")
    start = F.struct((-rate).alias("log_p"), F.exp(-rate).alias("sum"), F.array(F.exp(-rate)).alias("steps"))

    def add(state: F.Column, k: F.Column) -> F.Column:
        log_p = state["log_p"] + F.log(rate) - F.log(k)
        reached = state["sum"] + F.exp(log_p)
        return F.struct(log_p.alias("log_p"), reached.alias("sum"), F.concat(state["steps"], F.array(reached)).alias("steps"))

    return F.aggregate(F.sequence(F.lit(1), most), start, add, lambda state: state["steps"])


def uniform(seed: int, *columns: str) -> F.Column:
    """An even number from 0 to below 1 that depends on the seed and the columns alone."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *columns), 11) / F.lit(float(1 << 53))


def mix_sources(docs: DataFrame, target: DataFrame | None = None, seed: int = 0, power: float = SIZE_POWER) -> DataFrame:
    """Every document as often as its source's Poisson distribution says, in an order shuffled over all rows.

    ``target`` gives (source, rate), the mean repetitions per document; without
    it ``rates`` derives them from the source sizes.  A document's count is the
    point where a number hashed from the seed and its doc_id meets the
    distribution, so it is the same in every run and on every cluster.  Columns
    stay as they are, and ``copy`` (replaced if present) numbers the
    repetitions from 0.  A NULL source is a source of its own; sources that
    ``target`` lacks, or gives no positive rate, are left out.
    """
    if target is None:
        target = rates(docs.groupBy("source").agg(F.count(F.lit(1)).alias("n")), power)
    steps = materialize(target.where("rate > 0").select(F.col("source").alias("_source"), poisson_steps(F.col("rate")).alias("_steps")), "mixing")
    rest = docs.drop("copy")
    small = F.broadcast(steps) if fits_broadcast(steps, 10_000) else steps
    drawn = uniform(seed, "doc_id")
    counted = rest.join(small, rest.source.eqNullSafe(F.col("_source"))).withColumn(
        "_count", F.size(F.filter("_steps", lambda step: step <= drawn))).drop("_source", "_steps")
    copies = counted.select(*rest.columns, F.posexplode(F.expr("array_repeat(0, _count)")).alias("copy", "_zero")).drop("_zero")
    return copies.withColumn("_order", F.xxhash64(F.lit(seed + 1), "doc_id", "copy")).orderBy("_order", "doc_id", "copy").drop("_order")
