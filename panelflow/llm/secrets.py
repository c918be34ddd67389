"""Find secrets in all versions of all files, scanning each distinct content once per rule version.

The ledger is an append-only table with one row per content and scan: the
content's SHA-256, the rule versions applied and the spans they found.  A scan
looks up which (content, rule version) pairs are missing, scans those alone,
appends them, and joins the findings back to every path that holds the
content.  Raising a rule's version rescans all contents for that rule only.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelflow.sources.tables import Workspace, append, read_if_exists


class Rule(NamedTuple):
    """Text that matches ``pattern`` and holds at least ``least`` characters in ``group`` (0: the whole match)."""

    kind: str
    version: int
    pattern: str
    group: int
    least: int

    @property
    def tag(self) -> str:
        return f"{self.kind}@{self.version}"


# A run that is too short for access or hex can't hold a longer match, so the least length stands in the pattern.
RULES = (
    Rule("assign", 1, r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
    Rule("access", 1, r"AKIA[A-Z0-9]{12,}", 0, 16),
    Rule("hex", 1, r"[0-9a-f]{32,}", 0, 32),
    Rule("private_key", 1, r"-----BEGIN [A-Z ]*PRIVATE KEY-----", 0, 1),
)

SPANS = "array<struct<start:int,end:int>>"
FOUND = "array<struct<start:int,place:int,kind:string,end:int>>"


def rule_spans(text: F.Column, rule: Rule) -> F.Column:
    """Start and end, in code points, of the rule's matches, leftmost first and without overlaps.

    Splitting at the pattern gives the text before each match; the lengths of
    those pieces and of the matches add up to the positions.
    """
    pattern = F.lit(rule.pattern)
    matches = F.regexp_extract_all(text, pattern, F.lit(0))
    pieces = F.zip_with(matches, F.split(text, rule.pattern, -1), lambda match, before: F.struct(
        F.char_length(before).alias("skip"), F.char_length(match).alias("length"),
        (F.char_length(F.regexp_extract(match, rule.pattern, rule.group)) >= rule.least).alias("holds")))
    start = F.struct(F.lit(0).alias("at"), F.array().cast(SPANS).alias("spans"))

    def add(state: F.Column, piece: F.Column) -> F.Column:
        begin = state["at"] + piece["skip"]
        end = begin + piece["length"]
        span = F.array(F.struct(begin.alias("start"), end.alias("end")))
        return F.struct(end.alias("at"), F.when(piece["holds"], F.concat(state["spans"], span)).otherwise(state["spans"]).alias("spans"))

    found = F.aggregate(F.slice(pieces, F.lit(1), F.size(matches)), start, add, lambda state: state["spans"])
    return F.when(text.rlike(rule.pattern), found).otherwise(F.array().cast(SPANS))


def scan_text(text: F.Column, wanted: F.Column, rules: tuple[Rule, ...]) -> F.Column:
    """All spans of the rules whose tags are in ``wanted``, by start, then in the order of the rules."""
    def of_rule(place: int, rule: Rule) -> F.Column:
        spans = F.transform(rule_spans(text, rule), lambda s: F.struct(
            s["start"].alias("start"), F.lit(place).alias("place"), F.lit(rule.kind).alias("kind"), s["end"].alias("end")))
        return F.when(F.array_contains(wanted, rule.tag), spans).otherwise(F.array().cast(FOUND))

    return F.array_sort(F.concat(*[of_rule(place, rule) for place, rule in enumerate(rules)]))


def scan(versions: DataFrame, ledger: str, key: str = "path", rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """(key, blob, found): the secrets of every row of ``versions`` (key, text), by way of the ledger at ``ledger``.

    ``found`` lists start, place (the rule's position in ``rules``), kind and
    end.  NULL text counts as empty.  Rows with the same key, or none, are all reported.
    The ledger is created by the first scan.  Other columns are not read.
    """
    spark = versions.sparkSession
    text = F.coalesce(F.col("text"), F.lit(""))
    contents = versions.select(key, text.alias("text"), F.sha2(text, 256).alias("blob"))
    tags = F.array(*[F.lit(rule.tag) for rule in rules])
    with Workspace(spark, "secrets") as work:
        first = contents.groupBy("blob").agg(F.min(key).alias(key))
        before = read_if_exists(spark, ledger)
        if before is None:
            unseen = first.withColumn("wanted", tags)
        else:
            known = work.write(before.groupBy("blob").agg(F.flatten(F.collect_list("scanned")).alias("known")))
            unseen = first.join(known, "blob", "left").select(
                "blob", key, F.array_except(tags, F.coalesce("known", F.array().cast("array<string>"))).alias("wanted")).where("size(wanted) > 0")
        unseen = work.write(unseen.select(F.col("blob").alias("unseen_blob"), F.col(key).alias("unseen_key"), "wanted"))
        scanned = contents.join(unseen, (F.col("blob") == F.col("unseen_blob")) & F.col(key).eqNullSafe(F.col("unseen_key"))).select(
            "blob", F.col("wanted").alias("scanned"), scan_text(F.col("text"), F.col("wanted"), rules).alias("found"))
        append(scanned, ledger)
    current = {rule.kind: rule.tag for rule in rules}
    holding = spark.read.parquet(ledger).where("size(found) > 0").select("blob", "scanned", F.explode("found").alias("span"))
    by_tag = F.coalesce(*[F.when(F.col("span.kind") == kind, F.array_contains("scanned", tag)) for kind, tag in current.items()], F.lit(False))
    holding = holding.where(by_tag).groupBy("blob").agg(F.array_sort(F.collect_set("span")).alias("found"))
    return contents.select(key, "blob").join(holding, "blob", "left").select(
        key, "blob", F.coalesce("found", F.array().cast(FOUND)).alias("found"))
