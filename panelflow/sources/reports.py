"""The daily report stream: one JSON object per delivery, in arrival order.

Payloads are parsed into a text map, so keys that a payload lacks are NULL
and newly appearing keys are not lost; measures are typed with the same
number rule as the stored facts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelflow import schema as S
from panelflow.functions.values import is_json_object, iso_date, parse_number

REPORT_SCHEMA = "report_id bigint, received_at timestamp, payload string"
# Keys of a report payload in output order: identity, day, measures, unit label, note.
TEXT_KEYS = ["iso_code", "location"]
TRAILING_TEXT_KEYS = [S.UNITS, "note"]
PAYLOAD_KEYS = TEXT_KEYS + ["date"] + S.REPORT_MEASURES + TRAILING_TEXT_KEYS


def parse_reports(reports: DataFrame, extra_keys: list[str] = ()) -> DataFrame:
    """Parse payloads: report_id, received_at, is_object, the typed payload keys and ``valid``.

    A report is valid when its payload is one JSON object with a location
    and an ISO date.  Text values are kept exactly as sent.  Payload keys are
    read as text fields of a struct, so a number keeps its JSON token until it
    is typed and a repeated key keeps its last value.
    """
    keys = PAYLOAD_KEYS + list(extra_keys)
    schema = ", ".join(f"`{k}` string" for k in keys)
    obj = is_json_object("payload")
    parsed = reports.select("report_id", "received_at", "payload", obj.alias("is_object"),
                            F.when(obj, F.from_json("payload", schema)).alias("_m"))
    cols = [F.col("_m")[k].alias(k) for k in TEXT_KEYS]
    cols.append(iso_date(F.col("_m")["date"]).alias("date"))
    cols += [parse_number(F.col("_m")[k]).alias(k) for k in S.REPORT_MEASURES]
    cols += [F.col("_m")[k].alias(k) for k in TRAILING_TEXT_KEYS]
    cols += [F.col("_m")[k].alias(k) for k in extra_keys]
    out = parsed.select("report_id", "received_at", "payload", "is_object", *cols)
    return out.withColumn("valid", F.col("is_object") & F.col("location").isNotNull() & F.col("date").isNotNull())


def extra_payload_keys(reports: DataFrame) -> list[str]:
    """Payload keys beyond the known ones (one small action over the distinct key names)."""
    keys = reports.where(is_json_object("payload")).select(
        F.explode(F.json_object_keys("payload")).alias("k")).distinct()
    return sorted(r[0] for r in keys.collect() if r[0] not in PAYLOAD_KEYS)


def latest_per_pair(valid: DataFrame, cols: list[str]) -> DataFrame:
    """Latest valid report per (location, date): greatest received_at, ties to the greater report_id."""
    best = valid.groupBy("location", "date").agg(
        F.max(F.struct("received_at", "report_id", *cols)).alias("_v"))
    return best.select("location", "date", *[F.col("_v")[c].alias(c) for c in ["received_at", "report_id", *cols]])
