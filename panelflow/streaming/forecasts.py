"""Next-day forecasts that follow the report stream."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelflow import schema as S
from panelflow.operators.joins import join_dimension
from panelflow.operators.versions import latest_per_key
from panelflow.operators.windows import entity_window, trailing_mean
from panelflow.plans.modeling import ForecasterSettings, fit_forecaster, with_ratios
from panelflow.plans.panel import entity_attributes, read_entities, usable_attributes
from panelflow.sources.reports import latest_per_pair, parse_reports
from panelflow.sources.tables import materialize, read_if_exists, run_dir, table_path
from panelflow.streaming.reports import BATCH, FACT_COLUMNS, _run, _start, read_stream, store_batch

FORECAST = "location string, date date, new_cases double, new_cases_avg_3g double, score double"


def renewed_days(facts: DataFrame, batch_id: int) -> DataFrame:
    """Current figures of the days whose forecast the batch affects: days it reports, and the location's next two.

    Only locations of the batch are looked at.  A day's rows of all batches
    come down to the latest report.
    """
    touched = facts.where(F.col(BATCH) == batch_id).select("location").distinct()
    version = F.struct("received_at", "report_id", *FACT_COLUMNS)
    days = facts.join(touched, on="location", how="left_semi").groupBy("location", "date").agg(
        F.max(version).alias("latest"), F.max(BATCH).alias("changed_in"))
    days = days.select("location", "date", "changed_in", *[F.col(f"latest.{c}").alias(c) for c in FACT_COLUMNS])
    days = days.withColumns({
        S.ROLLING_FEATURE: trailing_mean("new_cases"), "changed_in": F.max("changed_in").over(entity_window().rowsBetween(-2, 0))})
    return days.where(F.col("changed_in") == batch_id).drop("changed_in")


def run_forecasts(spark: SparkSession, source: str, out: str, model: PipelineModel, attributes: DataFrame,
                  trigger: dict | None = None, max_files_per_trigger: int | None = None):
    """Store each batch's latest reports in ``out/facts`` and the forecasts it makes or renews in ``out/forecasts``."""
    absent = {c: F.lit(None).cast("double") for c in S.MEASURES if c not in S.REPORT_MEASURES}

    def keep(batch: DataFrame, batch_id: int) -> None:
        store_batch(latest_per_pair(parse_reports(batch).where("valid"), FACT_COLUMNS), f"{out}/facts", batch_id)
        facts = read_if_exists(spark, f"{out}/facts")
        if facts is None:
            return
        rows = join_dimension(renewed_days(facts, batch_id), attributes, on="location", how="inner")
        scored = model.transform(with_ratios(rows.withColumns(absent)))
        store_batch(scored.select("location", "date", "new_cases", S.ROLLING_FEATURE, "score"), f"{out}/forecasts", batch_id)

    return _start(read_stream(spark, source, max_files_per_trigger), f"{out}/_checkpoint", trigger, foreach_batch=keep)


def forecasts(spark: SparkSession, out: str) -> DataFrame:
    """The newest forecast of each location and date."""
    found = read_if_exists(spark, f"{out}/forecasts")
    if found is None:
        return spark.createDataFrame([], FORECAST)
    return latest_per_key(found, ["location", "date"], [BATCH]).drop(BATCH)


def stream_forecasts(spark: SparkSession, folder: str, output: str | None = None,
                     settings: ForecasterSettings | None = None) -> DataFrame:
    """Forecast next-day new cases as reports arrive, renewing forecasts that late or corrected reports affect.

    The saved forecaster is loaded once and not refitted.  Locations without a
    continent get no forecast.
    """
    out = output or run_dir(spark, "stream_forecasts")
    model = PipelineModel.load(f"{fit_forecaster(spark, folder, settings)}/model")
    attributes = materialize(usable_attributes(entity_attributes(read_entities(spark, folder))), "stream_attributes")
    _run(run_forecasts(spark, table_path(folder, "daily_reports"), out, model, attributes))
    return forecasts(spark, out)
