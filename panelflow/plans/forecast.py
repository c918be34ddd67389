"""The whole way from landed feed snapshots to stored forecasts."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelflow import schema as S
from panelflow.plans.loads import initial_load, read_feed
from panelflow.plans.modeling import ForecasterSettings, fit_forecaster, scoring_rows
from panelflow.sources.tables import overwrite, run_dir, table_path


def store_panel(spark: SparkSession, loaded: str, panel: str, loaded_at: F.Column) -> None:
    """Put loaded facts and locations into a table folder that every panel job can read.

    The stored tables hold numbers as text and the time of their load.
    """
    facts = spark.read.parquet(f"{loaded}/facts")
    texts = [F.col(c).cast("string").alias(c) for c in ("date", *S.MEASURES, S.UNITS)]
    overwrite(facts.select("location", *texts, loaded_at.alias("snapshot_at")), table_path(panel, "daily_facts"))
    locations = spark.read.parquet(f"{loaded}/locations")
    overwrite(locations.withColumns({"population": F.col("population").cast("string"), "snapshot_at": loaded_at}),
              table_path(panel, "entity_info"))


def feed_to_forecast(spark: SparkSession, folder: str, start: str = "2022-04-01", end: str = "2022-11-07",
                     output: str | None = None, settings: ForecasterSettings | None = None) -> DataFrame:
    """Load the feed, train the forecaster on the stored tables and score every location-day from ``start`` to ``end``.

    Writes ``load`` (facts, locations, quarantined files), ``panel`` and
    ``scores`` under ``output``; the fitted chain is saved as by
    ``fit_forecaster``.
    """
    out = output or run_dir(spark, "feed_to_forecast")
    initial_load(spark, folder, output=f"{out}/load")
    last_landing = read_feed(spark, folder).agg(F.max("landed_at")).first()[0]
    store_panel(spark, f"{out}/load", f"{out}/panel", F.lit(last_landing).cast("timestamp"))
    model = PipelineModel.load(f"{fit_forecaster(spark, f'{out}/panel', settings)}/model")
    scored = model.transform(scoring_rows(spark, f"{out}/panel", start, end))
    overwrite(scored.select("location", "date", S.ROLLING_FEATURE, "score"), f"{out}/scores")
    return spark.read.parquet(f"{out}/scores")
