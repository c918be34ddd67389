"""panelflow: Spark jobs for entity x date panels.

The library turns landed JSON feed snapshots and a JSON-lines report stream
into typed daily fact and location tables, keeps them current, profiles and
cleans them, derives forecasting features and trains, tunes and applies a
next-day forecaster with Spark MLlib.  Every step is a DataFrame
transformation; column lists for the COVID-style panel live in
``panelflow.schema``.
"""

__version__ = "0.1.0"
