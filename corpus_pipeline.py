"""From raw documents to token files for training, in five stages.

Each stage takes the documents that the one before it kept.  ``run`` writes
every stage's result as Parquet in the session's shared folder and hands it to
the next stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelflow.llm import decontamination, language_id, mixing, near_dedup, queries, token_store
from panelflow.sources.tables import materialize, read_table, run_dir


def set_aside(docs: DataFrame, *names: str) -> DataFrame:
    """Give columns with these names other ones, so that an operator which adds such columns leaves them as they are."""
    return docs.toDF(*[f"documents_{c}" if c.lower() in names else c for c in docs.columns])


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents without a letter and those in a language that no labelled document has.

    Without any labelled document, all documents with a letter stay.
    """
    model = language_id.train(docs)
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    renamed = set_aside(docs, "lang_pred", "score")
    predicted = language_id.predict(renamed, model, reject_foreign=True)
    return predicted.where(predicted.lang_pred != language_id.UNDETERMINED).select(renamed.columns).toDF(*docs.columns)


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates.  Null and empty texts are in no group and stay."""
    return docs.join(near_dedup.near_duplicates(docs).where("kept").select("doc_id"), "doc_id", "left_semi")


def without_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents that hold benchmark passages.  Null and empty texts hold none and stay."""
    found = decontamination.contamination(docs, read_table(spark, sf_dir, "benchmark"), run_dir(spark, "term_index"))
    return docs.join(found.where("contaminated").select("doc_id"), "doc_id", "left_anti")


def mixed_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that sources reach their shares, in shuffled order."""
    renamed = set_aside(docs, "copy")
    return mixing.mix_sources(renamed).select(renamed.columns).toDF(*docs.columns)


def token_files(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write the token files and list the documents in them."""
    store = run_dir(spark, "training_tokens")
    token_store.write_tokens(docs, store, queries.tokenizer_path(), queries.END_ID, by_id=False)
    return token_store.read_tokens(spark, store).drop("token_bytes")


STAGES = [
    ("language", known_language),
    ("near_duplicates", one_of_each_group),
    ("benchmarks", without_benchmarks),
    ("mixing", mixed_sources),
    ("tokens", token_files),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a table folder."""
    docs = queries.documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), f"corpus_{name}")
    return docs
