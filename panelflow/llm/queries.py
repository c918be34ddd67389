"""Jobs over a folder of corpus tables: each applies one operator to a whole table.

The operators return texts, spans and files; the jobs here add the counts and
digests that make two runs comparable.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelflow.llm import (
    decontamination, divergence, fuzzy_lines, language_id, mixing, near_dedup, passages, quality, secrets, token_store, warc)
from panelflow.sources.tables import read_table, run_dir

TOKENIZER = "word_bpe_49k.json"
END_ID = 2


def tokenizer_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "documents")


def token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as token files, read them back and return each one's place, length and checksum."""
    store = run_dir(spark, "token_store")
    token_store.write_tokens(documents(spark, folder), store, tokenizer_path(), END_ID)
    return token_store.read_tokens(spark, store).select(
        "doc_id", "start", "n_tokens", F.crc32("token_bytes").alias("ids_crc32"))


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Words of each document that lie in 13-word phrases of benchmark items, and items whose phrases it holds reordered or with words put in."""
    found = decontamination.contamination(
        documents(spark, folder), read_table(spark, folder, "benchmark"), run_dir(spark, "term_index"),
        distance=decontamination.NEAR_WORDS)
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"), "contaminated", "spans", "near_item_ids")


def language(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document, by a model that never saw the held-out fifth."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    docs = documents(spark, folder).select("doc_id", "text", "lang", held_out.alias("held_out"))
    model = language_id.train(docs.where(~F.col("held_out")))
    return language_id.predict(docs.drop("lang"), model).select("doc_id", "held_out", "lang_pred", "score")


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose sets of 2-word shingles share at least 80% of their union."""
    return near_dedup.near_duplicates(documents(spark, folder), words=2, percent=80)


def shared_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that share passages with other documents, and where."""
    return passages.repeated_passages(documents(spark, folder))


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document, as counts, spans and a digest of the spans of the three basic kinds."""
    found = secrets.scan(documents(spark, folder), run_dir(spark, "secret_ledger"), key="doc_id")
    joined = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    of_kind = lambda *kinds: F.filter("found", lambda s: s["kind"].isin(*kinds))
    return found.select(
        "doc_id", *[F.size(of_kind(kind)).cast("bigint").alias(f"n_{kind}") for kind in ("assign", "access", "hex")],
        F.sha2(joined(of_kind("assign", "access", "hex")), 256).alias("base_sha256"), joined(F.col("found")).alias("spans"))


def text_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Text statistics of every document and whether the base rules and the quality classifier keep it."""
    docs = documents(spark, folder)
    model = quality.train(docs, read_table(spark, folder, "labels"))
    return quality.assess(docs, model).select("doc_id", *quality.STATISTICS, "base_failed", "kept", "probability")


def page_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages as WARC files, read them back and return each record's type and payload digest."""
    archives = run_dir(spark, "archives")
    warc.write_archives(read_table(spark, folder, "pages"), archives)
    return warc.read_archives(spark, archives, payloads=False).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def surplus_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that repeat near-identical lines of the corpus, and which of their lines are surplus."""
    return fuzzy_lines.repeated_lines(documents(spark, folder))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """The corpus with small sources lifted, in shuffled order."""
    return mixing.mix_sources(documents(spark, folder))


def source_divergence(spark: SparkSession, folder: str) -> DataFrame:
    """How far apart the sources of each language are in their use of words, and which words set each source apart."""
    return divergence.source_divergence(documents(spark, folder))
