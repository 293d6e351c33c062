"""The operators with production settings, on the tables of a data folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricewise.llm import (
    decontamination,
    language_id,
    license_scan,
    near_duplicates,
    quality_rules,
    repeated_passages,
    secret_scan,
    source_mixing,
    toxicity,
)
from pricewise.session import read_table

#: Token shares to train on.
DOMAIN_TARGETS = {"good": 0.85, "poor": 0.02, "toxic": 0.13}


def remove_repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Bytes of each document that lie in 100-byte strings seen earlier, and a digest of the rest."""
    found = repeated_passages.remove_repeated_passages(read_table(spark, sf_dir, "documents"))
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda n, run: n + run["end"] - run["start"])
    return found.select(
        "doc_id", "n_bytes", removed.alias("n_removed"), F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256")
    )


def score_repetition(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Word, symbol and repetition measures of each document, and whether it is kept."""
    return quality_rules.repetition_measures(read_table(spark, sf_dir, "documents"))


def find_benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Documents that hold a benchmark item, word for word or with a few edits."""
    return decontamination.find_benchmark_items(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "benchmark"))


def labelled_domains(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Domain of each labelled document: toxic, poor or good."""
    domain = F.when(F.col("toxic") == 1, "toxic").when(F.col("quality") == 0, "poor").when(F.col("quality") == 1, "good")
    return read_table(spark, sf_dir, "labels").select("doc_id", domain.alias("domain"))


def mix_domains(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How often to use each document so that good, poor and toxic text reach their shares."""
    return source_mixing.mix_to_targets(read_table(spark, sf_dir, "documents"), labelled_domains(spark, sf_dir), DOMAIN_TARGETS)


def near_duplicate_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group of near-duplicates of each document, and its number of links."""
    return near_duplicates.near_duplicates(read_table(spark, sf_dir, "documents"))


def _joined(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def scan_secrets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Credentials in each document: counts by kind, and all their places."""
    found = secret_scan.find_secrets(read_table(spark, sf_dir, "documents"))

    def count(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    base = F.filter("secrets", lambda s: s["kind"].isin(list(secret_scan.BASE)))
    return found.select(
        "doc_id", *map(count, secret_scan.BASE), F.sha2(_joined(base), 256).alias("base_sha256"), _joined(F.col("secrets")).alias("spans")
    )


def score_toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity of each document; a third of the labels is held out for evaluation."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    labels = read_table(spark, sf_dir, "labels").where(~held_out).select("doc_id", F.col("toxic").alias("label"))
    scored = toxicity.score_texts(read_table(spark, sf_dir, "documents"), labels)
    return scored.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def scan_licenses(spark: SparkSession, sf_dir: str) -> DataFrame:
    """License notices in documents, with their place and likeness."""
    return license_scan.find_licenses(read_table(spark, sf_dir, "documents"))


def identify_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Main language of each document; a fifth of them is held out for evaluation."""
    docs = read_table(spark, sf_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    found = language_id.identify_languages(docs, language_id.fit_languages(docs.where(~held_out)))
    return found.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), F.col("language").alias("lang_pred"), "score")
