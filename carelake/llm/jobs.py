"""Runs of the operators over a folder of tables, with their production settings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.llm import (
    decontamination, importance_sampling, language_model, lexical_search, quality_classifier, quality_rules,
    shingle_join, source_mix, surrogates, token_files, toxicity, web_archives)
from carelake.session import new_work_location


def _table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/{name}.parquet")


def judged_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quality measures and verdict of every document."""
    docs = _table(spark, source_dir, "documents").select("doc_id", "text")
    return quality_rules.judge_documents(docs).drop("text")


def token_index(spark: SparkSession, source_dir: str) -> DataFrame:
    """Encode all documents into token files, read them back and report what they hold."""
    folder = new_work_location(spark, "token-files")
    index = token_files.write_token_files(_table(spark, source_dir, "documents"), folder)
    return token_files.read_token_files(index).select(
        "doc_id", "start", (F.length("ids") / 4).cast("long").alias("n_tokens"),
        F.crc32("ids").alias("ids_crc32"), "path", "frame")


def mixed_sources(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many words of each document the mix of sources takes."""
    mix = source_mix.mix_sources(_table(spark, source_dir, "documents"), preference=source_mix.fuller_texts())
    return mix.select("doc_id", "size", "source_size", "target", "taken", "copies", "source")


def near_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """The group of near duplicates that each document belongs to."""
    return shingle_join.near_duplicate_groups(_table(spark, source_dir, "documents"))


def benchmark_passages(spark: SparkSession, source_dir: str) -> DataFrame:
    """The documents that hold passages of the benchmark, with the items they repeat."""
    return decontamination.benchmark_matches(
        _table(spark, source_dir, "documents"), _table(spark, source_dir, "benchmark"))


def _fold(folds: int) -> Column:
    """A fixed division of documents into folds, by their id as text."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds


def toxicity_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Toxicity of every document; the labels of one fold in three are held out."""
    labels = _table(spark, source_dir, "labels").where(_fold(3) != 1)
    scores = toxicity.score_toxicity(
        _table(spark, source_dir, "documents"), labels.select("doc_id", F.col("toxic").alias("label")))
    return scores.select("doc_id", (_fold(3) == 1).alias("held_out"), "score",
                         (F.col("score") >= 0.7).cast("int").alias("predicted"), "evidence")


def quality_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quality of every document; the labels of one fold in four are held out."""
    positives = _table(spark, source_dir, "labels").where((_fold(4) != 2) & (F.col("quality") == 1))
    scores = quality_classifier.score_quality(_table(spark, source_dir, "documents"), positives)
    return scores.select("doc_id", (_fold(4) == 2).alias("held_out"), "score",
                         (F.col("score") >= 0.7).cast("int").alias("predicted"))


def language_model_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Log probability of every document; one fold in seven is held out of training."""
    docs = _table(spark, source_dir, "documents")
    model = language_model.train(docs.where(_fold(7) != 2))
    return language_model.score_texts(docs, model).select(
        "doc_id", (_fold(7) == 2).alias("held_out"), "n_tokens", "n_known", "train_tokens",
        "base_score", "score", "perplexity")


def replaced_identifiers(spark: SparkSession, source_dir: str, key: str = "surrogates-1") -> DataFrame:
    """Every document with invented values in place of personal data."""
    docs = _table(spark, source_dir, "documents").select("doc_id", "text")
    return surrogates.replace_identifiers(docs, key)


def archived_pages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Archive all pages, read the archives back and report what each record holds."""
    folder = new_work_location(spark, "web-archives")
    web_archives.archive_pages(_table(spark, source_dir, "pages"), folder)
    page = F.lit("urn:page:")
    return web_archives.read_archives(spark, folder).select(
        F.replace("record_id", page).cast("long").alias("page_id"), "payload_bytes",
        F.coalesce(F.sha2("payload", 256), "payload_digest").alias("payload_digest"), "record_type",
        F.replace("refers_to", page).cast("long").alias("refers_to"))


def documents_like_benchmark(spark: SparkSession, source_dir: str) -> DataFrame:
    """Importance of every document for the benchmark's word use, and the rank of drawn ones."""
    return importance_sampling.draw_like_target(
        _table(spark, source_dir, "documents"), _table(spark, source_dir, "benchmark"))


def benchmark_search(spark: SparkSession, source_dir: str) -> DataFrame:
    """The documents that match each benchmark item best."""
    return lexical_search.best_matches(
        _table(spark, source_dir, "documents"), _table(spark, source_dir, "benchmark"))
