"""Corpus queries with production settings, exposed as functions of ``(spark, data_dir)``.

Each query reads full tables and returns one row per document or page. Large operator outputs are
reported as checksums so that two runs can be compared.
"""

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    col,
    crc32,
    isnull,
    length,
    lit,
    sha2,
    size,
)

from stakescope.llm import bpe, decontamination, jaccard, line_spread, quality
from stakescope.llm.frames import in_fold
from stakescope.llm.language_id import train_language_filter
from stakescope.llm.language_model import train_language_model
from stakescope.llm.page_templates import extract_main_text
from stakescope.llm.pieces import get_tokenizer_path
from stakescope.llm.token_store import TokenStore
from stakescope.scratch import new_scratch_path
from stakescope.sources.markers import exists

BYTE_VOCABULARY = "byte_bpe_50k.json"
WORD_VOCABULARY = "word_bpe_49k.json"
EOS_TOKEN_ID = 2


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the main text of each page and its length in code points."""
    texts = extract_main_text(read_table(spark, data_dir, "pages"))
    return texts.withColumn("n_chars", length("text").cast("long"))


def stored_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a new token store and read back each document's offset, token count and checksum."""
    store = TokenStore(spark, new_scratch_path(spark, "tokens"))
    store.write(
        read_table(spark, data_dir, "documents"),
        get_tokenizer_path(BYTE_VOCABULARY),
        EOS_TOKEN_ID,
    )
    return store.read().select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words that overlap benchmark items and flag contaminated documents."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return decontamination.find_contamination(docs, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def cross_site_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that appear in five or more sources from each document's text."""
    cleaned = line_spread.remove_widespread_lines(
        read_table(spark, data_dir, "documents")
    )
    return cleaned.select("doc_id", "text", "n_lines", "n_removed")


def build_quality_rules(docs: DataFrame, data_dir: str) -> tuple[quality.Rule, ...]:
    """Return the default quality rules, learning extra abusive terms from ``labels`` if present."""
    if not exists(docs.sparkSession, f"{data_dir}/labels.parquet"):
        return quality.RULES
    abusive_terms = quality.learn_abusive_terms(
        docs, read_table(docs.sparkSession, data_dir, "labels")
    )
    return (*quality.FORM_RULES, quality.abuse_rule(abusive_terms))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's base metrics and whether it fails a base rule or passes all rules."""
    metric_names = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    metric_cols = {name: col(name) for name in metric_names}
    base_failed = reduce(
        operator.or_, (rule.rejects(metric_cols) for rule in quality.BASE_RULES)
    )
    return quality.evaluate_quality(
        docs, build_quality_rules(docs, data_dir), metric_names
    ).select(
        "doc_id",
        *metric_names,
        base_failed.alias("base_failed"),
        isnull("rejected_by").alias("kept"),
    )


def token_digest_columns() -> list[Column]:
    """Return the id, token count and checksum columns that summarise ``bpe.round_trip`` output."""
    return [
        col("doc_id"),
        size("token_ids").cast("long").alias("n_tokens"),
        col("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    ]


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's BPE token count and checksums of its token ids and decoded text."""
    docs = read_table(spark, data_dir, "documents")
    return bpe.round_trip(docs, get_tokenizer_path(WORD_VOCABULARY)).select(
        token_digest_columns()
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shingle count and the minimum id in its near-duplicate cluster."""
    clusters = jaccard.find_near_duplicate_groups(
        read_table(spark, data_dir, "documents")
    )
    return clusters.select("doc_id", "n_shingles", "component_id")


def document_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log probability under a language model trained on a 90% split."""
    docs = read_table(spark, data_dir, "documents")
    is_held_out = in_fold(10, 0)
    model = train_language_model(docs.filter(~is_held_out))
    return model.score(docs).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a classifier trained on a 75% split."""
    docs = read_table(spark, data_dir, "documents")
    is_held_out = in_fold(4, 2)
    predictions = train_language_filter(docs.filter(~is_held_out)).predict(docs)
    return predictions.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score"
    )
