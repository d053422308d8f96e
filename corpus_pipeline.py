"""Text preprocessing pipeline: filter, clean, deduplicate, decontaminate and tokenize documents.

Each stage takes ``(spark, docs, sf_dir)`` and consumes the full output of the previous stage. All
but the last preserve the input columns. The first stage drops null and empty texts, although
every stage accepts them. See the operators for the handling of null IDs, duplicate rows, long
texts and extra columns. All stages support empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, struct, when

from stakescope.llm import bpe, decontamination, jaccard, line_spread, quality
from stakescope.llm.pieces import get_tokenizer_path
from stakescope.llm.queries import (
    WORD_VOCABULARY,
    read_table,
    build_quality_rules,
    token_digest_columns,
)
from stakescope.scratch import materialize_to_parquet


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail any quality rule."""
    return quality.filter_by_quality(docs, build_quality_rules(docs, sf_dir))


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove cross-site boilerplate lines from the document text.

    If every line is flagged, the document is a widely duplicated one rather than boilerplate. It
    is left unchanged so that the next stage retains one copy instead of none.
    """
    nested_df = docs.select(struct("*").alias("document"), "doc_id", "text", "source")
    text = when(col("text").rlike(r"\S"), col("text")).otherwise(col("document.text"))
    document = col("document").withField("text", text)
    if "n_chars" in docs.columns:
        document = document.withField("n_chars", length(text).cast("long"))
    cleaned_df = line_spread.remove_widespread_lines(nested_df)
    return cleaned_df.select(document.alias("document")).select("document.*")


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the lowest ID in each cluster of exact and near duplicates."""
    return jaccard.drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which benchmark passages make up at least 5% of the content."""
    return decontamination.drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark")
    )


def bpe_encoding(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's ``token_ids``, with checksums of the IDs and the decoded text."""
    encoded_df = bpe.round_trip(docs, get_tokenizer_path(WORD_VOCABULARY))
    return encoded_df.select(*token_digest_columns(), "token_ids")


STAGES = [
    ("quality_rules", quality_rules),
    ("line_dedup", line_dedup),
    ("near_duplicates", near_duplicates),
    ("decontaminate", decontaminate),
    ("bpe_encoding", bpe_encoding),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each output in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize_to_parquet(stage(spark, docs, sf_dir))
    return docs
