"""Corpus preprocessing pipeline: filter toxic text, deduplicate, mix sources and tokenize.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the corpus directory. Every stage
except the last preserves its input columns.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size, struct, when

from wickline.llm import jaccard_join, mixing, suffix_dedup, toxicity
from wickline.llm.datasets import read_corpus
from wickline.llm.queries import (
    SOURCE_WEIGHTS,
    load_default_tokenizer,
    train_severity_model,
)
from wickline.llm.rows import pack_rows, unpack_rows
from wickline.session import materialize, staging
from wickline.sources.files import ensure_min_partitions


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged by a model trained on the corpus labels. Keep null and empty texts."""
    return toxicity.drop_toxic(docs, train_severity_model(spark, sf_dir))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest id in each near-duplicate group and drop duplicate rows.

    Texts without words never match other documents, and null ids sort last.
    """
    return jaccard_join.drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove spans of at least 50 bytes that also occur in a document with a lower id.

    Documents whose entire text is removed are dropped, and shortened ones get an updated
    ``n_chars``. All others are unchanged, including those with null or empty text.
    """
    spans_df = suffix_dedup.find_duplicate_spans(
        docs.select(struct("*").alias("whole"), "doc_id", "text")
    )
    original_row = col("whole")
    has_duplicate_spans = size("spans") > 0
    # Only send texts with spans to remove to the Python workers.
    deduped_text = suffix_dedup.remove_text_spans(
        when(has_duplicate_spans, original_row["text"]), col("spans")
    )
    updated_row = original_row.withField("text", col("kept"))
    if "n_chars" in docs.columns:
        n_chars = length("kept").cast(docs.schema["n_chars"].dataType)
        updated_row = updated_row.withField("n_chars", n_chars)
    return (
        spans_df.withColumn("kept", deduped_text)
        .where(~has_duplicate_spans | (col("kept") != ""))
        .select(
            when(has_duplicate_spans, updated_row)
            .otherwise(original_row)
            .alias("whole")
        )
        .select("whole.*")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample and shuffle to the same total word count, cycling source weights through 5, 2, 1.

    Each document is sampled at most three times, and documents without words are dropped. The null
    source sorts last.
    """
    packed_df = docs.select(struct("*").alias("whole"), "source")
    weights = mixing.repeating_weights(*SOURCE_WEIGHTS)
    word_count = mixing.word_count(col("whole.text"))
    mix = mixing.mix_sources(
        packed_df, weights, word_count, identity=["whole.doc_id", "whole.text"]
    )
    return mix.shards.select("whole.*")


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add or overwrite ``ids``, ``n_tokens`` and the round-trip flag ``is_lossless``.

    Null text is treated as an empty string.
    """
    packed_df = pack_rows(
        ensure_min_partitions(docs),
        encoded=load_default_tokenizer(spark).encode_checked(col("text")),
    )
    ids = col("encoded.ids")
    is_lossless = col("encoded.is_lossless")
    return unpack_rows(
        packed_df, ids=ids, n_tokens=size(ids).cast("long"), is_lossless=is_lossless
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("jaccard_join", drop_near_duplicates),
    ("suffix_dedup", cut_repeated_passages),
    ("source_mixing", mix_sources),
    ("sentencepiece", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, writing each result as Parquet to the shared directory."""
    docs = read_corpus(spark, sf_dir, "documents")
    *intermediate_stages, (_, final_stage) = STAGES
    with staging(spark) as checkpoint:
        for _, stage in intermediate_stages:
            docs = checkpoint(stage(spark, docs, sf_dir))
        return materialize(final_stage(spark, docs, sf_dir))
