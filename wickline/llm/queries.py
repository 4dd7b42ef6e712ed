"""Predefined corpus queries over a data directory, each a function of ``(spark, data_dir)``."""

import hashlib
import os

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    assert_true,
    coalesce,
    col,
    concat_ws,
    length,
    lit,
    make_valid_utf8,
    octet_length,
    sha2,
    size,
)

from wickline.llm import (
    embedding_dedup,
    html_extraction,
    jaccard_join,
    mixing,
    suffix_dedup,
    toxicity,
    warc,
)
from wickline.llm.arrays import flatten_lists
from wickline.llm.datasets import read_corpus
from wickline.llm.piece_tokenizer import PieceCodec, PieceTokenizer
from wickline.session import materialize, make_temp_path
from wickline.sources.files import ensure_min_partitions
from wickline.sources.folders import Folder

TOKENIZER_MODEL_FILE = "piece_bpe_32k.model"
# Mixture weights, assigned to the sources cyclically.
SOURCE_WEIGHTS = (5, 2, 1)


def load_default_tokenizer(
    spark: SparkSession, model_dir: str | None = None
) -> PieceTokenizer:
    """Load the 32,000-piece tokenizer from ``model_dir``, which defaults to ``$TOKENIZER_DIR``."""
    return PieceTokenizer(
        spark,
        os.path.join(model_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_MODEL_FILE),
    )


def train_severity_model(spark: SparkSession, data_dir: str) -> toxicity.SeverityModel:
    """Fit a toxicity model on the labelled documents in a data directory."""
    documents, labels = (
        read_corpus(spark, data_dir, name) for name in ("documents", "labels")
    )
    return toxicity.fit_severity(documents, labels)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main content, removing navigation, ads and other boilerplate."""
    pages = read_corpus(spark, data_dir, "pages").select("page_id", "url", "html")
    texts = html_extraction.extract_text(pages)
    return texts.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using 5-word shingles and a Jaccard threshold of 0.75."""
    documents = read_corpus(spark, data_dir, "documents")
    clustered = jaccard_join.find_similar_documents(documents)
    return clustered.select("doc_id", "n_shingles", "component_id", "n_links")


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives with deduplicated payloads, and list the archived records.

    Any record that does not pass verification fails the query.
    """
    path = make_temp_path(spark, "archives")
    warc.write_archives(read_corpus(spark, data_dir, "pages"), path)
    records = warc.resolve_revisits(warc.read_archives(spark, path, keep_payload=False))
    Folder(spark, path).remove_at_exit()
    error_message = concat_ws(" ", "error", lit("in"), "archive", lit("at"), "offset")
    return records.where(
        assert_true(col("error").isNull(), error_message).isNull()
    ).select(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        col("original_page_id").alias("refers_to"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words sampled from each document for a corpus-sized mixture, in up to 3 epochs."""
    documents = ensure_min_partitions(read_corpus(spark, data_dir, "documents"))
    sizes = documents.select(
        "doc_id", "source", mixing.word_count(col("text")).alias("size")
    )
    weights = mixing.repeating_weights(*SOURCE_WEIGHTS)
    mix = mixing.mix_sources(
        materialize(sizes), weights, col("size"), ["doc_id", "size"]
    )
    return mix.ledger.select(
        "doc_id", "size", "source_size", "target", "taken", "source"
    )


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's expected severity, grade and toxicity flag."""
    documents = read_corpus(spark, data_dir, "documents").select("doc_id", "text")
    scored = toxicity.score_severity(documents, train_severity_model(spark, data_dir))
    return scored.select("doc_id", "severity", "grade", "toxic")


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate vectors within each label at a cosine similarity threshold of 0.93."""
    result = embedding_dedup.find_near_duplicate_vectors(
        read_corpus(spark, data_dir, "embeddings")
    )
    recall = lit(result.recall).alias("audited_recall")
    return result.rows.select("vec_id", "n_links", "component_id", "kept", recall)


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count, with digests of its token ids and decoded text."""
    documents = ensure_min_partitions(
        read_corpus(spark, data_dir, "documents").select("doc_id", "text")
    )
    digests = load_default_tokenizer(spark).apply(
        _round_trip_digests,
        "n_tokens long, ids_sha256 string, decoded_sha256 string",
        make_valid_utf8("text"),
    )
    return documents.withColumn("digests", digests).select("doc_id", "digests.*")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document stats for removing passages of 50+ bytes found in an earlier document."""
    documents = read_corpus(spark, data_dir, "documents").select("doc_id", "text")
    removed_bytes = aggregate(
        "spans", lit(0), lambda total, span: total + span.stop - span.start
    )
    return suffix_dedup.find_duplicate_spans(documents).select(
        "doc_id",
        coalesce(octet_length("text"), lit(0)).cast("long").alias("n_bytes"),
        removed_bytes.cast("long").alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2(suffix_dedup.remove_byte_spans(col("text"), col("spans")), 256).alias(
            "kept_sha256"
        ),
    )


def _round_trip_digests(codec: PieceCodec, texts: pa.Array) -> pa.Array:
    """Return token counts and SHA-256 of the ids (little-endian uint32) and decoded UTF-8 text."""
    id_lists = codec.encode(texts)
    ids, offsets = flatten_lists(id_lists)
    id_arrays = np.split(ids.to_numpy().astype("<u4"), offsets[1:-1])
    decoded = (text.as_buffer() for text in codec.decode(id_lists))
    digests = (
        [hashlib.sha256(data).hexdigest() for data in buffers]
        for buffers in (id_arrays, decoded)
    )
    names = ["n_tokens", "ids_sha256", "decoded_sha256"]
    return pa.StructArray.from_arrays([np.diff(offsets), *digests], names)
