"""Unit tests for each stage on synthetic input, and an end-to-end test on sample data."""

from collections import Counter

import pytest

import corpus_pipeline
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    replace_random_words,
    random_text,
    with_conflicting_columns,
)
from wickline.llm.datasets import read_corpus

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
RESULT_COLUMNS = ("toxic", "component_id", "spans", "kept", "whole", "shard")

LONG = random_text(1, 50_000)
PASSAGE = random_text(2, 60)
# The toxic text is synthetic test data.
TEXTS = [
    (None, random_text(3, 30)),
    (1, None),
    (2, ""),
    (3, LONG),
    (4, replace_random_words(LONG, 1, 100)),
    (5, PASSAGE),
    (5, PASSAGE),
    (6, f"{random_text(4, 40)}[{PASSAGE}]"),
    (7, "you stupid worthless clown"),
    (8, PASSAGE[:99]),
]


@pytest.fixture
def apply(spark, data_root, model_path):
    def run_stage(stage, texts=TEXTS):
        rows = [
            (doc_id, text, None, None, text and len(text) or None)
            for doc_id, text in texts
        ]
        docs = with_conflicting_columns(spark.createDataFrame(rows, DOCUMENT_SCHEMA))
        docs = docs.selectExpr("*", *(f"'kept' AS {name}" for name in RESULT_COLUMNS))
        result_df = stage(spark, docs, str(data_root / "sf0.01"))
        assert result_df.dtypes[: len(docs.columns)] == docs.dtypes
        assert result_df.columns == docs.columns or stage is corpus_pipeline.tokenize
        result_rows = result_df.collect()
        assert all(
            row[name] == "kept"
            for row in result_rows
            for name in CONFLICTING_COLUMNS + RESULT_COLUMNS
        )
        assert all(row.n_chars == len(row.text) for row in result_rows if row.text)
        return Counter((row.doc_id, row.text) for row in result_rows)

    return run_stage


def test_drops_only_toxic_documents(apply):
    assert apply(corpus_pipeline.drop_toxic) == Counter(
        row for row in TEXTS if row[0] != 7
    )


def test_keeps_one_document_per_near_duplicate_group(apply):
    expected = Counter({row for row in TEXTS if row[0] != 4})
    assert apply(corpus_pipeline.drop_near_duplicates) == expected


def test_keeps_only_first_occurrence_of_repeated_passage(apply):
    texts = [row for row in TEXTS if row[0] != 4]
    expected = [row for row in texts if row[0] not in (6, 8)] + [
        (6, f"{random_text(4, 40)}[]")
    ]
    assert apply(corpus_pipeline.cut_repeated_passages, texts) == Counter(expected)


def test_single_source_mix_samples_each_nonempty_document_once(apply):
    assert apply(corpus_pipeline.mix_sources) == Counter(row for row in TEXTS if row[1])


def test_tokenizes_every_row(apply):
    assert apply(corpus_pipeline.tokenize) == Counter(TEXTS)


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_empty_input_returns_no_rows(apply, name, stage):
    assert not apply(stage, [])


def test_pipeline_cleans_and_tokenizes_sample_documents(spark, data_root, library):
    data_dir = str(data_root / "sf0.01")
    rows = corpus_pipeline.run(spark, data_dir).collect()
    labels = read_corpus(spark, data_dir, "labels")
    toxic_ids = {row.doc_id for row in labels.where("toxic = 1").collect()}
    doc_counts = Counter(row.doc_id for row in rows)
    assert len(toxic_ids & doc_counts.keys()) <= 0.05 * len(toxic_ids)
    assert len(doc_counts) > 400 and 1 < max(doc_counts.values()) <= 3
    long_docs = {(row.doc_id, row.text) for row in rows if len(row.text) > 200}
    assert len(long_docs) == len({text for _, text in long_docs})
    texts = [row.text for row in rows]
    assert [row.ids for row in rows] == library.encode(
        texts, add_bos=True, add_eos=True
    )
    assert all(row.is_lossless and row.n_tokens == len(row.ids) for row in rows)
