import math
import random

import pytest
from pyspark.sql.functions import col

from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    assert_conflicting_columns_preserved,
    random_text,
    with_conflicting_columns,
)
from wickline.llm import parcels
from wickline.llm.suffix_dedup import (
    find_duplicate_spans,
    remove_byte_spans,
    remove_text_spans,
)


def brute_force_spans(rows, length):
    """Compute the expected duplicate spans for each row by indexing every byte window."""
    encoded = [
        (math.inf if doc_id is None else doc_id, (text or "").encode())
        for doc_id, text in rows
    ]
    min_id_by_window = {}
    for doc_id, data in sorted(encoded):
        for start in range(len(data) - length + 1):
            min_id_by_window.setdefault(data[start : start + length], doc_id)
    expected = {}
    for row, (doc_id, data) in zip(rows, encoded):
        spans = []
        for start in range(len(data) - length + 1):
            if min_id_by_window[data[start : start + length]] < doc_id:
                span_start = (
                    spans.pop()[0] if spans and spans[-1][1] >= start else start
                )
                spans.append((span_start, start + length))
        expected[tuple(row)] = spans
    return expected


def assert_matches_brute_force(spark, rows, length=50, **options):
    actual = find_duplicate_spans(
        spark.createDataFrame(rows, DOCUMENT_SCHEMA), length, **options
    ).collect()
    assert len(actual) == len(rows)
    spans = {(row.doc_id, row.text): list(map(tuple, row.spans)) for row in actual}
    assert spans == brute_force_spans(rows, length)


def test_removes_duplicate_passages_from_later_documents_only(spark):
    rows = [(2, "..abcde--cdefg"), (1, "abcdefg abcdefg"), (3, "abcd bcde")]
    spans_df = find_duplicate_spans(
        spark.createDataFrame(rows, DOCUMENT_SCHEMA), length=5
    )
    deduplicated = spans_df.select(
        "doc_id", remove_text_spans(col("text"), col("spans"))
    ).collect()
    assert dict(deduplicated) == {1: "abcdefg abcdefg", 2: "..--", 3: "abcd bcde"}


@pytest.mark.parametrize("length", [1, 8, 13, 21])
def test_two_letter_alphabet_matches_brute_force(spark, length):
    rng = random.Random(length)
    rows = [
        (doc_id, "".join(rng.choices("ab", k=rng.randrange(300))))
        for doc_id in range(60)
    ]
    assert_matches_brute_force(spark, rows, length)


def test_edge_cases_match_brute_force(spark):
    passage = random_text(1, 60)
    long_text = random_text(2, 40_000)
    rows = [
        (None, passage),
        (None, random_text(3, 30)),
        (-5, None),
        (0, ""),
        (1, passage[:49]),
        (2, f"{random_text(4, 9)} {passage}"),
        (2, f"{random_text(4, 9)} {passage}"),
        (2, f"{passage} {random_text(5, 20)}"),
        (3, f"{passage} {random_text(6, 20)}"),
        (3, random_text(7, 20)),
        (4, long_text),
        (5, long_text[1000:100_000] + "!" + long_text[100_000:]),
        (6, "z" * 70_000),
        (7, "z" * 50 + "\0" + "z" * 49),
    ]
    assert_matches_brute_force(spark, rows)


def test_skewed_passages_with_multiple_shuffle_passes_match_brute_force(
    spark, monkeypatch
):
    monkeypatch.setattr(parcels, "_DIGIT_BITS", 2)
    monkeypatch.setattr(parcels, "_SAMPLED_SHARE", 0.5)
    passage = random_text(1, 14)
    rows = [
        (i, f"{random_text(i + 2, 3)} {passage} {random_text(-i, i % 4)}")
        for i in range(600)
    ]
    assert_matches_brute_force(spark, rows, bucket_bytes=10_000)


def test_span_splitting_multibyte_character_leaves_valid_utf8(spark):
    rows = [(1, "éabcdè"), (2, "<©abcdé>"), (3, None)]
    spans_df = find_duplicate_spans(
        spark.createDataFrame(rows, DOCUMENT_SCHEMA), length=5
    ).orderBy("doc_id")
    text, spans = col("text"), col("spans")
    deduplicated = spans_df.select(
        remove_byte_spans(text, spans), remove_text_spans(text, spans)
    ).collect()
    assert list(map(tuple, deduplicated[1:])) == [(b"<\xc2\xa9>", "<>"), (b"", None)]


def test_empty_input_and_conflicting_columns(spark):
    assert (
        find_duplicate_spans(spark.createDataFrame([], DOCUMENT_SCHEMA)).collect() == []
    )
    documents = spark.createDataFrame(
        [(1, "a", "old")], f"{DOCUMENT_SCHEMA}, spans string"
    )
    assert_conflicting_columns_preserved(
        find_duplicate_spans(with_conflicting_columns(documents))
    )
