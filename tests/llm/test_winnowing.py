import random

import pytest
import xxhash
from pyspark.sql.functions import col

from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    assert_native_plan,
    random_text,
    with_conflicting_columns,
)
from wickline.llm.winnowing import (
    format_fingerprints,
    compute_fingerprints,
    jaccard_similarity,
    find_passage_sources,
)


def winnow_with_rolling_hash(words, k, window):
    """Compute rolling k-gram hashes and select the rightmost minimum in each window."""
    word_hashes = [xxhash.xxh64_intdigest(word.encode(), seed=42) for word in words]
    word_hashes += [0] * (k - len(words)) if words else []
    rolling_hash, kgram_hashes = 0, []
    for pos, incoming in enumerate(word_hashes):
        outgoing = word_hashes[pos - k] if pos >= k else 0
        rolling_hash = (rolling_hash << 1 ^ incoming ^ outgoing << k) % 2**64
        if pos >= k - 1:
            kgram_hashes.append((rolling_hash + 2**63) % 2**64 - 2**63)
    starts = range(max(len(kgram_hashes) - window + 1, bool(kgram_hashes)))
    windows = (range(start, min(start + window, len(kgram_hashes))) for start in starts)
    min_positions = {
        min(reversed(positions), key=lambda pos: kgram_hashes[pos] >> 32)
        for positions in windows
    }
    return [(pos, kgram_hashes[pos]) for pos in sorted(min_positions)]


def collect_fingerprints(spark, texts, *options):
    documents = spark.createDataFrame(list(enumerate(texts)), DOCUMENT_SCHEMA)
    rows = documents.select(
        "doc_id", compute_fingerprints(col("text"), *options)
    ).collect()
    return [list(map(tuple, fingerprints)) for _, fingerprints in sorted(rows)]


@pytest.mark.parametrize(("k", "window"), [(1, 1), (2, 5), (5, 8)])
def test_fingerprints_match_rolling_hash_reference_with_many_ties(spark, k, window):
    rng = random.Random(k)
    texts = [" ".join(rng.choices("aab", k=length)) for length in range(60)]
    texts += ["a " * 40, random_text(1, 100_000)]
    expected = [winnow_with_rolling_hash(text.split(), k, window) for text in texts]
    assert collect_fingerprints(spark, texts, k, window) == expected


def test_fingerprints_normalize_case_whitespace_and_cjk_spacing(spark):
    null, empty, blank, lowercase, uppercase, unspaced, spaced = collect_fingerprints(
        spark,
        [
            None,
            "",
            " \n",
            "é b c",
            " É\tB\n\nC",
            "日本語の文章です",
            "日 本 語 の 文 章 で す",
        ],
    )
    assert null == empty == blank == []
    assert lowercase == uppercase != []
    assert unspaced == spaced


def test_detects_shared_twelve_word_passage_at_any_offset(spark):
    rows = [(0, random_text(0, 12)), (None, random_text(0, 12)), (-1, None)]
    rows += [
        (n, f"{random_text(n, n)} {random_text(0, 12)} {random_text(99 + n, 9)}")
        for n in range(1, 60)
    ]
    matches = find_passage_sources(
        with_conflicting_columns(spark.createDataFrame(rows, DOCUMENT_SCHEMA))
    ).collect()
    assert {row.doc_id for row in matches} == set(range(1, 60))
    first_doc_matches = [row for row in matches if row.first_doc_id == 0]
    assert len(first_doc_matches) == 59
    assert all(
        row.position == row.first_position + row.doc_id for row in first_doc_matches
    )
    assert (
        find_passage_sources(spark.createDataFrame([], DOCUMENT_SCHEMA)).collect() == []
    )


def test_jaccard_similarity_measures_overlap_without_python_udfs(spark):
    text = random_text(1, 3000)
    pairs = [
        (text, text),
        (text, f"{text} {random_text(2, 3000)}"),
        (text, random_text(3, 50)),
        (None, ""),
    ]
    left = compute_fingerprints(col("a"))
    right = compute_fingerprints(col("b"))
    scores = spark.createDataFrame(pairs, "a string, b string").select(
        jaccard_similarity(left, right),
        format_fingerprints(left) == format_fingerprints(right),
    )
    expected = [(1, True), (pytest.approx(0.5, abs=0.03), False), (0, False), (1, True)]
    assert list(map(tuple, scores.collect())) == expected
    assert_native_plan(scores)
