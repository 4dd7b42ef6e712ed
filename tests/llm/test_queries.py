"""Check the corpus queries on full sample tables against pure Python reference implementations."""

import base64
import hashlib
import html
import itertools
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest

from wickline.llm import queries


@pytest.fixture
def sample_dir(data_root):
    return data_root / "sf0.01"


@pytest.fixture
def rows_of(spark, sample_dir):
    return lambda query: query(spark, str(sample_dir)).collect()


def sha256(data: bytes) -> str:
    return hashlib.sha256(data).hexdigest()


def read_column_by_id(data_dir, table_name, column):
    table = pq.read_table(data_dir / f"{table_name}.parquet")
    return dict(
        sorted(zip(table[0].to_pylist(), table[column].fill_null("").to_pylist()))
    )


@pytest.fixture
def texts(sample_dir):
    return read_column_by_id(sample_dir, "documents", "text")


@pytest.fixture
def pages(sample_dir):
    return read_column_by_id(sample_dir, "pages", "html")


def test_page_texts_extracts_article_text(rows_of, pages):
    def extract_article(page):
        article_html = "".join(re.findall("(?s)<article>(.*)</article>", page))
        blocks = re.split("</?(?:p|h1|br)>", article_html)
        lines = (
            " ".join(html.unescape(re.sub("<.*?>", "", block)).split())
            for block in blocks
        )
        return "\n".join(filter(None, lines))

    actual = sorted(rows_of(queries.page_texts))
    expected = [(text, len(text)) for text in map(extract_article, pages.values())]
    assert [row[2:] for row in actual] == expected


def test_near_duplicate_documents(rows_of, texts):
    shingles = {}
    for doc_id, text in texts.items():
        words = text.encode().lower().split()
        shingles[doc_id] = {
            b" ".join(words[n : n + 5]) for n in range(max(len(words) - 4, bool(words)))
        }
    roots, degrees = {doc_id: doc_id for doc_id in shingles}, Counter()
    for a, b in itertools.combinations(shingles, 2):
        overlap = len(shingles[a] & shingles[b])
        if overlap and 100 * overlap >= 75 * (
            len(shingles[a]) + len(shingles[b]) - overlap
        ):
            degrees.update((a, b))
            low, high = sorted((roots[a], roots[b]))
            roots = {
                doc_id: low if root == high else root for doc_id, root in roots.items()
            }
    expected = [
        (doc_id, len(shingles[doc_id]), roots[doc_id], degrees[doc_id])
        for doc_id in shingles
    ]
    assert sorted(rows_of(queries.near_duplicate_documents)) == expected


def test_archived_pages(rows_of, pages):
    max_id_by_html = {page: page_id for page_id, page in pages.items()}
    expected = []
    for page_id, page in pages.items():
        digest = base64.b32encode(hashlib.sha1(page.encode()).digest()).decode()
        record_fields = (
            ("response", None)
            if max_id_by_html[page] == page_id
            else ("revisit", max_id_by_html[page])
        )
        expected.append((page_id, len(page.encode()), digest, *record_fields))
    assert sorted(rows_of(queries.archived_pages)) == expected


def test_source_mix(rows_of, texts):
    actual = sorted(rows_of(queries.source_mix))
    by_source = defaultdict(list)
    assert [row[:2] for row in actual] == [
        (doc_id, len(texts[doc_id].encode().split())) for doc_id in texts
    ]
    for row in actual:
        by_source[row.source is None, row.source].append(row)
    sources = list(
        zip(map(by_source.get, sorted(by_source)), itertools.cycle([5, 2, 1]))
    )
    scale = max(rows[0].target / weight for rows, weight in sources)
    total_size = sum(row.size for row in actual)
    assert sum(rows[0].target for rows, _ in sources) == pytest.approx(total_size)
    for rows, weight in sources:
        assert rows[0].source_size == sum(row.size for row in rows)
        assert rows[0].target == pytest.approx(
            min(scale * weight, 3 * rows[0].source_size)
        )
        assert sum(row.taken for row in rows) == pytest.approx(rows[0].target, rel=0.03)
        assert all(row.taken <= 3 * row.size for row in rows)


def test_toxicity_predictions_match_labels(rows_of, texts, sample_dir):
    predictions = {row.doc_id: row.toxic for row in rows_of(queries.document_toxicity)}
    labels = pq.read_table(sample_dir / "labels.parquet").to_pylist()
    assert predictions.keys() == texts.keys()
    assert (
        np.mean(
            [predictions[label["doc_id"]] == bool(label["toxic"]) for label in labels]
        )
        > 0.97
    )


def test_near_duplicate_embeddings(rows_of, sample_dir):
    actual = sorted(rows_of(queries.near_duplicate_embeddings))
    vec_ids = pq.read_table(sample_dir / "embeddings.parquet")["vec_id"].to_pylist()
    assert [row.vec_id for row in actual] == sorted(vec_ids)
    assert all(row.kept == (row.vec_id == row.component_id) for row in actual)
    assert actual[0].audited_recall >= 0.95


def test_token_round_trip(rows_of, texts, library):
    encoded = library.encode(list(texts.values()), add_bos=True, add_eos=True)
    assert sorted(rows_of(queries.token_round_trip)) == [
        (
            doc_id,
            len(token_ids),
            sha256(np.array(token_ids, "<u4")),
            sha256(library.decode(token_ids).encode()),
        )
        for doc_id, token_ids in zip(texts, encoded)
    ]


def test_repeated_passages(rows_of, texts):
    seen_windows, expected = set(), []
    for doc_id, text in texts.items():
        data = text.encode()
        windows, duplicate_mask = [
            data[n : n + 50] for n in range(len(data) - 49)
        ], bytearray(len(data))
        for start in (
            start for start, window in enumerate(windows) if window in seen_windows
        ):
            duplicate_mask[start : start + 50] = b"\1" * 50
        seen_windows.update(windows)
        deduplicated = bytes(
            byte for byte, is_duplicate in zip(data, duplicate_mask) if not is_duplicate
        )
        span_count = len(re.findall(b"\1+", duplicate_mask))
        expected.append(
            (doc_id, len(data), sum(duplicate_mask), span_count, sha256(deduplicated))
        )
    assert sorted(rows_of(queries.repeated_passages)) == expected
