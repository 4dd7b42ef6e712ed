import itertools
import math

from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    assert_conflicting_columns_preserved,
    replace_random_words,
    random_text,
    with_conflicting_columns,
)
from wickline.llm import jaccard_join, parcels
from wickline.llm.jaccard_join import drop_near_duplicates, find_similar_documents


def brute_force_groups(rows, percent=75, words=5):
    """Compute each row's shingle count, link count and component id by comparing all pairs."""
    shingles = {}
    for doc_id, text in rows:
        tokens = (text or "").encode().lower().split()
        starts = range(max(len(tokens) - words + 1, bool(tokens)))
        shingles[doc_id, text] = {
            tuple(tokens[start : start + words]) for start in starts
        }
    link_counts = dict.fromkeys(shingles, 0)
    components = {row: {row} for row in shingles}
    for left, right in itertools.combinations(shingles, 2):
        overlap = len(shingles[left] & shingles[right])
        if overlap and 100 * overlap >= percent * (
            len(shingles[left]) + len(shingles[right]) - overlap
        ):
            link_counts[left] += 1
            link_counts[right] += 1
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))

    def get_min_id(component):
        return min(
            (doc_id for doc_id, _ in component),
            key=lambda doc_id: math.inf if doc_id is None else doc_id,
        )

    return {
        row: (len(shingles[row]), link_counts[row], get_min_id(components[row]))
        for row in shingles
    }


def compute_similarity_groups(spark, rows, **options):
    result_rows = find_similar_documents(
        spark.createDataFrame(rows, DOCUMENT_SCHEMA), **options
    ).collect()
    assert len(result_rows) == len(rows)
    return {
        row[:2]: (row.n_shingles, row.n_links, row.component_id) for row in result_rows
    }


def test_handles_edge_case_rows_and_threshold_boundary(spark):
    long_text = random_text(1, 30_000)
    rows = [
        (1, "a b c d e f g"),
        (2, "A b\tc\n\nd e f g h"),
        (3, "a b c d e f g h i"),
        (4, "a b c d e f"),
        (5, "Two words"),
        (6, " two  WORDS "),
        (7, "two words more"),
        (8, "É"),
        (9, "é"),
        (10, None),
        (11, None),
        (12, ""),
        (13, " \n"),
        (14, long_text),
        (15, replace_random_words(long_text, 1, 300)),
        (16, random_text(2, 20)),
        (16, random_text(2, 20)),
        (16, "two words"),
        (None, random_text(2, 20)),
        (None, random_text(3, 20)),
    ]
    actual = compute_similarity_groups(spark, rows)
    assert [actual[row] for row in rows[:4]] == [
        (3, 1, 1),
        (4, 2, 1),
        (5, 1, 1),
        (2, 0, 4),
    ]
    assert actual == brute_force_groups(rows)


def test_finds_all_links_with_split_groups_hot_tokens_and_chains(spark, monkeypatch):
    monkeypatch.setattr(parcels, "_SAMPLED_SHARE", 0.5)
    template = random_text(1, 120)
    footer = random_text(2, 30)
    texts = [replace_random_words(template, seed, seed % 4) for seed in range(150)]
    texts += [f"{random_text(seed, seed % 9)} {footer}" for seed in range(100, 200)]
    texts.append(random_text(3, 200))
    for seed in range(30):
        texts.append(replace_random_words(texts[-1], seed, 4))
    rows = [(i * 7919 % 1009, text) for i, text in enumerate(texts)]
    assert compute_similarity_groups(
        spark, rows, group_size=8, bucket_bytes=30_000
    ) == brute_force_groups(rows)


def test_links_templated_documents_only_when_overlap_meets_threshold(spark):
    short_template = random_text(1, 9)
    long_template = random_text(2, 10)
    texts = [
        short_template,
        *(
            f"{template} no{number}"
            for template in (short_template, long_template)
            for number in range(4)
        ),
    ]
    rows = list(enumerate(texts))
    actual = compute_similarity_groups(spark, rows)
    assert [actual[row][1] for row in rows] == [4, 1, 1, 1, 1, 3, 3, 3, 3]
    assert actual == brute_force_groups(rows)


def test_avoids_pairwise_comparison_for_large_templated_cluster(spark):
    templated_docs = spark.range(200_000).selectExpr(
        "id AS doc_id", f"'{random_text(1, 20)} ' || id AS text"
    )
    groups = (
        find_similar_documents(templated_docs)
        .groupBy("n_links", "component_id")
        .count()
        .collect()
    )
    assert groups == [(199_999, 0, 200_000)]


def test_supports_custom_threshold_and_shingle_length(spark):
    rows = [
        (doc_id, replace_random_words(random_text(doc_id % 5, 30), doc_id, doc_id % 7))
        for doc_id in range(80)
    ]
    actual = compute_similarity_groups(spark, rows, threshold=0.6, shingle_words=2)
    assert actual == brute_force_groups(rows, percent=60, words=2)


def test_keeps_one_document_per_group_and_preserves_columns(spark):
    text = random_text(1, 100)
    rows = [
        (3, text),
        (2, replace_random_words(text, 1, 1)),
        (2, replace_random_words(text, 1, 1)),
        (4, None),
        (5, "other"),
    ]
    documents = with_conflicting_columns(spark.createDataFrame(rows, DOCUMENT_SCHEMA))
    documents = documents.selectExpr("*", "'mine' AS component_id")
    deduped_df = drop_near_duplicates(documents)
    assert deduped_df.columns == documents.columns
    assert sorted(row.doc_id for row in deduped_df.collect()) == [2, 4, 5]
    assert_conflicting_columns_preserved(deduped_df)


def make_near_duplicates(template, count):
    """Generate near duplicates that share edits in pairs, so none is treated as a templated document."""
    return [
        f"{replace_random_words(template, n // 2, 1)} end{(n + 1) // 2}"
        for n in range(count)
    ]


def get_deduplicated_ids(spark, rows, **options):
    deduped_df = drop_near_duplicates(
        spark.createDataFrame(rows, DOCUMENT_SCHEMA), **options
    )
    return sorted(row.doc_id for row in deduped_df.collect())


def test_preclustering_preserves_connected_components(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "_CROWD_GROUPS", 1)
    texts = [
        text
        for seed in (1, 2)
        for text in make_near_duplicates(random_text(seed, 60), 120)
    ]
    # These texts either match a single cluster member or fall just below the threshold.
    texts += [
        replace_random_words(text, seed, 1 + seed % 3)
        for seed, text in enumerate(texts[::3])
    ]
    rows = [(i * 7919 % 1009, text) for i, text in enumerate(texts)]
    component_ids = {
        component_id for _, _, component_id in brute_force_groups(rows).values()
    }
    assert 10 < len(component_ids) < 100
    assert get_deduplicated_ids(spark, rows, group_size=4) == sorted(component_ids)


def test_deduplication_comparisons_scale_linearly_with_cluster_size(spark, monkeypatch):
    pair_counts = []
    original_links = jaccard_join._GroupSearch._links

    def spy_on_links(search, matrix, group_pairs):
        pair_counts.append(group_pairs.count())
        return original_links(search, matrix, group_pairs)

    monkeypatch.setattr(jaccard_join._GroupSearch, "_links", spy_on_links)
    num_groups, group_size = 500, 8
    rows = list(
        enumerate(make_near_duplicates(random_text(1, 120), num_groups * group_size))
    )
    assert get_deduplicated_ids(spark, rows, group_size=group_size) == [0]
    assert sum(pair_counts) < 5 * num_groups


def test_empty_input_returns_no_groups(spark):
    assert compute_similarity_groups(spark, []) == {}
