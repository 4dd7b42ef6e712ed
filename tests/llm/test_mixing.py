import random
from collections import Counter
from fractions import Fraction

import numpy as np
import pytest

from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    with_conflicting_columns,
)
from wickline.llm.mixing import (
    mix_sources,
    repeating_weights,
    compute_shard_quotas,
    compute_source_targets,
)

DOCUMENT_SCHEMA = "doc_id long, text string, source string"


@pytest.fixture(scope="module")
def corpus(spark):
    rng = random.Random(1)
    sources = ["hot"] * 1500 + ["b"] * 500 + ["Z"] * 20 + [None] * 300
    rows = [
        (doc_id, "w " * rng.randint(0, 80), source)
        for doc_id, source in enumerate(sources)
    ]
    return spark.createDataFrame(rows, DOCUMENT_SCHEMA)


def test_redistributes_excess_until_no_source_exceeds_cap():
    sizes = {"a": 10, "b": 100, "c": 890, "unweighted": 5}
    targets = compute_source_targets(sizes, {"a": 5, "b": 2, "c": 1}, Fraction(1000), 3)
    assert targets == {"a": 30, "b": 300, "c": 670, "unweighted": 0}
    with pytest.raises(ValueError):
        compute_source_targets(sizes, {"a": -1}, Fraction(1), 3)


def test_shard_quotas_are_exact_and_balanced_with_hypergeometric_variance():
    quotas = np.array([30_000, 0, 9_000, 1_000])
    num_shards = 333
    offsets, shard_quotas = np.stack(
        [compute_shard_quotas(quotas, num_shards, n, 7) for n in range(num_shards)],
        axis=1,
    )
    assert shard_quotas.sum(axis=0).tolist() == quotas.tolist()
    assert np.array_equal(offsets, np.cumsum(shard_quotas, axis=0) - shard_quotas)
    assert set(shard_quotas.sum(axis=1)) == {120, 121}
    assert shard_quotas[:, 0].var() == pytest.approx(120 * 0.75 * 0.25, rel=0.25)


def test_meets_source_targets_and_shuffles_sources_within_each_shard(corpus):
    mix = mix_sources(corpus, repeating_weights(5, 2, 1), block_size=50)
    allocations = mix.ledger.toPandas().fillna({"source": "null"})
    samples = mix.shards.toPandas()
    by_source = allocations.groupby("source").agg(
        {"size": "sum", "taken": "sum", "target": "max"}
    )
    remaining_budget = (
        by_source["size"].sum()
        - 3 * by_source["size"]["Z"]
        - 3 * by_source["size"]["null"]
    )
    assert by_source.target[["b", "hot"]].tolist() == pytest.approx(
        [remaining_budget * 2 / 3, remaining_budget / 3]
    )
    assert (by_source.taken - by_source.target).abs().max() <= 2

    nonempty_docs = allocations[allocations["size"] > 0]
    sample_counts = nonempty_docs.taken // nonempty_docs["size"]
    assert sample_counts.max() == 3
    assert sample_counts.groupby(nonempty_docs.source).agg(np.ptp).max() == 1
    assert Counter(samples.doc_id) == +Counter(
        dict(zip(nonempty_docs.doc_id, sample_counts))
    )
    assert not samples.duplicated(["doc_id", "epoch"]).any()

    is_hot = samples.source == "hot"
    assert (is_hot.groupby(samples.shard).mean() - is_hot.mean()).abs().max() < 0.12
    assert (is_hot != is_hot.shift()).mean() > 0.8 * 2 * is_hot.mean() * (
        1 - is_hot.mean()
    )


def test_seeded_mix_is_deterministic_regardless_of_partitioning(corpus):
    def get_sample_order(documents, seed):
        mix = mix_sources(documents, {"hot": 1, "b": 1}, share=0.5, seed=seed)
        return mix.shards.select("shard", "doc_id").collect()

    assert (
        get_sample_order(corpus, 1)
        == get_sample_order(corpus.repartition(7), 1)
        != get_sample_order(corpus, 2)
    )


def test_handles_edge_case_rows_empty_input_and_conflicting_columns(spark):
    rows = [(1, "a b", "x")] * 6 + [
        (None, "a\tb\nc\u00a0d", "y"),
        (2, None, "y"),
        (3, " ", "z"),
    ]
    rows.append((4, "w " * 500_000, "long"))
    documents = with_conflicting_columns(spark.createDataFrame(rows, DOCUMENT_SCHEMA))
    mix = mix_sources(documents, {"x": 1, "y": 1, "z": 1}, share=12 / 500_015)
    allocations = Counter(
        (row.doc_id, row.size, row.taken) for row in mix.ledger.collect()
    )
    assert allocations == {
        (1, 2, 2): 3,
        (1, 2, 0): 3,
        (None, 3, 6): 1,
        (2, 0, 0): 1,
        (3, 0, 0): 1,
        (4, 500_000, 0): 1,
    }
    assert_conflicting_columns_preserved(mix.shards)
    empty_mix = mix_sources(
        spark.createDataFrame([], DOCUMENT_SCHEMA), repeating_weights(1)
    )
    assert empty_mix.shards.collect() == empty_mix.ledger.collect() == []
