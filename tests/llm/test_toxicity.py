import random

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    assert_conflicting_columns_preserved,
    random_text,
    with_conflicting_columns,
)
from wickline.llm.datasets import read_corpus
from wickline.llm.toxicity import (
    _CoordinateDescent,
    _SparseMatrix,
    drop_toxic,
    fit_severity,
    score_severity,
)

LABEL_SCHEMA = "doc_id long, toxic int"
# Synthetic placeholders for toxic words at three severity grades.
TOXIC_STEMS_BY_GRADE = {
    1: ["grmpf", "zzork"],
    2: ["xxyzt", "qwwop"],
    4: ["hhrrk", "wwvvq"],
}


def make_graded_text(seed: int) -> tuple[int, str]:
    rng = random.Random(seed)
    grade = rng.choice([0, 0, 0, 1, 2, 4])
    word_count = rng.randint(1, 300)
    stems = rng.choices(
        TOXIC_STEMS_BY_GRADE.get(grade, [""]), k=(word_count + 100) // 25
    )
    return grade, " ".join(
        [
            random_text(seed, word_count),
            *(f"{stem}{random_text(seed, 1)}!" for stem in stems),
        ]
    )


@pytest.fixture(scope="module")
def model(spark):
    rows = [(doc_id, *make_graded_text(doc_id)) for doc_id in range(900)]
    rows += [(None, 4, "ba"), (901, None, "be"), (902, 4, None), *rows[:50]]
    labelled = with_conflicting_columns(
        spark.createDataFrame(rows, f"{LABEL_SCHEMA}, text string")
    )
    return fit_severity(labelled, labelled, max_rows=700)


def test_coordinate_descent_recovers_weights_and_thresholds_from_noisy_grades():
    rng = np.random.default_rng(1)
    features = rng.poisson(0.4, (40_000, 4))
    weights = [2, 1, 0.5, 0]
    thresholds = [0.5, 1.5, 3]
    ranks = np.searchsorted(thresholds, features @ weights + rng.logistic(size=40_000))
    fitted = _CoordinateDescent(
        _SparseMatrix(*np.nonzero(features), features[features > 0]),
        4,
        ranks,
        penalty=0.1,
    ).run()
    assert np.concatenate(fitted) == pytest.approx([*weights, *thresholds], abs=0.08)


def test_predicts_grades_for_held_out_texts(spark, model):
    rows = [make_graded_text(seed) for seed in range(1000, 1400)]
    scored = score_severity(
        spark.createDataFrame(rows, "truth int, text string"), model
    ).toPandas()
    assert np.all(np.diff(model.thresholds) > 0)
    assert (scored.grade == scored.truth).mean() > 0.99
    assert (scored.severity - scored.truth).abs().mean() < 0.1


def test_classifies_held_out_sample_documents(spark, data_root):
    data_dir = data_root / "sf0.1"
    documents, labels = (
        read_corpus(spark, data_dir, name) for name in ("documents", "labels")
    )
    is_held_out = col("doc_id") % 4 == 0
    model = fit_severity(documents, labels.where(~is_held_out))
    ground_truth = labels.where(is_held_out).select(
        "doc_id", (col("toxic") == 1).alias("truth")
    )
    scored = score_severity(documents.join(ground_truth, "doc_id"), model).toPandas()
    # About 4% of the toxic samples are corrupted copies with no toxic words left, which caps recall.
    assert scored.toxic[scored.truth].mean() > 0.95
    assert scored.toxic[~scored.truth].mean() < 0.005


def test_scores_edge_case_texts_without_truncation(spark, model):
    long_text = random_text(1, 300_000)
    rows = [
        (None, None),
        (1, ""),
        (2, long_text),
        (2, long_text),
        (3, long_text + " HHRRK" * 12_000),
    ]
    rows.append((4, "(zzork)" * 4))
    documents = with_conflicting_columns(spark.createDataFrame(rows, DOCUMENT_SCHEMA))
    scored = score_severity(documents, model)
    assert [row.grade for row in scored.collect()] == [0, 0, 0, 0, 4, 1]
    assert_conflicting_columns_preserved(scored)
    non_toxic = drop_toxic(documents.withColumn("toxic", lit("mine")), model).collect()
    assert [(row.doc_id, row.toxic) for row in non_toxic] == [
        (doc_id, "mine") for doc_id in (None, 1, 2, 2)
    ]


def test_model_fitted_without_labels_predicts_non_toxic(spark, model):
    documents = spark.createDataFrame([(1, "hhrrk")], DOCUMENT_SCHEMA)
    untrained_model = fit_severity(documents, spark.createDataFrame([], LABEL_SCHEMA))
    assert score_severity(documents, untrained_model).first()[2:] == (0.0, 0, False)
    assert score_severity(documents.limit(0), model).collect() == []
