import numpy as np
import pyarrow as pa
import pytest

from earshot.llm.quality import (
    STATISTICS,
    fit_quality_model,
    filter_high_quality,
    text_statistics,
    with_quality,
)
from earshot.llm.texts import Texts
from tests.llm.corpus import to_multiset, documents, edge_case_rows, generate_prose

LABELS_SCHEMA = "doc_id long, quality int"


def generate_corrupted_text(seed):
    """Generate synthetic, deliberately corrupted text."""
    words = generate_prose(seed, 80 + seed).split()
    return ["### ".join(words), "!! ".join(words).upper(), f"{words[0]} " * len(words)][
        seed % 3
    ]


ROWS = [
    (i, generate_corrupted_text(i) if i % 4 == 0 else generate_prose(i, 40 + i))
    for i in range(240)
]
GROUND_TRUTH = [(i, int(i % 4 > 0)) for i in range(240)]


def compute_text_statistics(texts):
    return text_statistics(Texts.of(pa.array(texts, pa.string())))


def test_statistics_match_hand_computed_values():
    actual = dict(
        zip(
            STATISTICS, compute_text_statistics(["", "a b c a b c\nWord, 42#", None])[1]
        )
    )
    assert np.expm1([actual.pop("words"), actual.pop("word_length")]) == pytest.approx(
        [8, 14 / 8]
    )
    expected_ratios = [
        1 / 21,
        2 / 21,
        1 / 21,
        1 / 21,
        1 / 21,
        7 / 8,
        3 / 8,
        1 / 8,
        1 / 8,
    ]
    assert np.sin(list(actual.values())) ** 2 == pytest.approx(expected_ratios)
    assert not compute_text_statistics([None, ""]).any()


def test_scores_match_posterior_of_two_regularised_gaussians(spark):
    model = fit_quality_model(
        documents(spark, ROWS),
        spark.createDataFrame(GROUND_TRUTH, LABELS_SCHEMA),
        pooling=0.9,
        shrinkage=0.8,
    )
    features = compute_text_statistics([text for _, text in ROWS])
    is_positive = np.array(GROUND_TRUTH)[:, 1] == 1
    class_covariances = [
        np.cov(features[mask].T, bias=True) for mask in (~is_positive, is_positive)
    ]
    pooled = 0.25 * class_covariances[0] + 0.75 * class_covariances[1]
    variances = np.diag(np.maximum(features.var(axis=0), 1e-3))
    densities = []
    for mask, covariance in zip((~is_positive, is_positive), class_covariances):
        covariance = 0.2 * (0.1 * covariance + 0.9 * pooled) + 0.8 * variances
        centred = features - features[mask].mean(0)
        distances = np.sum(centred @ np.linalg.inv(covariance) * centred, axis=1)
        densities.append(
            (mask.sum() + 1)
            * np.exp(-distances / 2)
            / np.sqrt(np.linalg.det(covariance))
        )
    assert model.scores(features) == pytest.approx(densities[1] / sum(densities))


def test_quality_filter_generalises_to_unseen_documents(spark):
    docs_df = documents(spark, ROWS)
    filtered_df = filter_high_quality(
        docs_df.filter("doc_id >= 160"),
        fit_quality_model(
            docs_df, spark.createDataFrame(GROUND_TRUTH[:160], LABELS_SCHEMA)
        ),
    )
    assert filtered_df.columns == docs_df.columns
    assert sorted(row.doc_id for row in filtered_df.collect()) == [
        i for i, is_positive in GROUND_TRUTH[160:] if is_positive
    ]


def test_handles_edge_case_rows_and_labels(spark):
    docs_df = documents(spark, [*ROWS, *edge_case_rows()])
    labels_df = spark.createDataFrame(
        [
            *GROUND_TRUTH,
            (1, 0),
            (1, 1),
            (2, None),
            (3, 7),
            (None, 0),
            (9001, 0),
            (9008, 1),
        ],
        LABELS_SCHEMA,
    )
    scored_rows = with_quality(docs_df, fit_quality_model(docs_df, labels_df)).collect()
    assert to_multiset((row.doc_id, row.text) for row in scored_rows) == to_multiset(
        [*ROWS, *edge_case_rows()]
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.3)
        for row in scored_rows
    )
    score_by_text = {row.text or "": row.score for row in scored_rows}
    assert [row.score for row in scored_rows] == pytest.approx(
        [score_by_text[row.text or ""] for row in scored_rows]
    )


@pytest.mark.parametrize(("labels", "score"), [([], 0.5), ([(1, 1), (2, 1)], 0.75)])
def test_scores_are_constant_when_a_class_is_missing(spark, labels, score):
    docs_df = documents(spark, ROWS[:4])
    scored_df = with_quality(
        docs_df,
        fit_quality_model(docs_df, spark.createDataFrame(labels, LABELS_SCHEMA)),
    )
    assert [row.score for row in scored_df.collect()] == pytest.approx([score] * 4)


def test_empty_input_returns_no_scores(spark):
    docs_df = documents(spark, [])
    assert (
        with_quality(
            docs_df,
            fit_quality_model(
                docs_df, spark.createDataFrame(GROUND_TRUTH, LABELS_SCHEMA)
            ),
        ).collect()
        == []
    )
