"""Test evaluation metrics against their definitions and Spark ML's evaluators."""

import math

import numpy as np
import pytest
from pyspark.ml import evaluation as ml

from signalyard.evaluation import binary, multiclass, multilabel, ranking, regression
from signalyard.session import scoped_settings
from signalyard.sources.local import create_local_dataframe
from tests.points import area_under_roc
from tests.support import MANY_PARTITIONS, assert_same_rows, collect_rows


def test_threshold_curves_match_definition(spark):
    rng = np.random.default_rng(1)
    scores = np.append(rng.normal(size=200).round(1), [-0.0] * 100)
    labels = (scores + rng.normal(size=300) > 0).astype(int)
    df = create_local_dataframe(spark, zip(scores, labels), "score double, label int")
    with scoped_settings(spark, MANY_PARTITIONS):
        curves = binary.compute_threshold_curves(df, "score", "label", {"f_two": 2.0})
    expected = []
    for threshold in sorted(set(scores), reverse=True):
        selected_labels = labels[scores >= threshold]
        p, r = selected_labels.mean(), selected_labels.sum() / labels.sum()
        f_scores = [
            (1 + b * b) * p * r / (b * b * p + r) if r else 0.0 for b in (1, 0.5, 2)
        ]
        expected.append(
            (
                threshold,
                p,
                r,
                (1 - selected_labels).sum() / (1 - labels).sum(),
                *f_scores,
            )
        )
    assert_same_rows(collect_rows(curves.points), expected)
    _, precisions, recalls, *_ = zip(*expected)
    assert curves.area_pr == pytest.approx(
        np.trapezoid([1, *precisions], [0, *recalls])
    )
    assert curves.area_roc == pytest.approx(area_under_roc(scores, labels))
    assert curves.best_threshold == max(expected, key=lambda point: point[4])[0]


@pytest.mark.parametrize(("labels", "area"), [([], 0.0), ([0, 0], 0.0), ([1, 1], 1.0)])
def test_threshold_curves_with_fewer_than_two_classes(spark, labels, area):
    df = create_local_dataframe(spark, enumerate(labels), "score double, label int")
    curves = binary.compute_threshold_curves(df, "score", "label")
    assert (curves.area_roc, curves.area_pr) == (area, area)
    assert curves.with_summary().count() == len(labels)


def test_multiclass_metrics_with_classes_missing_from_predictions_or_labels(
    spark, tmp_path
):
    pairs = [(0, 0)] * 3 + [(0, 1), (1, 1), (1, 9), (2, 0), (2, 9)]
    df = create_local_dataframe(spark, pairs, "kind int, guess int")
    result = multiclass.evaluate_classifier(
        df, "kind", "guess", str(tmp_path / "matrix")
    )
    class_metrics = [
        (0, 4, 0.75, 0.75, 0.25, 0.75),
        (1, 2, 0.5, 0.5, 1 / 6, 0.5),
        (2, 2, *[0.0] * 4),
    ]
    assert_same_rows(
        collect_rows(result), [(None, 8, 0.5, 0.5, 1 / 6, 0.5), *class_metrics]
    )
    assert collect_rows(spark.read.parquet(str(tmp_path / "matrix")))[:2] == [
        (0, 0, 3),
        (0, 1, 1),
    ]


def test_multilabel_metrics_match_spark_ml(spark):
    label_sets = [
        ([1, 2], [2, 3]),
        ([1], [1]),
        ([2, 3], [1, 2, 3, 9]),
        ([3], [1]),
        ([1, 3], [3]),
    ]
    df = create_local_dataframe(
        spark, label_sets, "label array<double>, prediction array<double>"
    )
    result = collect_rows(
        multilabel.compute_multilabel_metrics(df, "label", "prediction")
    )
    metric_names = {
        "f1": "f1Measure",
        "subset_accuracy": "subsetAccuracy",
        "hamming_loss": "hammingLoss",
    }
    metric_names |= {"micro_precision": "microPrecision", "micro_recall": "microRecall"}
    metric_names |= {"micro_f1": "microF1Measure"}
    assert len(result) == 9 + 3 * 3
    for metric, label, score in result:
        name = metric_names.get(metric, metric) + ("ByLabel" if label else "")
        evaluator = ml.MultilabelClassificationEvaluator(
            metricName=name, metricLabel=label or 0.0
        )
        assert score == pytest.approx(evaluator.evaluate(df.coalesce(1))), name


def test_empty_label_sets_score_zero_except_subset_accuracy(spark):
    df = create_local_dataframe(spark, [([], [])], "truth array<int>, guess array<int>")
    scores = dict(
        collect_rows(
            multilabel.compute_multilabel_metrics(df, "truth", "guess").drop("label")
        )
    )
    assert scores.pop("subset_accuracy") == 1 and set(scores.values()) == {0}


def test_regression_metrics_match_spark_ml(spark):
    pairs = np.random.default_rng(2).normal([5, 4], size=(50, 2)).tolist()
    df = create_local_dataframe(spark, pairs, "label double, prediction double")
    metric_names = ("mse", "rmse", "mae", "r2", "var")
    expected = [
        ml.RegressionEvaluator(metricName=name).evaluate(df) for name in metric_names
    ]
    result = regression.compute_regression_metrics(df, "label", "prediction")
    assert_same_rows(collect_rows(result), [(50, *expected)])


def test_regression_metrics_with_empty_input_or_zero_variance(spark):
    def compute_metrics(pairs):
        df = create_local_dataframe(spark, pairs, "label double, prediction double")
        return regression.compute_regression_metrics(df, "label", "prediction").first()

    assert tuple(compute_metrics([])) == (0, None, None, None, None, None)
    assert compute_metrics([(0.1, 0.0)] * 3)["r2"] is None


def test_ranking_metrics_include_users_without_relevant_items(spark):
    ranked_rows = [(1, [10, 11, 12]), (2, [12]), (3, [10, 11, 12])]
    ranked_df = create_local_dataframe(
        spark, ranked_rows, "user_id int, items array<int>"
    )
    relevant_rows = [(1, 10), (1, 10), (1, 12), (1, 99), (2, 12)]
    relevant_df = create_local_dataframe(spark, relevant_rows, "user_id int, item int")
    first_user_ndcg = (1 + 1 / 2) / (1 + 1 / math.log2(3) + 1 / 2)
    assert_same_rows(
        collect_rows(
            ranking.compute_ranking_metrics(
                ranked_df, relevant_df, length=3, cutoffs=[3]
            )
        ),
        [
            ("precision", 3, (2 / 3 + 1 / 3) / 3),
            ("ndcg", 3, (first_user_ndcg + 1) / 3),
            ("map", 3, ((1 + 2 / 3) / 3 + 1) / 3),
        ],
    )
