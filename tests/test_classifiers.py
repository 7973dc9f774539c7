"""Test the correctness and held-out performance of naive Bayes, neural networks and trees."""

import numpy as np
import pytest

from signalyard.features.numeric import with_vector
from signalyard.models import trees
from signalyard.models.training import with_holdout
from signalyard.plans import models as plans
from signalyard.sources.local import create_local_dataframe
from tests.points import collect_sorted_columns, load_sparse_as_dense, usable
from tests.support import collect_rows


def test_naive_bayes_matches_reference(spark, point_tables, reports):
    counts, labels = load_sparse_as_dense(
        point_tables, "coalesce(list_min(entries), 0) >= 0"
    )
    result = collect_sorted_columns(plans.naive_bayes(spark, point_tables))
    test_mask = result["held_out"]
    classes = np.unique(labels[~test_mask])
    scores = []
    for label in classes:
        class_features = counts[~test_mask & (labels == label)]
        likelihoods = (class_features.sum(axis=0) + 1) / (
            class_features.sum() + counts.shape[1]
        )
        scores.append(np.log(len(class_features) + 1) + counts @ np.log(likelihoods))
    assert (result["prediction"] == classes[np.argmax(scores, axis=0)]).all()
    accuracy = (result["prediction"] == labels)[test_mask].mean()
    assert reports("naive Bayes") == [{"test_accuracy": pytest.approx(accuracy)}]


def test_perceptron_classifies_held_out_rows(spark, point_tables, reports):
    result = collect_sorted_columns(plans.multilayer_perceptron(spark, point_tables))
    assert result["probabilities"].sum(axis=1) == pytest.approx(1)
    assert (result["prediction"] == result["probabilities"].argmax(axis=1)).all()
    accuracy = (result["prediction"] == result["class_label"])[
        result["held_out"]
    ].mean()
    assert reports("perceptron") == [{"test_accuracy": pytest.approx(accuracy)}]
    assert accuracy >= 0.85


def assert_good_on_held_out_rows(result, label_col, min_accuracy, metrics):
    test_mask = result["held_out"]
    targets = result["real_label"]
    accuracy = (result["predicted_class"] == result[label_col])[test_mask].mean()
    rmse = np.sqrt(np.mean((result["predicted_value"] - targets)[test_mask] ** 2))
    assert (metrics["test_accuracy"], metrics["test_rmse"]) == pytest.approx(
        (accuracy, rmse)
    )
    assert accuracy >= min_accuracy and rmse < targets.std() / 2


def test_leaf_predicts_majority_class_or_mean_of_training_rows(spark, odd_points):
    result = collect_sorted_columns(plans.decision_trees(spark, odd_points))
    expected_ids = usable(
        odd_points, "class_label IN (0, 1, 2) AND isfinite(real_label)"
    )["point_id"]
    assert result["point_id"].tolist() == expected_ids.tolist()
    train_mask = ~result["held_out"]
    for leaf, predicted in set(zip(result["class_leaf"], result["predicted_class"])):
        class_counts = np.bincount(
            result["class_label"][train_mask & (result["class_leaf"] == leaf)]
        )
        assert leaf < 32 and class_counts[predicted] == class_counts.max()
    for leaf, predicted in set(zip(result["value_leaf"], result["predicted_value"])):
        targets = result["real_label"][train_mask & (result["value_leaf"] == leaf)]
        assert leaf < 32 and predicted == pytest.approx(targets.mean())


@pytest.mark.parametrize(
    ("query", "label", "least_accuracy"),
    [
        (plans.decision_trees, "class_label", 0.9),
        (plans.random_forests, "class_label", 0.9),
        (plans.boosted_trees, "binary_label", 0.8),
    ],
    ids=["tree", "forest", "boosted"],
)
def test_trees_predict_held_out_rows(
    spark, tables, reports, query, label, least_accuracy
):
    result = collect_sorted_columns(query(spark, tables))
    assert_good_on_held_out_rows(
        result, label, least_accuracy, reports("tree quality")[0]
    )
    assert reports("categorical features") == [{"features": [9, 10]}]
    assert sum(reports("class shares")[0]["shares"].values()) == pytest.approx(1)
    assert [("If (feature" in tree["text"]) for tree in reports("fitted trees")] == [
        True,
        True,
    ]


@pytest.mark.parametrize("query", [plans.random_forests, plans.boosted_trees])
def test_tree_ensembles_handle_heavily_duplicated_vector(spark, odd_points, query):
    result = collect_sorted_columns(query(spark, odd_points))
    assert result["point_id"].tolist() == list(range(360))
    assert (
        len(set(zip(result["predicted_class"][::3], result["predicted_value"][::3])))
        == 1
    )
    errors = (result["predicted_value"] - result["real_label"])[result["held_out"]]
    assert np.sqrt(np.mean(errors**2)) < 0.7 * result["real_label"].std()


def test_saved_trees_predict_a_separate_test_set(spark, tmp_path):
    def make_points_df(values):
        rows = [([float(x)], int(x > 10)) for x in values]
        return with_vector(
            create_local_dataframe(spark, rows, "features array<double>, side int")
        )

    test_df = make_points_df([-5, 30])
    model_path = str(tmp_path / "model")
    split_df = with_holdout(make_points_df(range(20)), test_df)
    scored_df = trees.train_trees(
        split_df, trees.TreeSettings(), model_path, class_label="side"
    ).scored
    assert collect_rows(
        scored_df.where("held_out").select("side", "predicted_class")
    ) == [(0, 0), (1, 1)]
    rescored_df = trees.load_trees(spark, model_path).transform(test_df)
    assert collect_rows(rescored_df.select("side", "predicted_class")) == [
        (0, 0),
        (1, 1),
    ]


def test_rejects_unknown_tree_model_type():
    with pytest.raises(ValueError, match="unknown kind"):
        trees.TreeSettings("hedge")
