"""Tests comparing linear and curve models with NumPy solutions of the same objective."""

import math
from itertools import product

import numpy as np
import pytest
from pyspark.ml import Pipeline, PipelineModel

from signalyard.features.numeric import with_vector
from signalyard.models import classifiers, curves, linear
from signalyard.models.formula import drop_incomplete_rows, fit_formula
from signalyard.models.gradient import GradientLogistic
from signalyard.models.isotonic import IsotonicCurve
from signalyard.models.training import with_holdout
from signalyard.plans import models as plans
from signalyard.plans.inputs import sparse_points, load_valid_points
from signalyard.session import scoped_settings
from signalyard.sources.libsvm import load_sparse_points
from signalyard.sources.local import create_local_dataframe
from tests.points import area_under_roc, collect_sorted_columns, usable
from tests.support import (
    MANY_PARTITIONS,
    assert_matches_sql,
    collect_rows,
    parametrize_sql_queries,
    write_table,
)

BINARY = "binary_label IN (0, 1)"
REAL = "isfinite(real_label)"


def squared(margins, labels):
    return (margins - labels) ** 2 / 2, margins - labels


def logistic(margins, labels):
    return (
        np.logaddexp(0, margins) - labels * margins,
        (1 + np.tanh(margins / 2)) / 2 - labels,
    )


def hinge(margins, labels):
    """Return the hinge loss and the gradient of a slightly smoothed hinge loss."""
    signs = 2 * labels - 1
    slack = 1 - signs * margins
    return slack.clip(min=0), -signs * (0.5 + 10 * slack).clip(0, 1)


class Objective:
    """Mean loss plus per-weight L1 and L2 penalties."""

    def __init__(self, loss, design, labels, absolute=0.0, ridge=0.0):
        self.loss = loss
        self.design = design
        self.labels = labels
        self.absolute, self.ridge = absolute, ridge

    def at(self, weights):
        penalty = self.absolute * abs(weights) + self.ridge / 2 * weights**2
        return self.loss(self.design @ weights, self.labels)[0].mean() + penalty.sum()

    def minimiser(self):
        """Find the optimal weights using accelerated proximal gradient descent."""
        curvature = np.linalg.norm(self.design, 2) ** 2 / len(self.labels)
        step = 1 / (curvature * (10 if self.loss is hinge else 1) + np.max(self.ridge))
        weights = lookahead = np.zeros(self.design.shape[1])
        for k in range(2000):
            grads = self.loss(self.design @ lookahead, self.labels)[1]
            updated = lookahead - step * (
                grads @ self.design / len(grads) + self.ridge * lookahead
            )
            updated = np.sign(updated) * (abs(updated) - step * self.absolute).clip(
                min=0
            )
            weights, lookahead = updated, updated + k / (k + 3) * (updated - weights)
        return weights

    def minimum(self):
        return self.at(self.minimiser())


def add_intercept_column(features):
    return np.column_stack([np.ones(len(features)), features])


def elastic_net_objective(
    loss, features, labels, penalty, l1_ratio, fit_intercept=True
):
    design = add_intercept_column(features) if fit_intercept else features
    stddevs = design.std(axis=0, ddof=1)
    ridge = (
        penalty
        * (1 - l1_ratio)
        * stddevs**2
        / (labels.std(ddof=1) if loss is squared else 1)
    )
    return Objective(loss, design, labels, penalty * l1_ratio * stddevs, ridge)


def recover_weights(design, margins):
    weights = np.linalg.lstsq(design, margins)[0]
    assert design @ weights == pytest.approx(margins, abs=1e-8)
    return weights


def coefficients(result):
    by_term = dict(collect_rows(result))
    return np.array([by_term[term] for term in ("intercept", *plans.FEATURE_NAMES)])


@parametrize_sql_queries(plans)
def test_query_matches_sql(spark, point_tables, query, sql):
    assert_matches_sql(query(spark, point_tables), point_tables, sql)


def test_logistic_elastic_net_is_near_optimum(spark, point_tables, reports):
    points = usable(point_tables, BINARY)
    objective = elastic_net_objective(
        logistic, points["features"], points["binary_label"], 0.3, 0.8
    )
    weights = coefficients(plans.logistic_elastic_net(spark, point_tables))
    assert objective.at(weights) <= 1.01 * objective.minimum()
    assert not weights[1:][points["features"].std(axis=0) == 0].any()
    (metrics,) = reports("logistic training")
    assert metrics["objective"] == sorted(metrics["objective"], reverse=True)
    auc = area_under_roc(objective.design @ weights, objective.labels)
    assert metrics["area_roc"] == pytest.approx(auc, abs=1e-4)


def test_logistic_threshold_maximises_f1_score(spark, odd_points):
    points = with_vector(load_valid_points(spark, odd_points, "binary_label"))
    model = linear.fit_sparse_logistic(
        points, "binary_label", linear.ElasticNetPenalty(0.01)
    )
    rows = (
        model.transform(points)
        .select("probability", "binary_label", "prediction")
        .collect()
    )
    scores, labels, predictions = np.array(
        [(probs[1], *rest) for probs, *rest in rows]
    ).T

    def f1_score(predicted):
        return 2 * labels @ predicted / (labels.sum() + predicted.sum())

    assert f1_score(predictions) == max(
        f1_score(scores >= threshold) for threshold in scores
    )


def test_linear_elastic_net_is_near_optimum(spark, point_tables, reports):
    points = usable(point_tables, REAL)
    objective = elastic_net_objective(
        squared, points["features"], points["real_label"], 0.3, 0.8
    )
    weights = coefficients(plans.linear_regression_elastic_net(spark, point_tables))
    assert objective.at(weights) <= 1.01 * objective.minimum()
    assert not weights[1:][points["features"].std(axis=0) == 0].any()
    errors = objective.design @ weights - objective.labels
    assert reports("linear training")[0]["rmse"] == pytest.approx(
        np.sqrt(np.mean(errors**2))
    )


def test_ridge_regression_predicts_held_out_rows(spark, point_tables, reports):
    result = collect_sorted_columns(
        plans.linear_regression_holdout(spark, point_tables)
    )
    errors = (result["prediction"] - result["real_label"])[result["held_out"]]
    test_rmse = reports("linear regression")[0]["test_rmse"]
    assert test_rmse == pytest.approx(np.sqrt(np.mean(errors**2)))
    assert test_rmse < result["real_label"].std() / 2


@pytest.mark.parametrize(
    ("query", "loss", "penalty"),
    [
        (plans.logistic_regression_holdout, logistic, {"ridge": 0.01}),
        (plans.linear_svm, hinge, {"ridge": 0.01}),
        (plans.sparse_linear_svm, hinge, {"absolute": 0.01}),
    ],
    ids=["logistic", "hinge", "sparse hinge"],
)
def test_linear_classifier_is_near_optimum(
    spark, point_tables, reports, query, loss, penalty
):
    features = usable(point_tables, BINARY)["features"]
    result = collect_sorted_columns(query(spark, point_tables))
    is_test = result["held_out"]
    labels = result["binary_label"]
    margins = result["margin"]
    objective = Objective(loss, features[~is_test], labels[~is_test], **penalty)
    assert (
        objective.at(recover_weights(features, margins)) <= 1.05 * objective.minimum()
    )
    assert (result["prediction"] == (margins > 0)).all()
    (metrics,) = reports("linear boundary")
    assert (metrics["training_rows"], metrics["test_rows"]) == (
        (~is_test).sum(),
        is_test.sum(),
    )
    assert metrics["area_roc"] == pytest.approx(
        area_under_roc(margins[is_test], labels[is_test])
    )
    assert metrics["area_roc"] >= 0.9


@pytest.mark.parametrize(
    ("mix", "intercept"), [(0.0, False), (1.0, True)], ids=["l2", "l1"]
)
def test_linear_svm_is_near_optimum_on_wide_sparse_data(spark, mix, intercept):
    rng = np.random.default_rng(6)
    features = rng.poisson(4 / np.arange(3, 2003), (1500, 2000)).astype(float)
    features[::3] = features[0]
    labels = (features @ rng.normal(size=2000) + rng.normal(size=1500) > 0).astype(int)
    lines = [
        " ".join([str(label), *(f"{n + 1}:{row[n]}" for n in np.flatnonzero(row))])
        for label, row in zip(labels, features)
    ]
    lines_df = create_local_dataframe(
        spark, enumerate(lines), "point_id bigint, line string"
    )
    points = load_sparse_points(lines_df, "line", width=2000)
    train_df = points.rows.select("label", points.vector().alias("vector")).coalesce(2)
    penalty = linear.ElasticNetPenalty(0.01, mix)
    model, _ = linear.fit_linear_classifier(
        train_df, "label", "hinge", penalty, intercept, 1e-3
    )
    reg_strengths = 0.01 * np.append(np.ones(2000), 0)
    design = np.column_stack([features, np.full(1500, intercept)])
    objective = Objective(
        hinge, design, labels, mix * reg_strengths, (1 - mix) * reg_strengths
    )
    assert (
        objective.at(np.append(model.weights, model.intercept))
        <= 1.05 * objective.minimum()
    )
    assert (np.mean(model.weights == 0) > 0.9) == bool(mix)


def test_libsvm_logistic_classifier_is_near_optimum(spark, tables, reports):
    sparse_rows = collect_rows(
        sparse_points(spark, tables).rows.where("label IN (0, 1)")
    )
    design = add_intercept_column(np.zeros((len(sparse_rows), 120)))
    for row, (*_, indices, values) in zip(design, sparse_rows):
        row[list(indices)] = values
    result = collect_sorted_columns(plans.libsvm_logistic_classifier(spark, tables))
    is_test = result["held_out"]
    labels = result["label"]
    margins = result["margin"]
    weights = recover_weights(design, margins)
    objective = Objective(logistic, design[~is_test], labels[~is_test])
    assert objective.at(weights) <= objective.minimum() + 0.01
    assert result["intercept"] == pytest.approx(weights[0])
    assert logistic(margins, labels)[1][~is_test].mean() == pytest.approx(0, abs=1e-3)
    (metrics,) = reports("logistic classifier")
    assert (
        metrics["test_accuracy"]
        == (result["prediction"] == labels)[is_test].mean()
        >= 0.9
    )
    assert (metrics["columns"], metrics["test_rows"]) == (120, is_test.sum())


def test_logistic_classifier_accepts_any_two_label_values(spark):
    rows = [(n, 7.0 if n > 5 else -1.0, [float(n)]) for n in range(9)]
    points = with_vector(
        create_local_dataframe(
            spark, rows, "point_id int, y double, features array<double>"
        )
    )
    scored = classifiers.train_logistic_classifier(with_holdout(points, 0), "y").scored
    assert collect_rows(scored.select("y", "prediction").distinct()) == [
        (-1.0, 0),
        (7.0, 1),
    ]
    with pytest.raises(ValueError, match="over 2 values"):
        classifiers.train_logistic_classifier(with_holdout(points, 0), "point_id")
    with pytest.raises(ValueError, match="test share"):
        with_holdout(points, 1)


def test_multinomial_model_is_near_optimum(spark, point_tables, reports):
    features = usable(point_tables, "class_label IN (0, 1, 2)")["features"]
    result = collect_sorted_columns(plans.multinomial_logistic(spark, point_tables))
    is_test = result["held_out"]
    labels = result["class_label"]
    probs = result["probabilities"]
    basis, singular_values, _ = np.linalg.svd(features[~is_test], full_matrices=False)
    basis = basis[:, singular_values > 1e-6]
    one_hot = np.eye(3, dtype=bool)[labels[~is_test]]
    logits = np.zeros(one_hot.shape)
    for _ in range(3000):
        ref_probs = np.exp(logits) / np.exp(logits).sum(axis=1, keepdims=True)
        logits += 2 * basis @ (basis.T @ (one_hot - ref_probs))
    assert (
        -np.log(probs[~is_test][one_hot]).mean()
        <= -np.log(ref_probs[one_hot]).mean() + 0.01
    )
    assert (result["prediction"] == probs.argmax(axis=1)).all()
    accuracy = (result["prediction"] == labels)[is_test].mean()
    (metrics,) = reports("multinomial classes")
    assert metrics["weighted"]["recall"] == pytest.approx(accuracy) and accuracy >= 0.9
    assert [class_metrics["label"] for class_metrics in metrics["per_class"]] == [
        0,
        1,
        2,
    ]


def test_one_vs_rest_fits_every_class(spark, point_tables, reports):
    design = add_intercept_column(
        usable(point_tables, "class_label IN (0, 1, 2)")["features"]
    )
    result = collect_sorted_columns(plans.one_vs_rest(spark, point_tables))
    is_test = result["held_out"]
    labels = result["class_label"]
    for class_index, margins in enumerate(result["margins"].T):
        objective = Objective(
            logistic, design[~is_test], labels[~is_test] == class_index
        )
        assert (
            objective.at(recover_weights(design, margins)) <= objective.minimum() + 0.01
        )
    assert (result["prediction"] == result["margins"].argmax(axis=1)).all()
    assert (result["prediction"] == labels)[is_test].mean() >= 0.9
    assert (
        sum(count for *_, count in reports("one-vs-rest")[0]["confusion"])
        == is_test.sum()
    )


def test_grid_search_fits_all_candidates_and_refits_best(spark, point_tables, reports):
    features = usable(point_tables, REAL)["features"]
    result = collect_sorted_columns(
        plans.regression_grid_validation(spark, point_tables)
    )
    labels = result["real_label"]
    split = result["split_name"]
    param_grid = list(product((0.1, 0.01), (True, False), (0, 0.5, 1)))

    def assert_optimal_fit(predictions, mask, penalty, fit_intercept, l1_ratio):
        objective = elastic_net_objective(
            squared, features[mask], labels[mask], penalty, l1_ratio, fit_intercept
        )
        weights = recover_weights(objective.design, predictions[mask])
        assert objective.at(weights) <= (1 + 1e-6) * objective.minimum()

    for predictions, params in zip(result["candidates"].T, param_grid, strict=True):
        assert_optimal_fit(predictions, split == "train", *params)
    errors = (result["candidates"] - labels[:, None])[split == "validation"]
    (best_index,) = set(result["chosen"])
    assert (errors**2).mean(axis=0)[best_index] == pytest.approx(
        (errors**2).mean(axis=0).min()
    )
    assert_optimal_fit(result["prediction"], split != "test", *param_grid[best_index])
    test_rmse = np.sqrt(np.mean((result["prediction"] - labels)[split == "test"] ** 2))
    assert reports("regression grid")[0]["test_rmse"] == pytest.approx(test_rmse)


def test_formula_glm_matches_maximum_likelihood_estimates(spark, point_tables):
    points = usable(point_tables, f"{REAL} AND category IS NOT NULL")
    values = points["category"].tolist()
    *encoded_levels, _ = sorted(
        set(values), key=lambda value: (-values.count(value), value)
    )
    dummies = [points["category"] == level for level in encoded_levels]
    design = add_intercept_column(np.column_stack([points["features"][:, 0], *dummies]))
    terms = ["intercept", "f1", *(f"category_{level}" for level in encoded_levels)]
    gaussian = dict(zip(terms, np.linalg.lstsq(design, points["real_label"])[0]))
    points = usable(point_tables, BINARY)
    objective = Objective(
        logistic,
        add_intercept_column(points["features"][:, :2]),
        points["binary_label"],
    )
    binomial = dict(zip(("intercept", "f1", "f2"), objective.minimiser()))

    fitted = {"gaussian": {}, "binomial": {}}
    for family, term, coefficient in collect_rows(
        plans.formula_glm(spark, point_tables)
    ):
        fitted[family][term] = coefficient
    assert fitted == {
        "gaussian": pytest.approx(gaussian),
        "binomial": pytest.approx(binomial),
    }


def test_formula_summary_matches_fisher_information(spark, point_tables):
    summary = plans.formula_glm_summary(spark, point_tables).toPandas()
    family_filters = {
        "gaussian": f"{REAL} AND category IS NOT NULL",
        "binomial": BINARY,
    }
    for family, condition in family_filters.items():
        points, terms = (
            usable(point_tables, condition),
            summary[summary.family == family],
        )
        columns = dict(
            zip(("intercept", "f1", "f2"), add_intercept_column(points["features"]).T)
        )
        columns |= {
            f"category_{c}": points["category"] == c for c in set(points["category"])
        }
        design = np.column_stack([columns[term] for term in terms.term])
        margins = design @ terms.coefficient
        dof = len(design) - len(terms)
        if family == "gaussian":
            deviance = ((margins - points["real_label"]) ** 2).sum()
            fisher_weights = dof / deviance
        else:
            deviance = 2 * logistic(margins, points["binary_label"])[0].sum()
            fisher_weights = 0.25 / np.cosh(margins / 2) ** 2
        std_errors = np.sqrt(
            np.linalg.inv(design.T * fisher_weights @ design).diagonal()
        )
        assert set(terms.residual_df) == {dof}
        assert terms.deviance.unique() == pytest.approx([deviance])
        assert list(terms.std_error) == pytest.approx(std_errors, rel=1e-5)
        assert list(terms.statistic) == pytest.approx(
            list(terms.coefficient / std_errors), rel=1e-5
        )
        normal_p_values = [
            math.erfc(abs(statistic) / math.sqrt(2)) for statistic in terms.statistic
        ]
        assert list(terms.p_value) == pytest.approx(normal_p_values, abs=1 / dof)
        assert not terms.p_value.between(0, 1e-9, inclusive="neither").any()


def test_formula_summary_handles_empty_and_rank_deficient_input(spark, tmp_path):
    assert not plans.formula_glm_summary(
        spark, write_table(tmp_path, "labeled_points", [])
    ).count()
    df = create_local_dataframe(
        spark, [(n % 3, n, 0) for n in range(9)], "y int, x int, zero int"
    )
    *_, (term, _, *stats, dof, _) = fit_formula(
        df, "y ~ x + zero", "gaussian"
    ).summary()
    assert (term, stats, dof) == ("zero", [None] * 3, 6)


@pytest.mark.parametrize(("kept", "last"), [("a", "ab"), ("", "b"), ("\uffff", "😀")])
def test_reference_category_is_last_by_code_point_on_frequency_tie(spark, kept, last):
    df = create_local_dataframe(
        spark, enumerate(["z", "z", "z", kept, last]), "y int, kind string"
    )
    terms = fit_formula(df, "y ~ kind", "gaussian").coefficients
    assert list(terms) == ["intercept", "kind_z", f"kind_{kept}"]


def test_drops_only_rows_with_nulls_in_formula_columns(spark):
    df = create_local_dataframe(
        spark, [(1, 1, None), (2, None, 1), (None, 1, 1)], "y int, a int, b int"
    )
    for formula, expected in {
        "y ~ a": [1],
        "y ~ . - a": [2],
        "y~a:b": [],
        "y ~ b - 1": [2],
    }.items():
        assert [
            row.y for row in drop_incomplete_rows(df, formula).collect()
        ] == expected


def test_constant_string_column_has_no_term(spark):
    rows = [(1.0 + 2 * n + n % 2, float(n), "only") for n in range(5)]
    df = create_local_dataframe(spark, rows, "y double, x double, kind string")
    model = fit_formula(df, "y ~ x + kind", "gaussian")
    assert model.coefficients == pytest.approx({"intercept": 1.4, "x": 2.0})
    assert model.predict(df).columns == [*df.columns, "prediction"]


def test_survival_model_maximises_likelihood(spark, point_tables, reports):
    points = usable(
        point_tables, "isfinite(lifetime) AND lifetime > 0 AND censor IN (0, 1)"
    )
    result = collect_sorted_columns(plans.survival_regression(spark, point_tables))
    sigma = reports("survival model")[0]["sigma"]
    observed = points["censor"]
    residuals = np.log(points["lifetime"] / result["prediction"]) / sigma
    row_grads = np.exp(residuals) - observed
    gradient = [
        *(row_grads @ add_intercept_column(points["features"])),
        (row_grads * residuals - observed).sum(),
    ]
    assert np.array(gradient) / len(observed) == pytest.approx(0, abs=1e-6)
    for name, prob in (("quantile_30", 0.3), ("quantile_60", 0.6)):
        assert result[name] == pytest.approx(
            result["prediction"] * (-np.log1p(-prob)) ** sigma
        )


def reference_isotonic_fit(features, labels):
    knots, knot_indices = np.unique(features, return_inverse=True)
    sums = np.append(0, np.bincount(knot_indices, labels).cumsum())
    counts = np.append(0, np.bincount(knot_indices).cumsum())
    means = (sums[1:] - sums[:-1, None]) / (counts[1:] - counts[:-1, None]).clip(min=1)
    return knots, [means[: k + 1, k:].min(axis=1).max() for k in range(len(knots))]


def test_isotonic_regression_matches_max_min_formula(spark, point_tables):
    result = collect_sorted_columns(plans.isotonic_regression(spark, point_tables))
    is_train = ~result["held_out"]
    curve = reference_isotonic_fit(
        result["f1"][is_train], result["real_label"][is_train]
    )
    assert result["prediction"] == pytest.approx(np.interp(result["f1"], *curve))


@pytest.mark.parametrize(
    "label", ["id * id", "if(id = 520, -30000, id)", "id DIV 50 * 0.1 + id % 3 * 0.1"]
)
def test_nearly_monotone_labels_are_pooled_across_partitions_and_bands(spark, label):
    points = spark.range(600).selectExpr("double(id) AS x", f"double({label}) AS y")
    with scoped_settings(spark, MANY_PARTITIONS):
        curve = IsotonicCurve.fit(points, "x", "y", corners_per_band=25)
        features, labels, fitted = np.array(collect_rows(curve.predict(points, "x"))).T
    assert fitted == pytest.approx(reference_isotonic_fit(features, labels)[1])


def test_saved_isotonic_model_predicts_separate_test_set(spark, tmp_path):
    schema = "x double, y double"
    path = str(tmp_path / "model")
    train_df = create_local_dataframe(
        spark, [(-0.0, 1.0), (0.0, 3.0), (1.0, 5.0), (2.0, 3.0)], schema
    )
    test_df = create_local_dataframe(
        spark, [(-1.0, 0.0), (0.5, 0.0), (9.0, 0.0)], schema
    )
    scored = curves.train_isotonic(
        with_holdout(train_df, test_df), "x", "y", path
    ).scored
    expected = [(-1.0, 0.0, 2.0), (0.5, 0.0, 3.0), (9.0, 0.0, 4.0)]
    assert collect_rows(scored.where("held_out").drop("held_out")) == expected
    assert (
        collect_rows(IsotonicCurve.load(spark, path).predict(test_df, "x")) == expected
    )


def test_gradient_estimator_supports_pipelines_and_param_overrides(spark, tmp_path):
    rows = [([1.0, 0.0], 1), ([-1e6, 2.0], 0)]
    points = create_local_dataframe(spark, rows, "features array<double>, label int")
    estimator = GradientLogistic(weights=[0.0, 0.0])
    untrained = estimator.fit(points, {estimator.maxIter: 0})
    assert collect_rows(untrained.transform(points).select("prediction")) == [
        (0,),
        (0,),
    ]
    Pipeline(stages=[estimator]).fit(points).save(str(tmp_path / "model"))
    scored = PipelineModel.load(str(tmp_path / "model")).transform(points)
    assert collect_rows(scored.select("label", "prediction")) == [(0, 0), (1, 1)]
