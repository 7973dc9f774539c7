"""Commands that train models and mine patterns from files.

Dense points are lines of numbers with the label first; sparse points use the LIBSVM format.
"""

from typing import Literal

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from signalyard import storage
from signalyard.features.numeric import VECTOR_COLUMN, with_vector
from signalyard.functions.text import (
    WHITESPACE_PATTERN,
    lowercase_words,
    split_non_empty,
)
from signalyard.mining import columns, matrices, patterns, similarity
from signalyard.models import (
    classifiers,
    clustering,
    linear,
    lloyd,
    recommend,
    ridge,
    text,
    word_vectors,
)
from signalyard.models.factors import FactorisationSettings
from signalyard.models.formula import SUMMARY_COLUMNS, drop_incomplete_rows, fit_formula
from signalyard.models.gradient import run_gradient_descent
from signalyard.models.topics import TopicModel, TopicSettings, english_stop_words
from signalyard.models.training import (
    MAX_CLASSES,
    class_index,
    distinct_labels,
    saved_and_reloaded,
    with_holdout,
)
from signalyard.models.trees import TreeSettings, train_trees
from signalyard.operators.sampling import SEED
from signalyard.reporting import report
from signalyard.sources.libsvm import SparsePoints, load_sparse_points
from signalyard.sources.local import create_local_dataframe
from signalyard.sources.points import parse_points
from signalyard.sources.ratings import parse_ratings, report_rating_stats
from signalyard.sources.text import read_lines, read_numbered_lines
from signalyard.workspace import new_work_path


def _read_sparse_points(
    spark: SparkSession, path: str, width: int | None = None
) -> SparsePoints:
    lines_df = read_numbered_lines(spark, path).withColumnRenamed("line_no", "point_id")
    return load_sparse_points(lines_df, "raw_line", width=width)


def _split(
    spark: SparkSession, path: str, test_share: float, test_points: str | None
) -> DataFrame:
    def to_vectors(points: SparsePoints) -> DataFrame:
        return points.rows.select(
            "point_id", "label", points.vector().alias(VECTOR_COLUMN)
        )

    train_points = _read_sparse_points(spark, path)
    holdout = (
        to_vectors(_read_sparse_points(spark, test_points, train_points.width))
        if test_points
        else test_share
    )
    return with_holdout(to_vectors(train_points), holdout)


def _read_dense_points(spark: SparkSession, path: str, width: int) -> DataFrame:
    lines_df = read_numbered_lines(spark, path).withColumnRenamed("line_no", "point_id")
    return with_vector(parse_points(lines_df, width)).drop("features")


def _read_documents(
    spark: SparkSession, path: str, separator: str = WHITESPACE_PATTERN
) -> DataFrame:
    words = lowercase_words("raw_line", separator).alias("words")
    return read_numbered_lines(spark, path).select("line_no", words)


def train_linear(
    spark: SparkSession,
    loss: Literal["logistic", "hinge", "squared", "one-vs-rest", "multinomial"],
    points: str,
    test_share: float = 0.2,
    test_points: str | None = None,
    intercept: bool = False,
    tolerance: float = 1e-4,
    penalty: linear.ElasticNetPenalty = linear.ElasticNetPenalty(0.01),
) -> DataFrame:
    """Train a linear model on sparse points and score all of them.

    ``intercept`` and ``tolerance`` apply only to the classifiers.
    """
    split_df = _split(spark, points, test_share, test_points)
    if loss == "squared":
        return linear.train_regression(split_df, "label", penalty).scored
    classes = distinct_labels(split_df, "label")
    report("classes", labels=classes)
    indexed_df = split_df.withColumn("class", class_index("label", classes))
    fit_args = penalty, intercept, tolerance
    if loss == "multinomial":
        return classifiers.train_multinomial(
            indexed_df, "class", len(classes), *fit_args
        ).scored
    if loss == "one-vs-rest":
        return linear.train_one_vs_rest(
            indexed_df, "class", len(classes), *fit_args
        ).scored
    return linear.train_linear_classifier(indexed_df, "class", loss, *fit_args).scored


def train_logistic(
    spark: SparkSession,
    points: str,
    dense_width: int | None = None,
    test_share: float = 0.2,
    test_points: str | None = None,
    no_intercept: bool = False,
    tolerance: float = 1e-6,
    penalty: linear.ElasticNetPenalty = linear.ElasticNetPenalty(),
) -> DataFrame:
    """Train and evaluate a logistic regression classifier on any two label values.

    Points are read as sparse unless ``dense_width`` is given.
    """
    if dense_width is None:
        split_df = _split(spark, points, test_share, test_points)
    else:
        holdout = (
            _read_dense_points(spark, test_points, dense_width)
            if test_points
            else test_share
        )
        split_df = with_holdout(_read_dense_points(spark, points, dense_width), holdout)
    fit_args = penalty, not no_intercept, tolerance
    return classifiers.train_logistic_classifier(split_df, "label", *fit_args).scored


def train_tree_model(
    spark: SparkSession,
    task: Literal["classify", "regress"],
    points: str,
    model: str,
    test_share: float = 0.2,
    test_points: str | None = None,
    settings: TreeSettings = TreeSettings(),
) -> DataFrame:
    """Train a decision tree, random forest or boosted trees on sparse points and save the model."""
    split_df = _split(spark, points, test_share, test_points)
    if task == "regress":
        return train_trees(split_df, settings, model, value_label="label").scored
    classes = distinct_labels(split_df, "label")
    report("classes", labels=classes)
    indexed_df = split_df.withColumn("class", class_index("label", classes))
    return train_trees(indexed_df, settings, model, class_label="class").scored


def train_bayes(
    spark: SparkSession,
    points: str,
    model: str,
    smoothing: float = 1.0,
    test_share: float = 0.2,
    max_classes: int = MAX_CLASSES,
) -> DataFrame:
    """Train naive Bayes on sparse counts and save the model."""
    split_df = _split(spark, points, test_share, None)
    return classifiers.train_naive_bayes(
        split_df, "label", model, smoothing, max_classes
    ).scored


def gradient_descent(
    spark: SparkSession, points: str, width: int = 10, iterations: int = 5
) -> DataFrame:
    """Fit logistic regression to dense labelled points with full-batch gradient descent.

    The weights are initialised to zero.
    """
    weights = run_gradient_descent(
        parse_points(read_lines(spark, points), width), [0.0] * width, iterations
    )
    return create_local_dataframe(
        spark, enumerate(weights.tolist(), start=1), "feature int, weight double"
    )


def fit_glm(
    spark: SparkSession,
    table: str,
    formula: str,
    family: str = "gaussian",
    summary: bool = False,
) -> DataFrame:
    """Fit a GLM to a Parquet table using a formula such as 'y ~ x + colour'.

    Return predictions, or per-term significance tests if ``summary`` is set. Rows with a missing
    value in any formula column are dropped.
    """
    complete_df = drop_incomplete_rows(spark.read.parquet(table), formula)
    model = fit_formula(complete_df, formula, family)
    report("formula model", coefficients=model.coefficients)
    return (
        create_local_dataframe(spark, model.summary(), SUMMARY_COLUMNS)
        if summary
        else model.predict(complete_df)
    )


def cluster_points(
    spark: SparkSession,
    method: Literal["kmeans", "bisecting", "mixture"],
    points: str,
    width: int,
    clusters: int,
    iterations: int = 10,
    start: Literal["k-means||", "random"] = "k-means||",
    tolerance: float = clustering.LIKELIHOOD_TOLERANCE,
) -> DataFrame:
    """Cluster dense points with k-means, bisecting k-means or a Gaussian mixture.

    ``start`` is the k-means initialisation mode; ``tolerance`` applies only to the mixture.
    """
    points_df = parse_points(read_lines(spark, points), width, labelled=False)
    if method == "kmeans":
        return clustering.kmeans(points_df, clusters, iterations, start).scored
    if method == "bisecting":
        return clustering.bisecting_kmeans(points_df, clusters, iterations).scored
    mixture = clustering.fit_gaussian_mixture(
        points_df, clusters, iterations, tolerance
    )
    return points_df.withColumn("component", mixture.likeliest_component())


def settle_centres(
    spark: SparkSession,
    points: str,
    width: int,
    clusters: int,
    tolerance: float = 0.001,
) -> DataFrame:
    """Run k-means on dense points until convergence, with randomly sampled initial centroids."""
    points_df = parse_points(read_lines(spark, points), width, labelled=False)
    sampled_rows = (
        points_df.distinct().orderBy(F.xxhash64(F.lit(SEED), "features")).take(clusters)
    )
    initial_centroids = np.array([row["features"] for row in sampled_rows])
    return lloyd.run_lloyd_kmeans(points_df, initial_centroids, tolerance).as_table(
        spark
    )


def decompose(
    spark: SparkSession, method: Literal["pca", "svd"], points: str, width: int
) -> DataFrame:
    """Compute the principal components or singular values of dense points."""
    points_df = parse_points(read_lines(spark, points), width, labelled=False)
    decompose_fn = (
        matrices.principal_components if method == "pca" else matrices.singular_values
    )
    return decompose_fn(points_df, width)


def describe_columns(
    spark: SparkSession,
    measure: Literal["summary", "correlation", "chi-square", "similarity"],
    points: str,
    threshold: float | None = None,
) -> DataFrame:
    """Compute column statistics for sparse points; a threshold enables similarity sampling."""
    if measure == "similarity" and threshold:
        return similarity.sampled_similarities(
            _read_sparse_points(spark, points), threshold, SEED
        )
    stats_fn = {
        "summary": columns.column_summary,
        "correlation": columns.label_correlations,
        "chi-square": columns.chi_square,
        "similarity": similarity.exact_similarities,
    }[measure]
    return stats_fn(_read_sparse_points(spark, points))


def mine_baskets(
    spark: SparkSession,
    baskets: str,
    min_share: float = 0.3,
    min_confidence: float | None = None,
) -> DataFrame:
    """Mine frequent itemsets from lines of space-separated items.

    If ``min_confidence`` is given, return their association rules instead.
    """
    items = F.array_distinct(split_non_empty("raw_line", " ")).alias("items")
    itemsets_df = patterns.frequent_itemsets(
        read_lines(spark, baskets).select(items), min_share
    )
    if min_confidence is None:
        return itemsets_df
    return patterns.association_rules(itemsets_df, min_confidence)


def classify_texts(
    spark: SparkSession,
    documents: str,
    model: str,
    key: str = "doc_id",
    label: str = "label",
    cross_validate: bool = False,
) -> DataFrame:
    """Train a 0/1 classifier on a Parquet table's text column, save it and score all rows."""
    docs_df = spark.read.parquet(documents)
    labelled_df = docs_df.where(F.col(label).isin(0, 1))
    if cross_validate:
        fitted_model = text.cross_validate_text_classifier(labelled_df, key, label).best
    else:
        fitted_model = text.fit_text_classifier(labelled_df, label)
    return text.score_texts(saved_and_reloaded(fitted_model, model), docs_df)


def model_topics(
    spark: SparkSession,
    texts: str,
    result: Literal["terms", "mixtures"] = "terms",
    stop_word_file: str | None = None,
    separator: str = WHITESPACE_PATTERN,
    settings: TopicSettings = TopicSettings(),
) -> DataFrame:
    """Fit a topic model and return each topic's top terms or each document's topic distribution.

    The input has one document per line, tokenised by splitting on the ``separator`` pattern. The
    stop word file is whitespace-separated; if it is omitted, English stop words are used.
    """
    stop_words = english_stop_words()
    if stop_word_file:
        stop_words = storage.read_text_file(spark, stop_word_file).lower().split()
    model = TopicModel.fit(
        _read_documents(spark, texts, separator), "line_no", stop_words, settings
    )
    return model.mixtures() if result == "mixtures" else model.leading_terms()


def find_synonyms(
    spark: SparkSession, texts: str, word: str, count: int = 40
) -> DataFrame:
    """Fit word vectors on a file with one document per line; list a word's nearest neighbours."""
    model = word_vectors.fit_word_vectors(_read_documents(spark, texts))
    return word_vectors.nearest_words(model, word, count)


def train_recommender(
    spark: SparkSession,
    ratings: str,
    movies: str,
    model: str,
    test_share: float = 0.2,
    settings: FactorisationSettings = FactorisationSettings(),
) -> DataFrame:
    """Train and test a rating predictor on '::' files, and save it with its factors."""
    lines_df = read_numbered_lines(spark, ratings)
    report_rating_stats(lines_df)
    movie_lines_df = read_numbered_lines(spark, movies)
    return recommend.train_rating_predictor(
        parse_ratings(lines_df), movie_lines_df, model, settings, test_share
    ).scored


def factorise_ratings(
    spark: SparkSession,
    result: Literal["top-movies", "preferences", "factors"],
    ratings: str,
    settings: FactorisationSettings = FactorisationSettings(),
) -> DataFrame:
    """Compute top movies per user, implicit preferences or latent factors from a ratings file."""
    ratings_df = parse_ratings(read_numbered_lines(spark, ratings))
    model_path = new_work_path(spark, "model")
    if result == "top-movies":
        return recommend.recommend_movies(ratings_df, model_path, settings)
    if result == "preferences":
        return recommend.train_preference_predictor(
            ratings_df, model_path, settings
        ).scored
    return ridge.factor_table(ratings_df, settings)
