"""Queries for frequent pattern mining, column statistics and matrix decomposition."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from signalyard.functions.clock import SECONDS_PER_MINUTE, floor_epoch
from signalyard.functions.text import split_on_space
from signalyard.mining import columns, matrices, patterns, similarity
from signalyard.operators.sampling import SEED
from signalyard.plans.inputs import (
    SPARSE_POINTS_CTE,
    NUM_FEATURES,
    sparse_points,
    load_valid_points,
)
from signalyard.reporting import report
from signalyard.sources.tables import load, load_repartitioned
from signalyard.streaming.clickstream import parse_views
from signalyard.workspace import pin, new_work_path


def sparse_points_load(spark: SparkSession, folder: str) -> DataFrame:
    """Return the LIBSVM records as labelled sparse vectors after a Parquet round trip."""
    points = sparse_points(spark, folder)
    width = F.lit(points.width).alias("width")
    return points.rows.select("point_id", "label", width, "indices", "entries")


SPARSE_POINTS_LOAD_SQL = f"WITH {SPARSE_POINTS_CTE} SELECT * FROM sparse"


def _mine_word_itemsets(
    spark: SparkSession, folder: str, min_share: float
) -> DataFrame:
    posts = load_repartitioned(spark, folder, "posts").where(F.col("body").isNotNull())
    items = F.array_remove(F.array_distinct(split_on_space("body")), "")
    return patterns.frequent_itemsets(posts.select(items.alias("items")), min_share)


def _word_itemsets_sql(min_support_pct: int) -> str:
    is_frequent = (
        f"100 * count(*) >= {min_support_pct} * (SELECT count(body) FROM posts)"
    )
    return f"""held AS MATERIALIZED (
    SELECT * FROM (
        SELECT basket, unnest(list_distinct(string_split(body, ' '))) AS item
        FROM (SELECT row_number() OVER () AS basket, body FROM posts))
    WHERE item != ''),
common AS (SELECT * FROM held WHERE item IN (SELECT item FROM held GROUP BY item HAVING {is_frequent})),
subsets(basket, items) AS (
    SELECT basket, [item] FROM common
    UNION ALL
    SELECT basket, list_append(items, item) FROM subsets JOIN common USING (basket)
    WHERE item > items[-1]),
frequent AS (SELECT items, count(*) AS frequency FROM subsets GROUP BY items HAVING {is_frequent})"""


def frequent_itemsets(
    spark: SparkSession, folder: str, min_share: float = 0.3
) -> DataFrame:
    """Return the word itemsets whose support across posts is at least ``min_share``."""
    itemset = F.array_join("items", " ").alias("itemset")
    return _mine_word_itemsets(spark, folder, min_share).select(itemset, "frequency")


FREQUENT_ITEMSETS_SQL = f"""WITH RECURSIVE {_word_itemsets_sql(30)}
SELECT array_to_string(items, ' ') AS itemset, frequency FROM frequent"""


def association_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Mine word association rules from the posts with at least 20% support and 80% confidence."""
    rules = patterns.association_rules(
        _mine_word_itemsets(spark, folder, 0.2), min_confidence=0.8
    )
    return rules.withColumn("antecedent", F.array_join("antecedent", " "))


ASSOCIATION_RULES_SQL = f"""WITH RECURSIVE {_word_itemsets_sql(20)}
SELECT array_to_string(part.items, ' ') AS antecedent, consequent, whole.frequency,
    whole.frequency / part.frequency AS confidence
FROM (SELECT *, unnest(items) AS consequent FROM frequent) whole
JOIN frequent part ON part.items = list_filter(whole.items, lambda item: item != consequent)
WHERE 5 * whole.frequency >= 4 * part.frequency"""


def sequential_patterns(spark: SparkSession, folder: str) -> DataFrame:
    """Mine page view sequences, bucketed by minute, with at least 50% support across users."""
    events = parse_views(load(spark, folder, "page_views")).select(
        F.col("user_id").alias("sequence_id"),
        floor_epoch("viewed_at", SECONDS_PER_MINUTE).alias("step"),
        F.col("url").alias("item"),
    )
    return patterns.sequential_patterns(events, min_share=0.5, max_items=5)


def label_description(spark: SparkSession, folder: str) -> DataFrame:
    """Return summary statistics for each numeric label column."""
    labels = ["binary_label", "class_label", "real_label", "lifetime"]
    return columns.describe_numeric_columns(
        load(spark, folder, "labeled_points"), labels
    )


LABEL_DESCRIPTION_SQL = """
SELECT column_name, count(x) AS row_count, avg(x) AS mean, stddev_samp(x) AS deviation,
    min(x) AS minimum, max(x) AS maximum
FROM (
    SELECT unnest(['binary_label', 'class_label', 'real_label', 'lifetime']) AS column_name,
        unnest(list_transform([binary_label, class_label, real_label, lifetime],
            lambda x: if(isfinite(x), x, NULL))) AS x
    FROM labeled_points)
GROUP BY column_name"""


def column_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Return summary statistics for the label and each sparse feature."""
    return columns.column_summary(sparse_points(spark, folder))


COLUMN_SUMMARY_SQL = f"""WITH {SPARSE_POINTS_CTE}
SELECT column_index, count(*) AS row_count, avg(entry) AS mean,
    coalesce(var_samp(entry), 0) AS variance, min(entry) AS minimum, max(entry) AS maximum,
    count(*) FILTER (entry != 0) AS nonzeros
FROM (SELECT column_index, entry FROM dense UNION ALL SELECT 0, label FROM sparse)
GROUP BY column_index"""


def label_correlations(spark: SparkSession, folder: str) -> DataFrame:
    """Return the Pearson correlation between each sparse feature and the label."""
    return columns.label_correlations(sparse_points(spark, folder))


LABEL_CORRELATIONS_SQL = f"""WITH {SPARSE_POINTS_CTE}
SELECT column_index,
    if(max(entry) > min(entry) AND max(label) > min(label), corr(entry, label), NULL) AS correlation
FROM dense GROUP BY column_index"""


def chi_square_selection(spark: SparkSession, folder: str, count: int = 1) -> DataFrame:
    """Return each sparse feature's chi-square statistic against the label.

    The points are reduced to the top ``count`` features and written to Parquet.
    """
    points = sparse_points(spark, folder)
    path = new_work_path(spark, "selected")
    statistics = pin(columns.chi_square(points))
    top_features = columns.select_top_features(statistics, count)
    columns.project_features(points, top_features).write.parquet(path)
    report("selected columns", columns=top_features, reduced_points=path)
    return statistics.withColumn("selected", F.col("column_index").isin(top_features))


CHI_SQUARE_SELECTION_SQL = f"""WITH {SPARSE_POINTS_CTE},
by_value AS (SELECT column_index, entry, count(*) AS value_rows FROM dense GROUP BY ALL),
by_label AS (SELECT column_index, label, count(*) AS label_rows FROM dense GROUP BY ALL),
filled AS (SELECT column_index, entry, label, count(*) AS observed FROM dense GROUP BY ALL),
cells AS (
    SELECT *, value_rows * label_rows / (SELECT count(*) FROM sparse) AS expected
    FROM by_value JOIN by_label USING (column_index)
    LEFT JOIN filled USING (column_index, entry, label))
SELECT column_index, sum(pow(coalesce(observed, 0) - expected, 2) / expected) AS statistic,
    (count(DISTINCT entry) - 1) * (count(DISTINCT label) - 1) AS degrees_of_freedom,
    row_number() OVER (ORDER BY round(statistic, 8) DESC, column_index) = 1 AS selected
FROM cells GROUP BY column_index"""


def column_similarities(spark: SparkSession, folder: str) -> DataFrame:
    """Return exact and sampled cosine similarities for all pairs of sparse features."""
    return similarity.compare_similarities(
        sparse_points(spark, folder), threshold=0.1, seed=SEED
    )


def principal_components(spark: SparkSession, folder: str) -> DataFrame:
    """Return all principal components of the features and their explained variance."""
    return matrices.principal_components(load_valid_points(spark, folder), NUM_FEATURES)


def pca_projection(spark: SparkSession, folder: str) -> DataFrame:
    """Project each point onto the top three principal components."""
    return matrices.with_pca_projection(
        load_valid_points(spark, folder), NUM_FEATURES, 3
    ).drop("features")


def singular_values(spark: SparkSession, folder: str) -> DataFrame:
    """Return the singular values of the feature matrix."""
    return matrices.singular_values(load_valid_points(spark, folder), NUM_FEATURES)
