"""Counting, sorting, grouping and sampling queries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from signalyard.operators import sampling
from signalyard.operators.keyed import key_statistics, top_key_shares
from signalyard.operators.lines import count_words, sort_integers
from signalyard.operators.sampling import SEED
from signalyard.reporting import report
from signalyard.session import run_concurrently
from signalyard.sources.access_log import LOG_LINE_PATTERN, traffic_totals
from signalyard.sources.tables import load, load_repartitioned
from signalyard.workspace import pin, materialize_with_metrics


def word_count(spark: SparkSession, folder: str) -> DataFrame:
    """How often every word occurs in the documents."""
    return count_words(load_repartitioned(spark, folder, "documents"), "text")


WORD_COUNT_SQL = """
SELECT word, count(*) AS word_count
FROM (SELECT unnest(string_split(replace(text, chr(10), ' '), ' ')) AS word FROM documents)
GROUP BY word"""


def access_log_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate request counts and bytes by client IP, user and request."""
    return traffic_totals(load_repartitioned(spark, folder, "access_log"))


ACCESS_LOG_STATS_SQL = f"""
WITH parsed AS (
    SELECT nullif(regexp_extract(raw_line, '{LOG_LINE_PATTERN}', 1), '') AS address,
        nullif(nullif(regexp_extract(raw_line, '{LOG_LINE_PATTERN}', 3), ''), '"-"') AS user_name,
        regexp_extract(raw_line, '{LOG_LINE_PATTERN}', 5) AS asked,
        regexp_extract(raw_line, '{LOG_LINE_PATTERN}', 7) AS size
    FROM access_log)
SELECT if(user_name IS NULL, NULL, address) AS ip, user_name,
    if(user_name IS NULL, NULL, asked) AS request, count(*) AS request_count,
    sum(if(regexp_full_match(size, '[0-9]{{1,15}}'), size::BIGINT, 0))::BIGINT AS total_bytes
FROM parsed GROUP BY ALL"""


def integer_sort(spark: SparkSession, folder: str) -> DataFrame:
    """Sort all integers in the edge file in ascending order and assign each a sort index."""
    return sort_integers(load(spark, folder, "edge_lines"))


INTEGER_SORT_SQL = """
SELECT row_number() OVER (ORDER BY piece::BIGINT) - 1 AS sort_index, piece::BIGINT AS number
FROM (SELECT unnest(string_split(raw_line, ' ')) AS piece FROM edge_lines)
WHERE regexp_full_match(piece, '-?[0-9]{1,18}')"""


def skewed_key_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Compute report volume and time range per device for a topic skewed by one hot key."""
    return key_statistics(
        load(spark, folder, "conn_messages"), "msg_key", "msg_value", "logged_at"
    )


SKEWED_KEY_STATS_SQL = """
SELECT msg_key, count(*) AS row_count, count(DISTINCT msg_value) AS distinct_values,
    coalesce(sum(strlen(msg_value)), 0)::BIGINT AS total_bytes,
    make_timestamp(epoch_us(min(logged_at))) AS first_at,
    make_timestamp(epoch_us(max(logged_at))) AS last_at
FROM conn_messages GROUP BY msg_key"""


def random_split(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each point to the train or test set using an 80/20 split."""
    split_name = sampling.weighted_split("point_id", {"train": 0.8, "test": 0.2}, SEED)
    return load(spark, folder, "labeled_points").select(
        "point_id", split_name.alias("split_name")
    )


def _union_samples_by_method(**samples: DataFrame) -> DataFrame:
    first, second = (
        sample.select(F.lit(method).alias("method"), "*")
        for method, sample in samples.items()
    )
    return first.unionByName(second)


def random_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Sample 10% of the points with replacement, once by fraction and once with a fixed size."""
    points = load(spark, folder, "labeled_points").select("point_id")
    count = points.count()
    samples, sizes = materialize_with_metrics(
        _union_samples_by_method(
            fraction=sampling.sample_fraction(points, "point_id", 0.1, SEED),
            fixed_size=sampling.sample_exactly(points, "point_id", count // 10, SEED),
        ),
        fraction=F.expr("coalesce(sum(if(method = 'fraction', draws, 0)), 0)"),
        fixed_size=F.expr("coalesce(sum(if(method = 'fixed_size', draws, 0)), 0)"),
    )
    report("sample sizes", rows=count, expected=count / 10, **sizes)
    return samples


def stratified_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Sample 10% of each class with replacement, using both approximate and exact sampling."""
    points = (
        load(spark, folder, "labeled_points").select("point_id", "class_label").dropna()
    )
    approx_sample = sampling.sample_fraction(points, "point_id", 0.1, SEED)
    exact_sample = pin(
        sampling.sample_strata_exactly(points, "point_id", "class_label", 0.1, SEED)
    )
    class_proportions = run_concurrently(
        spark,
        lambda: top_key_shares(points, "class_label", F.lit(1)),
        lambda: top_key_shares(approx_sample, "class_label", F.col("draws")),
        lambda: top_key_shares(exact_sample, "class_label", F.col("draws")),
    )
    report(
        "class shares",
        **dict(zip(("input", "approximate", "exact"), class_proportions)),
    )
    return _union_samples_by_method(approximate=approx_sample, exact=exact_sample)
