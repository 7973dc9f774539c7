"""Input loaders shared by multiple queries, with their equivalent reference SQL."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from signalyard.functions.numbers import is_finite
from signalyard.sources.libsvm import SparsePoints, load_sparse_points
from signalyard.sources.points import filter_valid_points, feature_names
from signalyard.sources.ratings import RATING_LINE_PATTERN, parse_ratings
from signalyard.sources.tables import get_repartition_count, load, load_repartitioned
from signalyard.workspace import pin

NUM_FEATURES = 10
FEATURE_NAMES = feature_names(NUM_FEATURES)


def _is_valid(column: str) -> Column:
    match column:
        case "binary_label" | "censor":
            return F.col(column).isin(0, 1)
        case "class_label":
            return F.col(column).isin(0, 1, 2)
        case "real_label" | "lifetime":
            return is_finite(column)
    return F.col(column).isNotNull()


def _filter_valid_points(df: DataFrame, columns: tuple[str, ...]) -> DataFrame:
    points = filter_valid_points(df, NUM_FEATURES)
    for column in columns:
        points = points.where(_is_valid(column))
    return points.select("point_id", *columns, "features")


def load_valid_points(spark: SparkSession, folder: str, *columns: str) -> DataFrame:
    """Load ``point_id``, ten finite ``features`` and the given columns, dropping invalid rows."""
    return _filter_valid_points(load(spark, folder, "labeled_points"), columns)


def load_training_points(spark: SparkSession, folder: str, *columns: str) -> DataFrame:
    """Load valid points for iterative jobs, materializing any repartition so it runs only once."""
    points = _filter_valid_points(
        load_repartitioned(spark, folder, "labeled_points"), columns
    )
    return (
        pin(points)
        if get_repartition_count(spark, folder, "labeled_points")
        else points
    )


VALID_POINTS_CTE = f"""usable AS (
    SELECT * FROM labeled_points
    WHERE len(features) = {NUM_FEATURES}
        AND len(list_filter(features, lambda x: isfinite(x))) = {NUM_FEATURES})"""


def sparse_points(spark: SparkSession, folder: str) -> SparsePoints:
    """Load sparse points from LIBSVM-formatted lines."""
    return load_sparse_points(
        load_repartitioned(spark, folder, "labeled_points"), "sparse_line"
    )


SPARSE_POINTS_CTE = r"""fields AS (
    SELECT point_id, string_split_regex(trim(sparse_line, ' '), ' +') AS field FROM labeled_points
    WHERE regexp_full_match(sparse_line,
        ' *[+-]?[0-9]{1,15}(\.[0-9]+)?( +[0-9]{1,6}:[+-]?[0-9]{1,15}(\.[0-9]+)?)* *')),
parsed AS (
    SELECT point_id, field[1]::DOUBLE AS label,
        list_transform(field[2:], lambda x: split_part(x, ':', 1)::INT) AS indices,
        list_transform(field[2:], lambda x: split_part(x, ':', 2)::DOUBLE) AS entries
    FROM fields),
sparse AS (
    SELECT point_id, label, coalesce(max(list_max(indices)) OVER (), 0) AS width, indices, entries
    FROM parsed
    WHERE len(list_filter(indices, lambda x, i: x <= if(i = 1, 0, indices[i - 1]))) = 0),
dense AS (
    SELECT point_id, label, column_index::INT AS column_index,
        coalesce(entries[list_position(indices, column_index)], 0) AS entry
    FROM (SELECT *, unnest(range(1, width + 1)) AS column_index FROM sparse))"""


def ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Load and parse ratings, dropping malformed lines."""
    return parse_ratings(load_repartitioned(spark, folder, "rating_lines"))


RATINGS_CTE = f"""ratings AS (
    SELECT line_no, field[1]::INT AS user_id, field[2]::INT AS movie_id,
        field[3]::DOUBLE AS rating, make_timestamp(field[4]::BIGINT * 1000000) AS rated_at
    FROM (SELECT line_no, string_split(raw_line, '::') AS field FROM rating_lines
        WHERE regexp_matches(raw_line, '{RATING_LINE_PATTERN}')))"""


def load_distinct_posts(spark: SparkSession, folder: str) -> DataFrame:
    """Load ``post_id`` and ``body``, deduplicating redelivered posts by ``post_id``."""
    return (
        load(spark, folder, "posts")
        .select("post_id", "body")
        .dropDuplicates(["post_id"])
    )


def words_sql(text_col: str, separator: str = r"[\t-\r ]+") -> str:
    """Build SQL that lowercases ``text_col`` and splits it by regex into non-empty tokens."""
    tokens_sql = f"string_split_regex(lower(coalesce({text_col}, '')), '{separator}')"
    return f"list_filter({tokens_sql}, lambda word: word != '')"
