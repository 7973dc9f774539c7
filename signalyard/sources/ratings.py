"""Parse '::'-delimited rating and movie files."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from signalyard.operators.joins import lookup_side_with_metrics
from signalyard.reporting import report

RATING_LINE_PATTERN = r"\A\d{1,9}::\d{1,9}::\d{1,9}(?:\.\d+)?::\d{1,10}\z"


def _fields() -> Column:
    return F.split("raw_line", "::")


def _is_valid_movie_line() -> Column:
    fields = _fields()
    has_id = F.col("raw_line").rlike(r"\A\d{1,9}::")
    return has_id & (F.size(fields) == 3) & (F.get(fields, 2) != "")


def parse_ratings(lines_df: DataFrame) -> DataFrame:
    """Parse ``user::movie::rating::epoch seconds`` lines into typed rows; drop malformed lines."""
    return (
        lines_df.where(F.col("raw_line").rlike(RATING_LINE_PATTERN))
        .select("line_no", _fields().alias("field"))
        .selectExpr(
            "line_no",
            "int(field[0]) AS user_id",
            "int(field[1]) AS movie_id",
            "double(field[2]) AS rating",
            "timestamp_seconds(bigint(field[3])) AS rated_at",
        )
    )


def parse_movies(lines_df: DataFrame) -> DataFrame:
    """Parse ``movie::title::genre|genre`` lines and deduplicate them by ``movie_id``.

    The first line for each ID is kept, and ``line_count`` is the number of lines with that ID.
    Rejected lines are grouped under a null ID, which never joins to a rating.
    """
    fields = _fields()
    movie_id = F.when(_is_valid_movie_line(), fields[0].cast("int")).alias("movie_id")
    details = F.struct(
        F.get(fields, 1).alias("title"),
        F.split(F.get(fields, 2), r"\|").alias("genres"),
    )
    return (
        lines_df.groupBy(movie_id)
        .agg(
            F.min_by(details, "line_no").alias("first"),
            F.count("*").alias("line_count"),
        )
        .select("movie_id", "first.*", "line_count")
    )


def with_titles(ratings_df: DataFrame, movie_lines_df: DataFrame) -> DataFrame:
    """Add ``title`` and ``genres``, which are null for movies missing from the catalogue."""
    rejected_count = F.sum(
        F.when(F.col("movie_id").isNull(), F.col("line_count")).otherwise(0)
    )
    movies_df, metrics = lookup_side_with_metrics(
        parse_movies(movie_lines_df),
        movies=F.count("movie_id"),
        rejected_lines=rejected_count,
    )
    report("movie catalogue", **metrics)
    return ratings_df.join(movies_df, "movie_id", "left").select(
        *ratings_df.columns, "title", "genres"
    )


def report_rating_stats(lines_df: DataFrame) -> dict[str, int]:
    """Report and return counts of ratings, distinct users, distinct movies and rejected lines."""
    fields = F.when(F.col("raw_line").rlike(RATING_LINE_PATTERN), _fields())
    stats_df = lines_df.select(fields.alias("field")).selectExpr(
        "count(field[0]) AS ratings",
        "count(DISTINCT int(field[0])) AS users",
        "count(DISTINCT int(field[1])) AS movies",
        "count_if(field IS NULL) AS rejected_lines",
    )
    counts = stats_df.first().asDict()
    report("rating lines", **counts)
    return counts
