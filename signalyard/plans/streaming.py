"""Streaming jobs that replay stored tables and return their final results."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from signalyard import storage
from signalyard.sources.local import create_local_dataframe
from signalyard.sources.tables import load, table_path
from signalyard.stores.users import get_latest_names
from signalyard.streaming import audience, clickstream, experiment, tags, words
from signalyard.streaming.inputs import union_streams
from signalyard.streaming.log_source import count_logged_events
from signalyard.streaming.replay import batch_bytes, replay_table, replay_repartitioned
from signalyard.streaming.runtime import StreamRun


def _window_start_sql(time_col: str, seconds: int) -> str:
    return f"make_timestamp(epoch_us({time_col}) // {seconds}000000 * {seconds}000000)"


def _window_ends_sql(time_col: str, length: int | str) -> str:
    epoch_seconds = f"(epoch_us({time_col}) // 1000000)"
    window_ends = (
        f"range({epoch_seconds} // 2 * 2 + 2, {epoch_seconds} + {length} + 1, 2)"
    )
    return f"make_timestamp(unnest({window_ends}) * 1000000)"


_WORDS = (
    "words AS (SELECT posted_at, unnest(string_split(body, ' ')) AS word FROM posts)"
)

_VIEWS = r"""views AS (
    SELECT view_id, viewed_at, field[1] AS url, field[2]::INT AS status, field[3]::INT AS zip_code,
        field[4]::BIGINT AS user_id
    FROM (SELECT *, string_split(raw_line, chr(9)) AS field FROM page_views
        WHERE regexp_matches(raw_line, '^[^\t]*(\t[0-9]{1,9}){3}(\t|$)')))"""


def stream_word_count_recoverable(spark: SparkSession, folder: str) -> DataFrame:
    """Return word counts per second, read back from the job's append-only file sink."""
    posts = replay_repartitioned(spark, folder, "posts")
    return words.start_batch_word_counts(posts, StreamRun.scratch(spark)).finish()


STREAM_WORD_COUNT_RECOVERABLE_SQL = f"""WITH {_WORDS}
SELECT {_window_start_sql("posted_at", 1)} AS batch_start, word, count(*) AS word_count
FROM words GROUP BY ALL"""


def stream_sql_word_count(spark: SparkSession, folder: str) -> DataFrame:
    """Count words per two-second window by running a SQL query on each micro-batch."""
    posts = replay_repartitioned(spark, folder, "posts")
    batch_counts = words.start_word_sql(posts, StreamRun.scratch(spark)).finish()
    return batch_counts.groupBy("batch_start", "word").agg(
        F.sum("total").alias("total")
    )


STREAM_SQL_WORD_COUNT_SQL = f"""WITH {_WORDS}
SELECT {_window_start_sql("posted_at", 2)} AS batch_start, word, count(*) AS total
FROM words GROUP BY ALL"""


def stream_sliding_word_count(spark: SparkSession, folder: str) -> DataFrame:
    """Count words in a ten-minute window sliding every two seconds, emitting only on change."""
    posts = replay_repartitioned(spark, folder, "posts")
    return words.start_sliding_word_counts(posts, StreamRun.scratch(spark)).finish()


STREAM_SLIDING_WORD_COUNT_SQL = f"""WITH {_WORDS},
moves AS (
    SELECT {_window_start_sql("posted_at", 2)} + to_seconds(unnest([2, 602])) AS window_end, word,
        unnest([1, -1]) AS change
    FROM words)
SELECT window_end, word,
    (sum(sum(change)) OVER (PARTITION BY word ORDER BY window_end))::BIGINT AS word_count
FROM moves GROUP BY window_end, word HAVING sum(change) != 0"""


def stream_running_word_count(spark: SparkSession, folder: str) -> DataFrame:
    """Return running word counts, with 'hello' and 'world' initialised to 1."""
    initial_state = create_local_dataframe(
        spark, [("hello", 1), ("world", 1)], "word string, running_count bigint"
    )
    posts = replay_table(spark, folder, "posts")
    return words.start_running_word_counts(
        posts, StreamRun.scratch(spark), initial_state
    ).finish()


STREAM_RUNNING_WORD_COUNT_SQL = f"""WITH {_WORDS}
SELECT word, count(*) AS running_count
FROM (SELECT word FROM words UNION ALL VALUES ('hello'), ('world')) GROUP BY word"""


def stream_source_event_count(spark: SparkSession, folder: str) -> DataFrame:
    """Count events per two-second window, reading the segment log in several micro-batches."""
    path = table_path(folder, "conn_messages")
    bytes_per_batch = min(
        math.ceil(storage.get_path_summary(spark, path).size / 3), batch_bytes(spark)
    )
    return count_logged_events(
        spark, path, "logged_at", StreamRun.scratch(spark), bytes_per_batch
    )


STREAM_SOURCE_EVENT_COUNT_SQL = f"""
SELECT {_window_start_sql("logged_at", 2)} AS batch_start, count(*) AS event_count
FROM conn_messages GROUP BY 1"""


def stream_union_grep(
    spark: SparkSession, folder: str, topics: Sequence[str] | None = None
) -> DataFrame:
    """Union one stream per topic and count the posts containing 'the' per second.

    ``topics`` defaults to all topics.
    """
    if topics is None:
        topics = [
            name
            for (name,) in load(spark, folder, "posts")[["topic"]].distinct().collect()
        ]
    predicates = [F.col("topic") == name for name in sorted(set(topics))] or [
        F.isnull("topic")
    ]
    posts = union_streams(
        [
            replay_table(spark, folder, "posts").where(predicate)
            for predicate in predicates
        ]
    )
    return words.start_match_counts(posts, StreamRun.scratch(spark), "the").finish()


STREAM_UNION_GREP_SQL = f"""
SELECT {_window_start_sql("posted_at", 1)} AS batch_start,
    count(*) FILTER (contains(body, 'the')) AS match_count
FROM posts GROUP BY 1"""


def stream_popular_tags(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top ten hashtags in 60- and 10-second windows sliding every two seconds."""
    posts = replay_table(spark, folder, "posts")
    return tags.start_popular_tags(posts, StreamRun.scratch(spark)).finish()


STREAM_POPULAR_TAGS_SQL = f"""WITH {_WORDS},
placed AS (
    SELECT window_seconds, {_window_ends_sql("posted_at", "window_seconds")} AS window_end,
        word AS tag
    FROM (SELECT *, unnest([60, 10]) AS window_seconds FROM words WHERE word LIKE '#%'))
SELECT window_seconds, window_end,
    row_number() OVER (one_window ORDER BY count(*) DESC, tag)::INT AS tag_rank, tag,
    count(*) AS tag_count, count(*) OVER one_window AS distinct_tags
FROM placed GROUP BY window_seconds, window_end, tag
WINDOW one_window AS (PARTITION BY window_seconds, window_end) QUALIFY tag_rank <= 10"""


def stream_heavy_users(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ten most active users, approximate and exact, per 10-second window and overall."""
    posts = replay_table(spark, folder, "posts")
    return audience.start_heavy_users(posts, StreamRun.scratch(spark)).finish()


def stream_distinct_users(spark: SparkSession, folder: str) -> DataFrame:
    """Return approximate and exact distinct user counts, per five-second window and cumulative."""
    posts = replay_table(spark, folder, "posts")
    return audience.start_distinct_users(posts, StreamRun.scratch(spark)).finish()


def stream_ab_test(spark: SparkSession, folder: str) -> DataFrame:
    """Test whether ``real_label`` differs between treatment and control after each minute."""
    samples = replay_table(spark, folder, "labeled_points").withColumnRenamed(
        "real_label", "value"
    )
    return experiment.start_experiment(samples, StreamRun.scratch(spark)).finish()


def _run_click_metric(
    spark: SparkSession,
    folder: str,
    metric: clickstream.Metric,
    users: DataFrame | None = None,
) -> DataFrame:
    lines = replay_repartitioned(spark, folder, "page_views")
    return clickstream.start_metric(
        metric, lines, StreamRun.scratch(spark), users
    ).finish()


def stream_page_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count views per page in one-second tumbling windows."""
    return _run_click_metric(spark, folder, "page-counts")


STREAM_PAGE_COUNTS_SQL = f"""WITH {_VIEWS}
SELECT {_window_start_sql("viewed_at", 1)} AS batch_start, url, count(*) AS view_count
FROM views GROUP BY ALL"""


def stream_sliding_page_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count views per page in a 10-second window sliding every two seconds."""
    return _run_click_metric(spark, folder, "sliding-page-counts")


STREAM_SLIDING_PAGE_COUNTS_SQL = f"""WITH {_VIEWS}
SELECT window_end, url, count(*) AS view_count
FROM (SELECT {_window_ends_sql("viewed_at", 10)} AS window_end, url FROM views) GROUP BY ALL"""


def stream_zip_error_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Return the error rate per zip code in a 30-second sliding window, flagging rates above 5%."""
    return _run_click_metric(spark, folder, "zip-error-rate")


STREAM_ZIP_ERROR_RATE_SQL = f"""WITH {_VIEWS}
SELECT window_end, zip_code, count(*) AS view_count,
    count(*) FILTER (status != 200) AS error_count, error_count / view_count AS error_rate,
    20 * error_count > view_count AS flagged
FROM (SELECT {_window_ends_sql("viewed_at", 30)} AS window_end, * FROM views)
GROUP BY window_end, zip_code"""


def stream_active_users(spark: SparkSession, folder: str) -> DataFrame:
    """Count distinct users in a 15-second window sliding every two seconds."""
    return _run_click_metric(spark, folder, "active-users")


STREAM_ACTIVE_USERS_SQL = f"""WITH {_VIEWS}
SELECT window_end, count(DISTINCT user_id) AS active_users
FROM (SELECT {_window_ends_sql("viewed_at", 15)} AS window_end, user_id FROM views) GROUP BY 1"""


def stream_known_users_seen(spark: SparkSession, folder: str) -> DataFrame:
    """Return page views by known users, enriched with each user's latest first and last name."""
    users = get_latest_names(load(spark, folder, "user_writes"))
    return _run_click_metric(spark, folder, "known-users", users)


STREAM_KNOWN_USERS_SEEN_SQL = f"""WITH {_VIEWS},
users AS (
    SELECT user_id, fname, lname FROM user_writes
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY written_at DESC, write_id DESC) = 1)
SELECT view_id, {_window_start_sql("viewed_at", 1)} AS batch_start, user_id, fname, lname
FROM views JOIN users USING (user_id)"""
