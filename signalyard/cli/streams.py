"""Commands that run streaming jobs.

A source is ``kafka://host:port/topic``, ``socket://host:port`` or a watched directory. Every job
resumes from its checkpoint on restart.
"""

from typing import Literal

from pyspark.sql import DataFrame, SparkSession

from signalyard.cli.pacing import FileFormat, TriggerOptions
from signalyard.operators.sampling import SEED
from signalyard.sources.local import create_local_dataframe
from signalyard.stores.users import get_latest_names
from signalyard.streaming import audience, clickstream, experiment, online, tags, words
from signalyard.streaming.inputs import open_stream, stream_lines
from signalyard.streaming.log_source import count_logged_events
from signalyard.streaming.replay import batch_bytes
from signalyard.streaming.runtime import RunningJob
from signalyard.streaming.windows import start_event_counts


def stream_words(
    spark: SparkSession,
    sources: list[str],
    output: str,
    checkpoint: str,
    seconds: int = 1,
    file_format: FileFormat = "text",
    pace: TriggerOptions = TriggerOptions("1 second"),
) -> RunningJob:
    """Count words per time window and append the counts to files."""
    posts_df = open_stream(spark, sources, "posts", file_format)
    return words.start_batch_word_counts(
        posts_df, pace.run(checkpoint, output), seconds
    )


def stream_sql(
    spark: SparkSession,
    sources: list[str],
    output: str,
    checkpoint: str,
    statement: str = words.WORD_TOTALS_SQL,
    file_format: FileFormat = "text",
    pace: TriggerOptions = TriggerOptions(),
) -> RunningJob:
    """Run a SQL statement on each micro-batch, exposed as the table ``words``."""
    posts_df = open_stream(spark, sources, "posts", file_format)
    return words.start_word_sql(posts_df, pace.run(checkpoint, output), statement)


def stream_sliding_words(
    spark: SparkSession,
    sources: list[str],
    output: str,
    checkpoint: str,
    topics: str | None = None,
    length: int = 600,
    slide: int = 2,
    file_format: FileFormat = "parquet",
    pace: TriggerOptions = TriggerOptions(),
) -> RunningJob:
    """Write a changelog of sliding-window word counts for the given comma-separated topics."""
    posts_df = open_stream(spark, sources, "posts", file_format)
    stream_run = pace.run(checkpoint, output)
    return words.start_sliding_word_counts(posts_df, stream_run, topics, length, slide)


def stream_running_words(
    spark: SparkSession,
    sources: list[str],
    output: str,
    checkpoint: str,
    initial: str | None = None,
    file_format: FileFormat = "text",
    pace: TriggerOptions = TriggerOptions("1 second"),
) -> RunningJob:
    """Maintain running word counts; ``initial`` is a Parquet table of word and running_count."""
    schema = words.RUNNING_TOTALS_SCHEMA
    state_df = (
        spark.read.parquet(initial)
        if initial
        else create_local_dataframe(spark, [], schema)
    )
    posts_df = open_stream(spark, sources, "posts", file_format)
    return words.start_running_word_counts(
        posts_df, pace.run(checkpoint, output), state_df
    )


def stream_grep(
    spark: SparkSession,
    search: str,
    sources: list[str],
    output: str,
    checkpoint: str,
    file_format: FileFormat = "text",
    late_by: str | None = None,
    pace: TriggerOptions = TriggerOptions("1 second"),
) -> RunningJob:
    """Count the lines containing a search string, per second, across all sources."""
    posts_df = open_stream(spark, sources, "posts", file_format)
    return words.start_match_counts(
        posts_df, pace.run(checkpoint, output, late_by), search
    )


def stream_events(
    spark: SparkSession,
    sources: list[str],
    output: str,
    checkpoint: str,
    file_format: FileFormat = "text",
    late_by: str | None = None,
    pace: TriggerOptions = TriggerOptions(),
) -> RunningJob:
    """Count events in two-second windows."""
    events_df = open_stream(spark, sources, "conn_messages", file_format)
    return start_event_counts(
        events_df, pace.run(checkpoint, output, late_by), "logged_at"
    )


def stream_log_events(
    spark: SparkSession,
    log: str,
    output: str,
    checkpoint: str,
    time_column: str = "logged_at",
    late_by: str | None = None,
    pace: TriggerOptions = TriggerOptions(),
) -> DataFrame:
    """Count events in a log of Parquet segments, restarting the source on failure."""
    stream_run = pace.run(checkpoint, output, late_by)
    return count_logged_events(spark, log, time_column, stream_run, batch_bytes(spark))


def stream_audience(
    spark: SparkSession,
    measure: Literal["popular-tags", "heavy-users", "distinct-users"],
    sources: list[str],
    output: str,
    checkpoint: str,
    file_format: FileFormat = "parquet",
    late_by: str | None = None,
    pace: TriggerOptions = TriggerOptions(),
) -> RunningJob:
    """Track the top tags, most active users or distinct user count in a stream of posts."""
    start_job = {
        "popular-tags": tags.start_popular_tags,
        "heavy-users": audience.start_heavy_users,
        "distinct-users": audience.start_distinct_users,
    }[measure]
    posts_df = open_stream(spark, sources, "posts", file_format)
    return start_job(posts_df, pace.run(checkpoint, output, late_by))


def stream_clicks(
    spark: SparkSession,
    metric: clickstream.Metric,
    sources: list[str],
    output: str,
    checkpoint: str,
    user_writes: str | None = None,
    file_format: FileFormat = "text",
    late_by: str | None = None,
    pace: TriggerOptions = TriggerOptions("1 second"),
) -> RunningJob:
    """Track a clickstream metric; known-users requires the ``user_writes`` Parquet table."""
    users_df = (
        get_latest_names(spark.read.parquet(user_writes)) if user_writes else None
    )
    lines_df = open_stream(spark, sources, "page_views", file_format)
    return clickstream.start_metric(
        metric, lines_df, pace.run(checkpoint, output, late_by), users_df
    )


def stream_experiment(
    spark: SparkSession,
    source: str,
    output: str,
    checkpoint: str,
    seconds: int = 60,
    stop_when_significant: bool = False,
    max_batches: int | None = None,
    pace: TriggerOptions = TriggerOptions("60 seconds"),
) -> RunningJob:
    """Run an A/B test on lines such as 'true,3.5' streamed from a watched directory."""
    samples_df = experiment.parse_samples(stream_lines(spark, source))
    stream_run = pace.run(checkpoint, output)
    return experiment.start_experiment(
        samples_df, stream_run, seconds, stop_when_significant, max_batches
    )


def stream_learn(
    spark: SparkSession,
    model: Literal["kmeans", "linear", "logistic"],
    width: int,
    training: str,
    test: str,
    output: str,
    checkpoint: str,
    clusters: int = 6,
    decay: float = 1.0,
    pace: TriggerOptions = TriggerOptions("5 seconds"),
) -> RunningJob:
    """Train an online model on points from one watched directory and score those from another.

    Lines have the format '(label,[x,y,...])'; k-means trains on '[x,y,...]'.
    """
    initial_model = {
        "kmeans": online.OnlineKMeans.random(clusters, width, SEED, decay),
        "linear": online.OnlineLinearRegression.zeros(width),
        "logistic": online.OnlineLogisticRegression.zeros(width),
    }[model]
    trainer = online.OnlineTrainer(spark, pace.run(checkpoint, output), initial_model)
    return trainer.start(stream_lines(spark, training), stream_lines(spark, test))
