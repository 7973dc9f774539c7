"""Word counts over a stream of posts, tokenized by splitting ``body`` on single spaces."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from signalyard.functions.clock import floor_time
from signalyard.functions.text import split_on_space
from signalyard.operators.keyed import count_elements
from signalyard.stores.batch_log import BatchLog
from signalyard.stores.keyed_table import KeyedTable
from signalyard.stores.schemas import column_definitions
from signalyard.streaming.rollup import Rollup
from signalyard.streaming.runtime import RunningJob, StreamRun
from signalyard.streaming.windows import aggregate_by_period

WORD_TOTALS_SQL = (
    "SELECT batch_start, word, count(*) AS total FROM words GROUP BY batch_start, word"
)
RUNNING_TOTALS_SCHEMA = "word string, running_count bigint"


def _word_counts(posts: DataFrame, seconds: int) -> DataFrame:
    batch_start = floor_time("posted_at", seconds).alias("batch_start")
    return count_elements(
        posts, split_on_space("body"), "word", "word_count", batch_start
    )


def start_batch_word_counts(
    posts: DataFrame, run: StreamRun, seconds: int = 1
) -> RunningJob:
    """Append word counts per tumbling window to files, exactly once across restarts.

    Late posts append additional rows for their window, which are summed on read.
    """
    spark = posts.sparkSession
    schema = "batch_start timestamp, word string, word_count bigint"
    output = BatchLog(spark, run.own_output(spark), schema)

    def append_batch(batch_df: DataFrame, batch_id: int) -> None:
        output.append(_word_counts(batch_df, seconds), batch_id)

    def read_totals() -> DataFrame:
        total = F.sum("word_count").alias("word_count")
        return output.read().groupBy("batch_start", "word").agg(total)

    return RunningJob([run.start(posts, append_batch)], read_totals)


def start_word_sql(
    posts: DataFrame, run: StreamRun, statement: str = WORD_TOTALS_SQL, seconds: int = 2
) -> RunningJob:
    """Run a SQL statement on each micro-batch and append the result to the output.

    The batch is registered as the temp view ``words``, with columns ``batch_start`` and ``word``.
    The statement is validated before the stream starts.
    """
    spark = posts.sparkSession
    words = posts.select(
        floor_time("posted_at", seconds).alias("batch_start"),
        F.explode(split_on_space("body")).alias("word"),
    )

    def run_sql(df: DataFrame) -> DataFrame:
        df.createOrReplaceTempView("words")
        return df.sparkSession.sql(statement)

    schema = column_definitions(run_sql(words))
    output = BatchLog(spark, run.own_output(spark), schema)

    def append_batch(batch_df: DataFrame, batch_id: int) -> None:
        output.append(run_sql(batch_df), batch_id)

    return RunningJob([run.start(words, append_batch)], output.read)


def window_changes(pane_counts: DataFrame, length: int, slide: int) -> DataFrame:
    """Compute sliding-window word counts only at ``window_end``s where a pane enters or expires.

    A pane's count is added at the pane's end and subtracted ``length`` seconds later, so each count
    produces two rows rather than one per window. ``change`` is the delta from the previous window.
    Each word has at most one row per slide, regardless of its frequency.
    """
    deltas = pane_counts.repartition("word").selectExpr(
        "word",
        "unix_seconds(batch_start) AS second",
        f"stack(2, {slide}, word_count, {slide + length}, -word_count) AS (delay, change)",
    )
    window_end = F.timestamp_seconds(F.col("second") + F.col("delay")).alias(
        "window_end"
    )
    net_changes = deltas.groupBy(window_end, "word").agg(
        F.sum("change").alias("change")
    )
    cumulative_window = Window.partitionBy("word").orderBy("window_end")
    return net_changes.withColumn("word_count", F.sum("change").over(cumulative_window))


def start_sliding_word_counts(
    posts: DataFrame,
    run: StreamRun,
    topics: str | None = None,
    length: int = 600,
    slide: int = 2,
) -> RunningJob:
    """Write a changelog of word counts over the last ``length`` seconds, including drops to 0.

    ``topics`` is a comma-separated filter; if unset, all topics are included.
    """
    if length % slide:
        raise ValueError("the window length must be a multiple of the slide")
    if topics:
        posts = posts.where(F.col("topic").isin(topics.split(",")))
    output = KeyedTable(
        posts.sparkSession,
        run.output,
        "window_end timestamp, word string, word_count bigint, change bigint",
        keys=("window_end", "word"),
        time_key="window_end",
    )
    rollup = Rollup(
        run,
        "batch_start",
        lambda counts: window_changes(counts, length, slide),
        output,
        reach=length + slide,
        scope=["word"],
    )
    job = rollup.start(posts, lambda batch_df: _word_counts(batch_df, slide))
    return RunningJob.combining(lambda df: df.where("change != 0").drop("change"), job)


def start_running_word_counts(
    posts: DataFrame, run: StreamRun, initial_counts: DataFrame
) -> RunningJob:
    """Maintain a running total per word, starting from ``initial_counts``.

    ``initial_counts`` has columns ``word`` and ``running_count``. It is saved with the checkpoint,
    so it is applied once and ignored on restart. Each micro-batch upserts only the changed totals.
    """
    spark = posts.sparkSession
    totals = KeyedTable(
        spark, run.own_output(spark), RUNNING_TOTALS_SCHEMA, keys=["word"]
    )
    initial_state_log = BatchLog(
        spark, f"{run.checkpoint}/initial", RUNNING_TOTALS_SCHEMA
    )
    if not initial_state_log.holds(0):
        initial_totals = initial_counts.groupBy("word").agg(
            F.sum("running_count").alias("running_count")
        )
        totals.upsert(initial_totals)
        initial_state_log.append(initial_totals, 0)
    initial_state = initial_state_log.read()

    def upsert_totals(batch_df: DataFrame, _batch_id: int) -> None:
        total = F.col("count") + F.coalesce("running_count", F.lit(0))
        totals.upsert(
            batch_df.join(initial_state, "word", "left").withColumn(
                "running_count", total
            )
        )

    word_counts = count_elements(posts, split_on_space("body"), "word", "count")
    return RunningJob([run.start(word_counts, upsert_totals)], totals.read)


def start_match_counts(
    posts: DataFrame, run: StreamRun, search_text: str, seconds: int = 1
) -> RunningJob:
    """Count the posts whose body contains ``search_text``, per tumbling window."""
    match_count = F.count_if(F.col("body").contains(search_text))
    watermarked_posts = run.watermarked(posts, "posted_at")
    counts = aggregate_by_period(
        watermarked_posts, "posted_at", seconds, match_count=match_count
    )
    return run.maintain(counts, ["batch_start"])
