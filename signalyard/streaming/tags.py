"""Top hashtags over sliding windows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from signalyard.functions.clock import floor_time, window_ends
from signalyard.functions.text import split_on_space
from signalyard.operators.keyed import count_elements, top_per_group
from signalyard.stores.keyed_table import KeyedTable
from signalyard.streaming.rollup import Rollup
from signalyard.streaming.runtime import RunningJob, StreamRun

_WINDOW_COLUMNS = ["window_seconds", "window_end"]


def tag_counts(posts: DataFrame, slide: int) -> DataFrame:
    """Count each hashtag (a word starting with '#') per pane of ``slide`` seconds."""
    tagged_posts = posts.where(F.col("body").contains("#"))
    pane = floor_time("posted_at", slide).alias("pane")
    word_counts = count_elements(
        tagged_posts, split_on_space("body"), "tag", "tag_count", pane
    )
    return word_counts.where(F.col("tag").startswith("#"))


def top_tags(
    pane_counts: DataFrame, lengths: Sequence[int], slide: int, limit: int
) -> DataFrame:
    """Return each window's ``limit`` most frequent tags and its ``distinct_tags`` count.

    Windows are rolled up from pre-aggregated pane counts rather than individual occurrences.
    """
    pane_age = F.col("second") - F.unix_seconds("pane")
    window_counts = (
        pane_counts.withColumn(
            "second", F.explode(window_ends("pane", max(lengths), slide))
        )
        .withColumn("window_seconds", F.explode(F.lit(list(lengths))))
        .where(pane_age <= F.col("window_seconds"))
        .groupBy(
            "window_seconds", F.timestamp_seconds("second").alias("window_end"), "tag"
        )
        .agg(F.sum("tag_count").alias("tag_count"))
    )
    # Referencing tag_count keeps the shuffle identical in both branches, so Spark reuses it.
    distinct_tags = F.count_if(F.col("tag_count") > 0).alias("distinct_tags")
    distinct_counts = window_counts.groupBy(*_WINDOW_COLUMNS).agg(distinct_tags)
    ranked_tags = top_per_group(
        window_counts, _WINDOW_COLUMNS, [F.desc("tag_count"), "tag"], limit, "tag_rank"
    )
    return ranked_tags.join(distinct_counts, _WINDOW_COLUMNS)


def start_popular_tags(
    posts: DataFrame,
    run: StreamRun,
    lengths: Sequence[int] = (60, 10),
    slide: int = 2,
    limit: int = 10,
) -> RunningJob:
    """Publish the top tags for each window length, sliding every ``slide`` seconds."""
    if any(length % slide for length in lengths):
        raise ValueError("every window length must be a multiple of the slide")
    output = KeyedTable(
        posts.sparkSession,
        run.output,
        "window_seconds int, window_end timestamp, tag_rank int, tag string, tag_count bigint, "
        "distinct_tags bigint",
        keys=(*_WINDOW_COLUMNS, "tag_rank"),
        time_key="window_end",
    )
    rollup = Rollup(
        run,
        "pane",
        lambda counts: top_tags(counts, lengths, slide, limit),
        output,
        max(lengths),
    )
    return rollup.start(posts, lambda batch_df: tag_counts(batch_df, slide))
