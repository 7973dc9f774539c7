"""User activity metrics, estimated with bounded-size sketches and compared with exact counts."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from signalyard.operators.keyed import top_per_group
from signalyard.operators.ordering import running_aggregates
from signalyard.streaming.runtime import RunningJob, StreamRun
from signalyard.streaming.windows import aggregate_by_period

HLL_BITS = 12

# With this many counters, estimates overcount by at most 0.03% of all posts and never undercount.
TRACKED_USERS = 10_000
MIN_HEAVY_SHARE = 0.001


def _watermarked_authors(posts: DataFrame, run: StreamRun) -> DataFrame:
    authors = posts.select("posted_at", "user_id").where(F.col("user_id").isNotNull())
    return run.watermarked(authors, "posted_at")


def _start_exact_counts(authors: DataFrame, run: StreamRun, seconds: int) -> RunningJob:
    counts = aggregate_by_period(
        authors, "posted_at", seconds, "user_id", posts=F.count("*")
    )
    return run.maintain(counts, ["batch_start", "user_id"], part="exact")


def start_heavy_users(
    posts: DataFrame, run: StreamRun, seconds: int = 10, limit: int = 10
) -> RunningJob:
    """Track the estimated and exact top users per period and overall (null ``batch_start``).

    Estimates come from frequent-items sketches that Spark keeps as aggregation state across
    batches. The sketch size is independent of the number of users.
    """
    authors = _watermarked_authors(posts, run)
    aggs = {
        "leaders": F.expr(f"approx_top_k(user_id, {limit}, {TRACKED_USERS})"),
        "posts": F.count("*"),
    }
    periodic = aggregate_by_period(authors, "posted_at", seconds, **aggs)
    overall = authors.agg(*(expr.alias(name) for name, expr in aggs.items())).select(
        _null_batch_start(), *aggs
    )

    def join_rankings(
        counts: DataFrame, period_df: DataFrame, overall_df: DataFrame
    ) -> DataFrame:
        exact = _exact_top_users(counts, limit)
        estimated = _estimated_top_users(period_df.unionByName(overall_df))
        join_cond = [
            exact[key].eqNullSafe(estimated[key])
            for key in ("batch_start", "user_rank")
        ]
        return exact.join(estimated, join_cond, "left").select(
            exact["*"], "approx_user", "estimate"
        )

    return RunningJob.combining(
        join_rankings,
        _start_exact_counts(authors, run, seconds),
        run.maintain(periodic, ["batch_start"], part="periods"),
        run.maintain(overall, ["batch_start"], part="overall"),
    )


def _null_batch_start() -> Column:
    return F.lit(None).cast("timestamp").alias("batch_start")


def _exact_top_users(counts: DataFrame, limit: int) -> DataFrame:
    overall = counts.groupBy(_null_batch_start(), "user_id").agg(
        F.sum("posts").alias("posts")
    )
    order = [F.desc("posts"), "user_id"]
    ranked = top_per_group(
        counts.unionByName(overall), ["batch_start"], order, limit, "user_rank"
    )
    return ranked.selectExpr(
        "batch_start", "user_rank", "user_id AS exact_user", "posts AS exact_count"
    )


def _estimated_top_users(summaries: DataFrame) -> DataFrame:
    return (
        summaries.select(
            "batch_start", "posts", F.posexplode("leaders").alias("place", "leader")
        )
        .where(F.col("leader.count") / F.col("posts") >= MIN_HEAVY_SHARE)
        .selectExpr(
            "batch_start",
            "place + 1 AS user_rank",
            "leader.item AS approx_user",
            "leader.count AS estimate",
        )
    )


def start_distinct_users(
    posts: DataFrame, run: StreamRun, seconds: int = 5
) -> RunningJob:
    """Track estimated and exact distinct user counts, both per period and cumulative."""
    authors = _watermarked_authors(posts, run)
    sketch = F.hll_sketch_agg("user_id", HLL_BITS)
    sketches = aggregate_by_period(authors, "posted_at", seconds, sketch=sketch)
    return RunningJob.combining(
        _audience_sizes,
        _start_exact_counts(authors, run, seconds),
        run.maintain(sketches, ["batch_start"], part="sketches"),
    )


def _estimate_cardinality(sketch_col: str) -> Column:
    # A merged sketch estimates from its registers only, so the result ignores arrival order.
    return F.hll_sketch_estimate(F.hll_union(sketch_col, sketch_col))


def _audience_sizes(counts: DataFrame, sketches: DataFrame) -> DataFrame:
    """Compute exact and estimated distinct user counts, both per period and cumulative.

    Each user is new in exactly one period, so the exact total is a running sum of new users.
    """
    active_users = counts.groupBy("batch_start").agg(F.count("*").alias("batch_exact"))
    first_seen = counts.groupBy("user_id").agg(
        F.min("batch_start").alias("batch_start")
    )
    new_users = first_seen.groupBy("batch_start").agg(F.count("*").alias("newcomers"))
    periods = active_users.join(sketches, "batch_start").join(
        new_users, "batch_start", "left"
    )
    cumulative = running_aggregates(
        periods,
        ["batch_start"],
        overall_exact=(F.sum, "newcomers"),
        overall_sketch=(F.hll_union_agg, "sketch"),
    )
    user_counts = cumulative.select(
        "batch_start",
        "batch_exact",
        "overall_exact",
        _estimate_cardinality("sketch").alias("batch_estimate"),
        _estimate_cardinality("overall_sketch").alias("overall_estimate"),
    )
    error_percent = (F.col("overall_estimate") / F.col("overall_exact") - 1) * 100
    return user_counts.withColumn("error_percent", error_percent)
