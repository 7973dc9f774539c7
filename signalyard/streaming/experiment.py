"""Streaming A/B test that compares the two arms of an experiment on cumulative data."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from signalyard.functions.distributions import two_sided_p_value
from signalyard.functions.numbers import is_finite
from signalyard.operators.ordering import running_aggregates
from signalyard.reporting import report
from signalyard.stores.keyed_table import KeyedTable
from signalyard.stores.schemas import column_definitions
from signalyard.streaming.runtime import RunningJob, StreamRun
from signalyard.streaming.windows import aggregate_by_period
from signalyard.workspace import materialize_with_metrics

SIGNIFICANCE_LEVEL = 0.05
MIN_P_VALUE = 1e-9

_ARMS = {"control": False, "treated": True}


def parse_samples(lines: DataFrame) -> DataFrame:
    """Parse lines such as 'true,3.5' into samples, using the batch timestamp as ``observed_at``."""
    return lines.selectExpr(
        "current_timestamp() AS observed_at",
        "try_cast(split_part(raw_line, ',', 1) AS boolean) AS treated",
        "try_cast(split_part(raw_line, ',', 2) AS double) AS value",
    )


def arm_moments(samples: DataFrame, seconds: int) -> DataFrame:
    """Compute count, mean, variance, min and max of ``value`` by arm and ``observed_at`` period."""
    aggs = {}
    for arm, is_treated in _ARMS.items():
        value = F.when(F.col("treated") == is_treated, F.col("value"))
        aggs |= {
            f"{arm}_size": F.count(value),
            f"{arm}_mean": F.avg(value),
            f"{arm}_variance": F.var_pop(value),
            f"{arm}_min": F.min(value),
            f"{arm}_max": F.max(value),
        }
    valid_samples = samples.where(F.col("treated").isNotNull() & is_finite("value"))
    return aggregate_by_period(valid_samples, "observed_at", seconds, **aggs)


def _cumulative_moments(moments: DataFrame) -> DataFrame:
    """Compute each arm's cumulative count, sum, sum of squares, min and max by period.

    Values are centred on the average period mean, which keeps the variances numerically stable
    even when the values are far from zero.
    """
    shift = (
        moments.select(F.avg(F.coalesce("control_mean", "treated_mean"))).first()[0]
        or 0.0
    )
    terms, aggs = {}, {}
    for arm in _ARMS:
        size = F.col(f"{arm}_size")
        offset = F.col(f"{arm}_mean") - shift
        terms[f"{arm}_sum"] = size * offset
        terms[f"{arm}_squares"] = size * (F.col(f"{arm}_variance") + offset * offset)
        aggs[f"{arm}_count"] = (F.sum, f"{arm}_size")
        for name, agg_fn in (
            ("sum", F.sum),
            ("squares", F.sum),
            ("min", F.min),
            ("max", F.max),
        ):
            aggs[f"{arm}_{name}"] = (agg_fn, f"{arm}_{name}")
    return running_aggregates(moments.withColumns(terms), ["batch_start"], **aggs)


def _mean_and_sampling_variance(arm: str) -> tuple[Column, Column]:
    count = F.col(f"{arm}_count")
    total = F.col(f"{arm}_sum")
    sum_sq_dev = F.greatest(F.col(f"{arm}_squares") - total * total / count, F.lit(0.0))
    varies = F.col(f"{arm}_max") > F.col(f"{arm}_min")
    variance = F.when(
        count > 1, F.when(varies, sum_sq_dev / (count - 1) / count).otherwise(0.0)
    )
    return F.try_divide(total, count), variance


def welch_tests(moments: DataFrame) -> DataFrame:
    """Run Welch's t-test after each period; ``stop_here`` marks the first significant result."""
    (control_mean, control_var), (treated_mean, treated_var) = map(
        _mean_and_sampling_variance, _ARMS
    )
    arms = _cumulative_moments(moments).withColumns(
        {"control": control_var, "treated": treated_var}
    )
    has_variance = F.col("control") + F.col("treated") > 0
    t_statistic = (control_mean - treated_mean) / F.expr("sqrt(control + treated)")
    degrees_of_freedom = F.expr(
        "power(control + treated, 2) "
        "/ (power(control, 2) / (control_count - 1) + power(treated, 2) / (treated_count - 1))"
    )
    p_value = F.col("p_value")
    tests = (
        arms.select(
            "batch_start",
            "control_count",
            "treated_count",
            F.when(has_variance, t_statistic).alias("t_statistic"),
            F.when(has_variance, degrees_of_freedom).alias("degrees_of_freedom"),
        )
        .withColumn("p_value", two_sided_p_value("t_statistic", "degrees_of_freedom"))
        .withColumn("p_value", F.when(p_value < MIN_P_VALUE, 0.0).otherwise(p_value))
        .withColumn(
            "significant", F.coalesce(p_value < SIGNIFICANCE_LEVEL, F.lit(False))
        )
    )
    epoch = F.unix_seconds("batch_start")
    tests, metrics = materialize_with_metrics(
        tests, first=F.min(F.when(F.col("significant"), epoch))
    )
    return tests.withColumn("stop_here", epoch.eqNullSafe(F.lit(metrics["first"])))


def start_experiment(
    samples: DataFrame,
    run: StreamRun,
    seconds: int = 60,
    stop_when_significant: bool = False,
    max_batches: int | None = None,
) -> RunningJob:
    """Start an A/B test on a stream with ``observed_at``, ``treated`` and ``value`` columns.

    The job optionally stops at the first significant result or after ``max_batches`` batches.
    """
    moments = arm_moments(run.watermarked(samples, "observed_at"), seconds)
    schema = column_definitions(moments)
    table = KeyedTable(samples.sparkSession, run.output, schema, keys=["batch_start"])

    def process_batch(batch: DataFrame, batch_id: int) -> bool:
        table.upsert(batch)
        if (
            stop_when_significant
            and not welch_tests(table.read()).where("significant").isEmpty()
        ):
            report("experiment", batch=batch_id, stopped_by="significance")
            return True
        if max_batches is not None and batch_id + 1 >= max_batches:
            report("experiment", batch=batch_id, stopped_by="batch limit")
            return True
        return False

    return RunningJob(
        [run.start_until(moments, process_batch)], lambda: welch_tests(table.read())
    )
