"""Seeded random splits and samples that are deterministic across partitionings and task retries.

Random values come from hashing the seed with a row's key, which must be unique.
"""

import math
from collections.abc import Mapping
from fractions import Fraction
from itertools import accumulate
from typing import Any

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from signalyard.functions.numbers import deterministic_uniform
from signalyard.operators.joins import lookup_side
from signalyard.workspace import pin

SEED = 42

# A Poisson count deviates from its mean by more than this margin with probability below 1e-15.
_POISSON_MARGIN = "(8 * sqrt(_size) + 40)"


def weighted_split(key: str, weights: Mapping[Any, float], seed: int) -> Column:
    """Return the name of the split assigned to each row. Weights are normalized to sum to 1."""
    total = sum(weights.values())
    if total <= 0 or min(weights.values()) < 0:
        raise ValueError("weights must not be negative, and one must be positive")
    uniform = deterministic_uniform(seed, key)
    *bounds, (last_name, _) = zip(weights, accumulate(weights.values()))
    return F.coalesce(
        *(F.when(uniform < bound / total, name) for name, bound in bounds),
        F.lit(last_name),
    )


def held_out(key: str, fraction: float, seed: int) -> Column:
    """Return a holdout flag that is true for approximately ``fraction`` of the rows."""
    return weighted_split(key, {True: fraction, False: 1 - fraction}, seed)


def _poisson_cdf(mean: float) -> list[float]:
    """Return the Poisson CDF at 0, 1, 2, ..., truncated at the limit of double precision."""
    pmf = [math.exp(-mean)]
    while len(pmf) <= mean or pmf[-1] > 2**-53:
        count = len(pmf)
        pmf.append(math.exp(count * math.log(mean) - mean - math.lgamma(count + 1)))
    return list(accumulate(pmf))


def _bisect_cdf_sql(cdf: list[float], low: int, high: int) -> str:
    """Build a SQL binary search over ``[low, high]`` for the number of CDF values <= ``draws``."""
    if low == high:
        return str(low)
    middle = (low + high) // 2
    left_sql = _bisect_cdf_sql(cdf, low, middle)
    right_sql = _bisect_cdf_sql(cdf, middle + 1, high)
    return f"if(draws < {cdf[middle]!r}D, {left_sql}, {right_sql})"


def _with_draw_counts(df: DataFrame, uniform: Column, cdf: list[float]) -> DataFrame:
    """Add a ``draws`` count by inverse transform sampling, dropping rows with zero draws."""
    draw_count = F.expr(_bisect_cdf_sql(cdf, 1, len(cdf)))
    sampled = df.withColumn("draws", uniform).where(F.col("draws") >= cdf[0])
    return sampled.withColumn("draws", draw_count)


def sample_fraction(
    df: DataFrame, key: str, fraction: float, seed: int, with_replacement: bool = True
) -> DataFrame:
    """Sample approximately ``fraction`` of the rows without a shuffle.

    ``draws`` counts how often each row was sampled. With replacement, ``fraction`` may exceed 1.
    """
    if not 0 <= fraction < math.inf or (fraction > 1 and not with_replacement):
        raise ValueError(f"cannot sample a fraction of {fraction}")
    cdf = _poisson_cdf(fraction) if with_replacement and fraction else [1 - fraction]
    return _with_draw_counts(df, deterministic_uniform(seed, key), cdf)


def _poisson_arrivals(
    df: DataFrame, key: str, end_time: Column, seed: int
) -> DataFrame:
    """Simulate a Poisson process per row, emitting each arrival ``_time`` before ``end_time``."""
    periods = df.withColumn(
        "_period", F.explode(F.sequence(F.lit(0), F.floor(end_time)))
    )
    counts = _with_draw_counts(
        periods, deterministic_uniform(seed, key, "_period"), _poisson_cdf(1.0)
    )
    arrivals = counts.withColumn("draws", F.explode(F.sequence(F.lit(1), "draws")))
    arrival_time = F.col("_period") + deterministic_uniform(
        seed, key, "_period", "draws"
    )
    return arrivals.withColumn("_time", arrival_time).where(F.col("_time") < end_time)


def _draw_exactly(df: DataFrame, columns: list[str], key: str, seed: int) -> DataFrame:
    """Draw exactly ``_size`` samples with replacement from each ``_stratum`` of ``_rows`` rows.

    When all rows have the same arrival rate, a stratum's first ``_size`` arrivals form such a
    sample. Nearly all are early enough to accept without ranking, so the input is never shuffled
    and only about 16 * sqrt(size) waitlisted arrivals are sorted (based on Meng, 2013).
    """
    arrivals = pin(
        _poisson_arrivals(df, key, F.expr(f"(_size + {_POISSON_MARGIN}) / _rows"), seed)
    )
    is_accepted = F.expr(f"_time < (_size - {_POISSON_MARGIN}) / _rows")
    accepted_counts = arrivals.groupBy("_stratum").agg(
        F.count_if(is_accepted).alias("_taken")
    )
    rank = F.row_number().over(Window.partitionBy("_stratum").orderBy("_time", key))
    waitlist = (
        arrivals.where(~is_accepted)
        .join(accepted_counts, "_stratum")
        .withColumn("_turn", rank)
    )
    from_waitlist = waitlist.where("_taken + _turn <= _size")
    sampled = (
        arrivals.where(is_accepted)
        .select(*columns)
        .unionByName(from_waitlist.select(*columns))
    )
    return sampled.groupBy(*columns).agg(F.count("*").cast("int").alias("draws"))


def sample_exactly(df: DataFrame, key: str, size: int, seed: int) -> DataFrame:
    """Draw exactly ``size`` samples with replacement. ``size`` may exceed the row count."""
    count = df.count()
    if not count:
        raise ValueError("there are no rows to sample from")
    single_stratum = df.withColumns(
        {"_stratum": F.lit(0), "_rows": F.lit(count), "_size": F.lit(size)}
    )
    return _draw_exactly(single_stratum, df.columns, key, seed)


def sample_strata_exactly(
    df: DataFrame, key: str, stratum_col: str, fraction: float, seed: int
) -> DataFrame:
    """Draw exactly ceil(fraction * size) samples with replacement per stratum, including null."""
    ratio = Fraction(str(fraction))
    sample_size = F.expr(
        f"(CAST(_rows AS decimal(20, 0)) * {ratio.numerator} + {ratio.denominator - 1}) "
        f"DIV {ratio.denominator}"
    )
    stratified = df.withColumn("_stratum", F.struct(stratum_col))
    stratum_counts = lookup_side(
        stratified.groupBy("_stratum").agg(F.count("*").alias("_rows"))
    )
    with_sizes = stratified.join(
        stratum_counts.withColumn("_size", sample_size), "_stratum"
    )
    return _draw_exactly(with_sizes, df.columns, key, seed)
