"""Exact affinity graph of all point pairs whose Gaussian similarity meets a threshold.

The threshold is equivalent to a search radius. Each point is assigned to the region of its nearest
centre, and can only match a point in another region if it lies within the radius of their shared
border. Only those points are compared across regions. Points are partitioned into cells, which are
grouped into tiles of bounded size and compared by matrix multiplication. Tile size is therefore
independent of data size, and only pairs that meet the threshold are emitted as rows. When regions
cannot separate the points, as with unit vectors and a low threshold, an exact result still takes
a quadratic number of multiplications.
"""

import math
from collections.abc import Iterator
from itertools import zip_longest

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from signalyard.functions.vectors import all_finite
from signalyard.operators.blocks import as_numpy
from signalyard.operators.joins import lookup_side
from signalyard.session import task_count

MIN_POINTS_PER_CELL = 500
MAX_POINTS_PER_CELL = 20_000
MAX_BATCH_ELEMENTS = 2**18

# Capped because every task holds all centres. Past the cap, regions grow and get more cells.
MAX_REGIONS = 1024

_GAUSSIAN_PEAK = 1 / math.sqrt(2 * math.pi)
_REGION_PAIR_KEYS = ("length", "low_region", "high_region")

# For region assignment, points are truncated to the centres' dimension and clipped to this range,
# which can only reduce distances.
_MAX_COORDINATE = 1e12


def _sample_region_centres(
    points: DataFrame, num_points: int, max_points: int, reach: float
) -> np.ndarray:
    """Sample enough centres to get cell-sized regions or to use the available parallelism.

    Candidates within ``2 * reach`` (the search radius) of an earlier centre are skipped. Their
    border would lie near both centres, replicating most points while pruning few comparisons.
    """
    num_tasks = task_count(points.sparkSession)
    target_count = max(
        num_points / max_points,
        min(num_points / MIN_POINTS_PER_CELL, 2 * math.sqrt(num_tasks)),
    )
    sample = points.orderBy(F.xxhash64("id")).take(
        min(math.ceil(target_count), MAX_REGIONS)
    )
    columns = list(zip_longest(*(row["vector"] for row in sample), fillvalue=0.0)) or [
        [0.0]
    ]
    candidates = np.transpose(columns).clip(-_MAX_COORDINATE, _MAX_COORDINATE)
    centres = []
    while len(candidates):
        centres.append(candidates[0].copy())
        candidates = candidates[
            np.linalg.norm(candidates - centres[-1], axis=1) > 2 * reach
        ]
    return np.array(centres)


def _assign_regions_and_borders(
    points: DataFrame, centres: np.ndarray, reach: float
) -> DataFrame:
    """Assign each point a ``region`` and emit one row per candidate region, as ``beyond``.

    Candidates are the point's own region and any region whose border is within ``reach``.
    """

    @F.arrow_udf("region bigint, near array<bigint>")
    def find_regions(vectors: pa.Array) -> pa.Array:
        coords = as_numpy(vectors).clip(-_MAX_COORDINATE, _MAX_COORDINATE)
        sq_norms = (centres**2).sum(axis=1)
        distances = sq_norms - 2 * coords @ centres.T
        regions = distances.argmin(axis=1)
        centre_distances = np.array(
            [np.linalg.norm(centres - centre, axis=1) for centre in centres]
        )
        tolerance = 1e-11 * (
            (coords**2).sum(axis=1)[:, None] + sq_norms + sq_norms[regions, None]
        )
        margins = distances - distances.min(axis=1, keepdims=True)
        nearby = map(
            np.flatnonzero,
            margins <= 2.001 * reach * centre_distances[regions] + tolerance,
        )
        return pa.StructArray.from_arrays(
            [regions, pa.array(nearby)], ["region", "near"]
        )

    num_dims = centres.shape[1]
    padded = F.slice(
        F.concat("vector", F.array_repeat(F.lit(0.0), num_dims)), 1, num_dims
    )
    assigned = points.withColumn("place", find_regions(padded))
    return assigned.select(
        *points.columns, "place.region", F.explode("place.near").alias("beyond")
    )


def _next_prime(lower_bound: Column) -> Column:
    """Return the smallest prime that is at least ``lower_bound``, treating 1 as prime."""

    def is_prime(number: Column) -> Column:
        divisors = F.sequence(F.lit(1), F.floor(F.sqrt(number)))
        return F.forall(
            divisors, lambda divisor: (divisor == 1) | (number % divisor > 0)
        )

    return F.array_min(F.filter(F.sequence(lower_bound, 2 * lower_bound), is_prime))


def _assign_tiles(
    region_points: DataFrame, max_points: int, max_per_line: float = math.inf
) -> DataFrame:
    """Replicate each point to every tile containing its cell; tiles hold up to ``2 * max_points``.

    Across a border, each side is split into cells, and a tile pairs one cell from each side.

    Within a region, the cells form a square grid of prime width, and a tile is a line through the
    grid modulo that width: a column or a line of any slope. Any two cells share exactly one line,
    so a point is compared with all others in width + 1 tiles, about half as many as with two larger
    cells per tile. A cell is compared with itself on only one of its lines, flagged by ``at_home``.
    """
    side_keys = ["length", "region", "beyond"]
    is_same_region = F.col("region") == F.col("beyond")
    grid_width = _next_prime(F.ceil(F.col("count") / min(2 * max_points, max_per_line)))
    width = F.when(is_same_region, grid_width).otherwise(
        F.ceil(F.col("count") / max_points)
    )
    widths = lookup_side(
        region_points.groupBy(side_keys)
        .count()
        .select(*side_keys, width.alias("width"))
    )
    opposite_widths = widths.toDF("length", "beyond", "region", "other_width")
    num_tasks = task_count(region_points.sparkSession)
    return (
        region_points.join(widths, side_keys)
        .join(opposite_widths, side_keys)
        .withColumn("inside", is_same_region)
        .selectExpr(
            "*",
            "pmod(hash(id), width) AS x",
            "pmod(xxhash64(id), width) AS y",
            "explode(sequence(0, if(inside AND width > 1, width, other_width - 1))) AS turn",
        )
        .selectExpr(
            "length",
            "least(region, beyond) AS low_region",
            "greatest(region, beyond) AS high_region",
            """CASE WHEN region < beyond THEN x * other_width + turn
                WHEN region > beyond OR turn = width THEN turn * width + x
                ELSE turn * width + pmod(y - turn * x, width) END AS tile""",
            "if(inside, x * width + y, region) AS cell",
            "inside AND turn = x AS at_home",
            "id",
            "vector",
        )
        # Assign tiles round-robin; hash partitioning would give some tasks several and others none.
        .withColumn(
            "task",
            F.pmod(F.hash(*_REGION_PAIR_KEYS) + F.col("tile"), F.lit(num_tasks)).cast(
                "int"
            ),
        )
        .repartitionById(num_tasks, "task")
    )


def _find_close_pairs(
    left: np.ndarray, right: np.ndarray, sq_radius: float
) -> Iterator[tuple]:
    """Yield row indices and squared distances of candidate pairs within ``sq_radius``.

    The matrix product is only a prefilter, with a tolerance for rounding error. Distances are then
    computed directly from the vector differences.
    """
    left_bounds, right_bounds = (
        (side**2).sum(axis=1) * (0.5 - 1e-12) - (sq_radius / 4 + 1e-12)
        for side in (left, right)
    )
    batch_size = max(1, MAX_BATCH_ELEMENTS // len(right))
    for start in range(0, len(left), batch_size):
        batch = slice(start, start + batch_size)
        pairs = np.argwhere(
            left[batch] @ right.T - right_bounds >= left_bounds[batch, None]
        ) + (start, 0)
        for chunk in np.array_split(
            pairs, 1 + len(pairs) * left.shape[1] // MAX_BATCH_ELEMENTS
        ):
            i, j = chunk.T
            yield i, j, ((left[i] - right[j]) ** 2).sum(axis=1)


def _find_pairs_in_tile(tile: pa.Table, sq_radius: float) -> Iterator[tuple]:
    """Yield IDs and squared distances of the close pairs in a tile, which must be sorted by cell.

    Each point is compared with all points in later cells and, if ``at_home`` is set, with the later
    points in its own cell.
    """
    ids, cells, is_self_join = (
        as_numpy(tile[name]) for name in ("id", "cell", "at_home")
    )
    first_candidate = np.where(
        is_self_join, np.arange(len(ids)) + 1, cells.searchsorted(cells, "right")
    )
    block_size = math.isqrt(MAX_BATCH_ELEMENTS)
    for left in range(0, len(ids), block_size):
        for right in range(first_candidate[left], len(ids), block_size):
            blocks = (
                as_numpy(tile["vector"].slice(start, block_size))
                for start in (left, right)
            )
            for i, j, sq_distances in _find_close_pairs(*blocks, sq_radius):
                mask = right + j >= first_candidate[left + i]
                yield ids[left + i[mask]], ids[right + j[mask]], sq_distances[mask]


def compute_gaussian_affinities(
    df: DataFrame,
    id_col: str,
    vector_col: str,
    floor: float,
    cell_size: int = MAX_POINTS_PER_CELL,
) -> DataFrame:
    """Return all pairs ``left_id`` < ``right_id`` with an ``affinity`` of at least ``floor``.

    The affinity at distance d is exp(-d^2 / 2) / sqrt(2 * pi). Empty and non-finite vectors are
    skipped, and only vectors of equal length are compared.
    """
    if not 0 < floor < _GAUSSIAN_PEAK:
        raise ValueError(f"the floor must lie between 0 and {_GAUSSIAN_PEAK:.4f}")
    sq_radius = -2 * math.log(floor / _GAUSSIAN_PEAK)

    def compute_tile_affinities(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        tile = pa.Table.from_batches(batches).combine_chunks().sort_by("cell")
        for left_ids, right_ids, sq_distances in _find_pairs_in_tile(tile, sq_radius):
            affinities = np.exp(-sq_distances / 2) * _GAUSSIAN_PEAK
            mask = (affinities >= floor) & (left_ids != right_ids)
            columns = (
                np.minimum(left_ids, right_ids),
                np.maximum(left_ids, right_ids),
                affinities,
            )
            yield pa.record_batch(
                [c[mask] for c in columns], ["left_id", "right_id", "affinity"]
            )

    points = df.where(all_finite(vector_col)).select(
        F.col(id_col).cast("bigint").alias("id"),
        F.col(vector_col).alias("vector"),
        F.size(vector_col).alias("length"),
    )
    num_points = points.count()
    radius = math.sqrt(sq_radius)
    region_points = _assign_regions_and_borders(
        points, _sample_region_centres(points, num_points, cell_size, radius), radius
    )
    # Use the smallest grid with one line per core; a wider grid only increases replication.
    grid_width = round(math.sqrt(df.sparkSession.sparkContext.defaultParallelism))
    max_per_line = max(2 * MIN_POINTS_PER_CELL, math.ceil(num_points / grid_width))
    tiles = _assign_tiles(region_points, cell_size, max_per_line).groupBy(
        "task", *_REGION_PAIR_KEYS, "tile"
    )
    return tiles.applyInArrow(
        compute_tile_affinities, "left_id bigint, right_id bigint, affinity double"
    )
