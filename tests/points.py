"""Test helpers for labeled points: a synthetic edge-case table and NumPy array loaders."""

import math
from pathlib import Path

import numpy as np
from pyspark.sql import DataFrame

from signalyard.plans.inputs import SPARSE_POINTS_CTE, VALID_POINTS_CTE
from tests.support import to_numpy_columns, at, run_sql, write_table

INVALID_FEATURES = [
    None,
    [],
    [1.0] * 9,
    [1.0] * 11,
    [None] * 10,
    [math.nan] * 10,
    [math.inf] * 10,
]
MALFORMED_LINES = [
    None,
    "",
    "# remark",
    "1 0:1",
    "1 3:1 2:1",
    "1 2:1 2:1",
    "1 2:",
    "1\t2:1",
    "1 2:1e3",
]
MALFORMED_LINES += [" +1  2:0 9:1.50 ", "0", "-0 1:-2", "2.5 4:1"]


def _make_point_row(
    point_id,
    features,
    category,
    binary_label,
    class_label,
    real_label,
    lifetime,
    libsvm_line,
):
    treated = None if point_id % 50 == 7 else point_id % 2 == 0
    censor = int(point_id % 5 > 0)
    labels = binary_label, class_label, real_label, lifetime, censor
    return point_id, at(point_id), features, category, treated, *labels, libsvm_line


def write_edge_case_points(table_dir: Path) -> str:
    """Write three clusters of points, followed by invalid and edge-case rows.

    In the clustered rows, f8 is constant and a third share the same feature vector.
    """
    rng, rows = np.random.default_rng(7), []
    for n in range(360):
        class_label = n % 3
        x = (
            rng.normal(size=10).round(2)
            if class_label
            else np.array([0.5, -0.0, -0.5, *[0.0] * 7])
        )
        x[class_label] += 3 * class_label
        x[7:] = (2.0, n % 2, n % 4 - 1) if class_label else (2.0, 0.0, -0.0)
        binary_label = int(x[0] - x[1] + x[2] / 2 + rng.logistic() > 0)
        real_label = 2 * x[0] - x[1] + 1 + rng.normal()
        lifetime = math.exp(x[0] / 2) * rng.weibull(1.5)
        counts = rng.poisson([0.5, 1 + binary_label, 0, 2 - binary_label, 0.2, 1])
        libsvm_line = " ".join(
            [str(binary_label), *(f"{i}:{c}" for i, c in enumerate(counts, 1) if c)]
        )
        category = ["a", "A", "", " a", "～", "\U0001f600", "a", "A", "a"][n % 9]
        rows.append(
            _make_point_row(
                n,
                x.tolist(),
                category,
                binary_label,
                class_label,
                real_label,
                lifetime,
                libsvm_line,
            )
        )
    for features in INVALID_FEATURES:
        rows.append(_make_point_row(len(rows), features, None, 1, 1, 1.0, 1.0, None))
    for libsvm_line in MALFORMED_LINES:
        binary_label, class_label, real_label = [(None, None, None), (2, 7, math.nan)][
            len(rows) % 2
        ]
        rows.append(
            _make_point_row(
                len(rows),
                rows[1][2],
                None,
                binary_label,
                class_label,
                real_label,
                0.0,
                libsvm_line,
            )
        )
    return write_table(table_dir, "labeled_points", rows)


def usable(table_dir: str, condition: str = "true") -> dict[str, np.ndarray]:
    """Return the valid points matching a SQL condition as NumPy columns, ordered by point ID."""
    sql = f"WITH {VALID_POINTS_CTE} FROM usable WHERE {condition} ORDER BY point_id"
    return to_numpy_columns(run_sql(table_dir, sql))


def load_sparse_as_dense(
    table_dir: str, condition: str = "true"
) -> tuple[np.ndarray, np.ndarray]:
    """Load sparse points as a dense feature matrix and a label array, ordered by point ID."""
    sql = f"WITH {SPARSE_POINTS_CTE} FROM sparse WHERE {condition} ORDER BY point_id"
    points = run_sql(table_dir, sql).to_pylist()
    matrix = np.zeros((len(points), points[0]["width"] + 1))
    for row, point in zip(matrix, points):
        row[point["indices"]] = point["entries"]
    return matrix[:, 1:], np.array([point["label"] for point in points])


def collect_sorted_columns(df: DataFrame) -> dict[str, np.ndarray]:
    """Collect a DataFrame as NumPy columns, sorted by its first column."""
    return to_numpy_columns(df.toArrow().sort_by(df.columns[0]))


def area_under_roc(scores: np.ndarray, labels: np.ndarray) -> float:
    """Compute ROC AUC: the fraction of positive-negative pairs ranked correctly (ties count half)."""
    return (
        float(np.sign(scores[labels == 1, None] - scores[labels == 0]).mean() + 1) / 2
    )
