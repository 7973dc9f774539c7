"""Helpers to build small tables and to compare results."""

import math
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import UTC, datetime, timedelta
from pathlib import Path
from types import ModuleType

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from signalyard.sources.tables import SCHEMAS

START = datetime(2024, 1, 1, tzinfo=UTC)

# Disable AQE coalescing so small tables span multiple partitions, as large ones would.
MANY_PARTITIONS = {"spark.sql.adaptive.coalescePartitions.enabled": False}


def at(seconds: float) -> datetime:
    """Return the timestamp ``seconds`` after ``START``, which falls on an hour boundary."""
    return START + timedelta(seconds=seconds)


def write_parquet(path: Path, schema: str, rows: list[tuple]) -> None:
    """Write rows to one Parquet file. Requires an active SparkSession to parse the DDL schema."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(
            [dict(zip(arrow_schema.names, r)) for r in rows], arrow_schema
        ),
        path,
    )


def write_table(
    table_dir: Path, name: str, rows: list[tuple], schema: str | None = None
) -> str:
    """Write a query input table as Parquet and return the directory containing it."""
    write_parquet(table_dir / f"{name}.parquet", schema or SCHEMAS[name], rows)
    return str(table_dir)


def number_lines(lines: list[str]) -> list[tuple[int, str]]:
    """Return (line number, text) rows, numbered from 1."""
    return list(enumerate(lines, start=1))


def _normalize_value(value):
    if isinstance(value, datetime):
        return (
            value.replace(tzinfo=UTC) if value.tzinfo is None else value.astimezone(UTC)
        )
    if isinstance(value, list):
        return tuple(map(_normalize_value, value))
    return value


def _sort_key(value):
    if isinstance(value, tuple):
        return 2, tuple(map(_sort_key, value))
    if isinstance(value, float):
        return (1, 0) if math.isnan(value) else (2, round(value, 6))
    return (0, 0) if value is None else (2, value)


def _sorted_rows(table: pa.Table) -> list[tuple]:
    columns = [map(_normalize_value, column.to_pylist()) for column in table.columns]
    return sorted(zip(*columns), key=_sort_key)


def collect_rows(df: DataFrame) -> list[tuple]:
    """Collect a DataFrame as sorted tuples, converting lists to tuples and timestamps to UTC."""
    return _sorted_rows(df.toArrow())


def to_numpy_columns(table: pa.Table) -> dict[str, np.ndarray]:
    """Convert each column to a NumPy array; columns of equal-length lists become 2D arrays."""
    return {name: np.array(values) for name, values in table.to_pydict().items()}


def _is_close(left, right) -> bool:
    if isinstance(left, tuple) and isinstance(right, tuple):
        return len(left) == len(right) and all(map(_is_close, left, right))
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right


def assert_same_rows(actual: list[tuple], expected: list[tuple]) -> None:
    """Assert that two lists of rows match within floating-point tolerance, ignoring order."""
    for actual_row, expected_row in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key)
    ):
        assert _is_close(actual_row, expected_row), f"{actual_row} != {expected_row}"
    assert len(actual) == len(expected)


def run_sql(table_dir: str, sql: str) -> pa.Table:
    """Run SQL in DuckDB with each Parquet table in the directory registered as a view."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for path in Path(table_dir).glob("*.parquet"):
            file_pattern = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS SELECT * FROM '{file_pattern}'"
            )
        return connection.sql(sql).to_arrow_table()


def assert_matches_sql(result_df: DataFrame, table_dir: str, sql: str) -> None:
    """Assert that a DataFrame has the same columns and rows as the reference SQL result."""
    expected = run_sql(table_dir, sql)
    assert result_df.columns == expected.column_names
    assert_same_rows(collect_rows(result_df), _sorted_rows(expected))


def parametrize_sql_queries(module: ModuleType):
    """Parametrize a test over the module's queries that have a ``NAME_SQL`` constant."""
    constants = [
        name for name in vars(module) if name.endswith("_SQL") and name[0] != "_"
    ]
    names = [
        name for name in (c[:-4].lower() for c in constants) if hasattr(module, name)
    ]
    pairs = [
        (getattr(module, name), getattr(module, f"{name.upper()}_SQL"))
        for name in names
    ]
    return pytest.mark.parametrize(("query", "sql"), pairs, ids=names)


def executed_plan(df: DataFrame) -> str:
    """Return the physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def finished_tasks(spark: SparkSession) -> Iterator[list]:
    """Yield a list that is populated on exit with the metrics of every task run in the block."""
    sc = spark.sparkContext
    job_tag = uuid.uuid4().hex
    metrics = []
    sc.addJobTag(job_tag)
    try:
        yield metrics
    finally:
        sc.removeJobTag(job_tag)
    jvm_sc, tracker = sc._jsc.sc(), sc.statusTracker()
    jvm_sc.listenerBus().waitUntilEmpty()
    job_ids = jvm_sc.statusTracker().getJobIdsForTag(job_tag)
    for stage_id in {
        stage_id
        for job_id in job_ids
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }:
        tasks = jvm_sc.statusStore().taskList(stage_id, 0, 2**31 - 1)
        metrics += [tasks.apply(i).taskMetrics().get() for i in range(tasks.size())]


def rows_written_between(before_df: DataFrame, after_df: DataFrame) -> list[tuple]:
    """Return the rows in files added between two reads, asserting that none already existed."""
    read_parquet = after_df.sparkSession.read.parquet
    existing_files = set(before_df.inputFiles())
    new_rows = collect_rows(read_parquet(*set(after_df.inputFiles()) - existing_files))
    assert set(new_rows).isdisjoint(collect_rows(read_parquet(*existing_files)))
    return new_rows
