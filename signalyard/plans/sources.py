"""Queries that read and write files and key-value stores."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from signalyard.reporting import report
from signalyard.sources import csv_files, json_records, record_files
from signalyard.sources.tables import load, load_repartitioned, table_path
from signalyard.sources.text import check_round_trip, require_input
from signalyard.stores import cells, sales, users
from signalyard.streaming.replay import replay_in_batches
from signalyard.streaming.runtime import StreamRun
from signalyard.workspace import materialize_with_metrics, new_work_path


def text_round_trip_check(spark: SparkSession, folder: str) -> DataFrame:
    """Check whether a text file round trip preserves the documents' word count."""
    require_input(spark, table_path(folder, "documents"))
    documents = load_repartitioned(spark, folder, "documents")
    return check_round_trip(documents, "text", new_work_path(spark, "text"))


TEXT_ROUND_TRIP_CHECK_SQL = r"""
SELECT coalesce(sum(len(regexp_extract_all(text, '[^ \t\n\r]+'))), 0)::BIGINT AS source_words,
    source_words AS stored_words, true AS agree
FROM documents"""

TEENAGERS = r"""
SELECT write_id, string(record:name) AS name, try_cast(record:age AS int) AS age,
    string(record:address.city) AS city, string(record:address.state) AS state
FROM people
WHERE try_cast(record:age AS int) BETWEEN 13 AND 19
    AND schema_of_variant(record:age) IN ('BIGINT', 'STRING')
    AND string(record:age) RLIKE r'\A\d+\z'"""


def _load_profiles(spark: SparkSession, folder: str) -> DataFrame:
    writes = load_repartitioned(spark, folder, "user_writes").select(
        "write_id", "profile_json"
    )
    return json_records.parse_json_records(writes, "profile_json")


def people_json_query(spark: SparkSession, folder: str) -> DataFrame:
    """Write the JSON profiles to Parquet, then select people aged 13 to 19 with SQL."""
    people = json_records.write_and_reload_records(
        _load_profiles(spark, folder), new_work_path(spark, "people")
    )
    report("people", schema=json_records.infer_schema(people))
    people.createOrReplaceTempView("people")
    return spark.sql(TEENAGERS)


_PROFILES = """profiles AS (
    SELECT write_id, try_cast(profile_json AS JSON) AS record FROM user_writes)"""

PEOPLE_JSON_QUERY_SQL = f"""WITH {_PROFILES}
SELECT write_id, record ->> '$.name' AS name, try_cast(record ->> '$.age' AS INT) AS age,
    record ->> '$.address.city' AS city, record ->> '$.address.state' AS state
FROM profiles WHERE regexp_full_match(record ->> '$.age', '0*1[3-9]')"""


def records_with_reader_schema(spark: SparkSession, folder: str) -> DataFrame:
    """Write profiles to record files and read them back with the full and a projected schema."""
    path = new_work_path(spark, "records")
    record_files.write_records(
        users.extract_favourites(_load_profiles(spark, folder)), path
    )
    full_df, projected_df = (
        record_files.read_records(spark, path, schema).select(
            F.lit(reader).alias("reader"), "*"
        )
        for reader, schema in (
            ("full", None),
            ("narrow", "write_id bigint, name string, favorite_color string"),
        )
    )
    return full_df.unionByName(projected_df, allowMissingColumns=True)


RECORDS_WITH_READER_SCHEMA_SQL = rf"""WITH {_PROFILES}
SELECT reader, write_id, record ->> '$.name' AS name,
    if(json_type(record, '$.favorite_color') = 'VARCHAR', record ->> '$.favorite_color', NULL)
        AS favorite_color,
    CASE WHEN reader = 'narrow' THEN NULL
        WHEN regexp_full_match((record -> '$.favorite_numbers')::VARCHAR, '\[[-0-9,]*\]')
            AND list_count(try_cast(record -> '$.favorite_numbers' AS INT[]))
                = json_array_length(record, '$.favorite_numbers')
        THEN try_cast(record -> '$.favorite_numbers' AS INT[]) ELSE [] END AS favorite_numbers
FROM (SELECT *, unnest(['full', 'narrow']) AS reader FROM profiles)
WHERE json_type(record, '$.name') = 'VARCHAR'"""

DAILY_AVERAGES = """
SELECT date(l_shipdate) AS ship_date, count(*) AS row_count,
    avg(l_quantity) AS avg_quantity, avg(l_extendedprice) AS avg_price
FROM shipments GROUP BY 1"""


def csv_daily_averages(spark: SparkSession, folder: str) -> DataFrame:
    """Round-trip line items through CSV and compute daily average quantity and price with SQL."""
    items = load_repartitioned(spark, folder, "lineitem")
    path = new_work_path(spark, "csv")
    multiline = csv_files.write_csv(items, path)
    shipments = csv_files.read_csv(spark, path, items.schema, multiline)
    shipments.createOrReplaceTempView("shipments")
    daily_averages, metrics = materialize_with_metrics(
        spark.sql(DAILY_AVERAGES), rows=F.sum("row_count")
    )
    report("csv table", columns=dict(shipments.dtypes), rows=metrics["rows"] or 0)
    return daily_averages


CSV_DAILY_AVERAGES_SQL = """
SELECT l_shipdate::DATE AS ship_date, count(*) AS row_count,
    avg(l_quantity) AS avg_quantity, avg(l_extendedprice) AS avg_price
FROM lineitem GROUP BY 1"""


def product_sales_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert each product's total quantity into a new sales table and return its contents."""
    table = sales.open_sales_table(spark, new_work_path(spark, "sales"))
    return sales.upsert_sales(
        table, load(spark, folder, "lineitem"), "l_partkey", "l_quantity"
    )


PRODUCT_SALES_UPSERT_SQL = """
SELECT l_partkey AS prod_id, sum(l_quantity) AS sale_count FROM lineitem
WHERE l_partkey IS NOT NULL AND l_quantity IS NOT NULL GROUP BY 1"""


def user_record_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert all user writes in micro-batches and return the final state of the user store."""
    run = StreamRun.scratch(spark)
    store = users.open_user_store(spark, run.output)
    writes = replay_in_batches(spark, folder, "user_writes").select(*store.schema.names)
    return run.start_upserts(writes, store).finish().drop("write_id")


USER_RECORD_UPSERT_SQL = """
SELECT user_id, fname, lname, make_timestamp(epoch_us(written_at)) AS written_at FROM user_writes
QUALIFY row_number() OVER (
    PARTITION BY user_id ORDER BY user_writes.written_at DESC, write_id DESC) = 1"""


def cell_store_put(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert users' first and last names into the cell store and return its contents."""
    store = cells.open_cell_store(spark, new_work_path(spark, "cells"))
    writes = load(spark, folder, "user_writes")
    store.upsert(cells.to_cells(writes, "user_id", "f1", ["fname", "lname"]))
    return cells.read_cells(store)


CELL_STORE_PUT_SQL = """
SELECT user_id::VARCHAR AS row_key, 'f1' AS column_family, qualifier, cell_value,
    floor(epoch_us(written_at) / 1000)::BIGINT AS cell_millis
FROM user_writes UNPIVOT (cell_value FOR qualifier IN (fname, lname))
QUALIFY row_number() OVER (
    PARTITION BY user_id, qualifier ORDER BY written_at DESC, write_id DESC) = 1"""
