"""The flight store: daily flight files loaded once into a clean table by day.

Each load reads only files that the store does not have, writes their records by day and their
rejected lines aside, and lists the files last. A load that failed half-way is not listed: readers
ignore its rows and the next load takes its files again.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from delaycast.schemas import FLIGHT_COLUMNS, FLIGHT_FIELDS
from delaycast.session import join_path, run_folder
from delaycast.sources.lines import SCAN_FLIGHTS_SQL, accepted_rows, scan_flights
from delaycast.sources.tables import read_table

_TYPES = {"int": "INT", "str": "STRING", "double": "DOUBLE"}
_RECORDS = ("first_line_id BIGINT, copies BIGINT, load STRING, "
            + ", ".join(f"{name} {_TYPES[kind]}" for name, kind in FLIGHT_FIELDS))
_FILES = "file_name STRING, load STRING"


def _loaded_files(spark: SparkSession, store: str) -> DataFrame:
    path = join_path(store, "files")
    spark.createDataFrame([], _FILES).write.mode("append").parquet(path)
    return spark.read.schema(_FILES).parquet(path)


def _records(accepted: DataFrame) -> DataFrame:
    return accepted.groupBy(*FLIGHT_COLUMNS).agg(
        F.min("line_id").alias("first_line_id"), F.count(F.lit(1)).alias("copies"))


def stored_flights(spark: SparkSession, store: str) -> DataFrame:
    """The distinct flight records of a store, with their first line and number of copies."""
    records = spark.read.schema(_RECORDS).parquet(join_path(store, "flights"))
    complete = _loaded_files(spark, store).select("load").distinct()
    return records.join(complete, "load", "left_semi").groupBy(*FLIGHT_COLUMNS).agg(
        F.min("first_line_id").alias("first_line_id"), F.sum("copies").alias("copies")).select(
        "first_line_id", "copies", *FLIGHT_COLUMNS)


def load_flights(spark: SparkSession, folder: str, store: str | None = None) -> DataFrame:
    """Load the files of ``flight_csv`` that ``store`` lacks and return all its flights.

    Lines are the same record when all 17 typed columns are equal, in whatever file they stand.
    Loading the same files again changes nothing.
    """
    store = store or run_folder(spark, "flight-store")
    load = f"load-{uuid.uuid4().hex[:12]}"
    raw = read_table(spark, folder, "flight_csv").join(
        _loaded_files(spark, store).select("file_name"), "file_name", "left_anti")
    scanned = scan_flights(raw, keep=("file_name", "line"))
    (_records(accepted_rows(scanned)).withColumn("load", F.lit(load)).repartition("day_of_month", "origin")
     .write.mode("append").partitionBy("day_of_month", "load").parquet(join_path(store, "flights")))
    (scanned.filter("NOT accepted").select("line_id", "file_name", "line", "reject_reason")
     .write.parquet(join_path(store, "rejected", load)))
    (raw.select("file_name").distinct().withColumn("load", F.lit(load))
     .write.mode("append").parquet(join_path(store, "files")))
    return stored_flights(spark, store)


# DuckDB statement of the same result, used by the tests; it reads the raw flight_csv table.
LOAD_FLIGHTS_SQL = f"""
SELECT min(line_id) AS first_line_id, count(*) AS copies, {", ".join(FLIGHT_COLUMNS)}
FROM ({SCAN_FLIGHTS_SQL}) WHERE accepted GROUP BY {", ".join(FLIGHT_COLUMNS)}
"""
