"""Readers for the input tables, as batch DataFrames or as file streams.

A table is stored as ``<folder>/<name>.parquet`` (a file or a folder of part files). Batch reads
let Parquet push filters and prune columns; stream reads always declare the schema so a restart
never re-infers it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from delaycast.schemas import TABLE_SCHEMAS


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


# Raw text tables whose rows are parsed one by one; they are worth spreading over all cores.
SPREAD_SETTING = "spark.delaycast.spreadInputs"
PARSED_TABLES = ("flight_csv", "weather_csv", "flight_topic", "submissions")


def read_table(spark: SparkSession, folder: str, name: str, spread: bool | None = None) -> DataFrame:
    """Read table ``name`` from ``folder`` with its declared schema when one is known.

    With ``spread``, or ``spark.delaycast.spreadInputs`` set to true in the session, a raw text
    table stored in fewer splits than the session's default parallelism is dealt round-robin over
    that many partitions, so parsing uses every core. That shuffles the raw text: it helps with one
    small file on a laptop and is off by default.
    """
    reader = spark.read
    schema = TABLE_SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    df = reader.parquet(table_path(folder, name))
    if spread is None:
        spread = name in PARSED_TABLES and spark.conf.get(SPREAD_SETTING, "false") == "true"
    if spread:
        df = spread_splits(df)
    return df


def spread_splits(df: DataFrame) -> DataFrame:
    """Round-robin ``df`` over the default parallelism when it has fewer input splits."""
    target = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < target:
        return df.repartition(target)
    return df


def stream_table(spark: SparkSession, folder: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Read table ``name`` as a stream of Parquet files.

    The table is ``<name>.parquet``, a file or a folder of part files, and any later
    ``<name>-<anything>.parquet`` beside it (say ``flight_topic-0002.parquet``), so several tables can
    share one landing folder. New files are processed by the running query, or by the next run from
    the same checkpoint.
    """
    reader = spark.readStream.schema(TABLE_SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(f"{folder.rstrip('/')}/{name}{{,-*}}.parquet")
