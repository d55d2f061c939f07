"""Stored tables that are replaced or extended as a whole.

Each write goes to a folder of its own and is listed in the table's log as the last step. Readers open
listed folders only: they see the table as it was before a write or after it, never a part, and a
failed write stays invisible. A write of a named batch that is already listed does nothing, so a job
that runs again after a stop adds no rows twice. Folders of earlier versions stay until the storage's
own retention removes them. A table has one writer at a time.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from delaycast.session import join_path

_LOG = "folder STRING, replaces BOOLEAN, written_at TIMESTAMP, batch STRING"


def read_existing(spark: SparkSession, schema, *paths: str, **options: str) -> DataFrame:
    """The Parquet rows at ``paths``, or no rows where nothing has been written yet."""
    try:
        return spark.read.schema(schema).options(**options).parquet(*paths)
    except AnalysisException as err:
        if err.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def _log(path: str) -> str:
    return join_path(path, "log")


def _write(df: DataFrame, path: str, batch: str, replaces: bool, fmt: str,
           partition_by: tuple[str, ...]) -> None:
    folder = f"write={uuid.uuid4().hex}"
    df.write.format(fmt).partitionBy(*partition_by).save(join_path(path, folder))
    entry = df.sparkSession.range(1).select(
        F.lit(folder).alias("folder"), F.lit(replaces).alias("replaces"),
        F.current_timestamp().alias("written_at"))
    entry.write.mode("append").parquet(join_path(_log(path), f"batch={batch}"))


def replace(df: DataFrame, path: str, fmt: str = "parquet", partition_by: tuple[str, ...] = ()) -> None:
    """Make ``df`` the content of the table at ``path``."""
    _write(df, path, f"version-{uuid.uuid4().hex}", True, fmt, partition_by)


def append(df: DataFrame, path: str, batch: str, fmt: str = "parquet",
           partition_by: tuple[str, ...] = ()) -> bool:
    """Add ``df`` to the table at ``path``, unless it has the rows of ``batch`` already."""
    entries = read_existing(df.sparkSession, _LOG.rpartition(",")[0], join_path(_log(path), f"batch={batch}"))
    if not entries.isEmpty():
        return False
    _write(df, path, batch, False, fmt, partition_by)
    return True


def batches(spark: SparkSession, path: str) -> list[str]:
    """The batches listed for the table, in the order in which they were written."""
    entries = read_existing(spark, _LOG, _log(path)).orderBy("written_at", "folder")
    return [r["batch"] for r in entries.select("batch").collect()]


def folders(spark: SparkSession, path: str, batch: str | None = None) -> list[str]:
    """The folders that make up the table now; one per write since it was last replaced."""
    current: list[str] = []
    entries = read_existing(spark, _LOG, _log(path))
    if batch is not None:
        entries = entries.filter(F.col("batch") == batch)
    for entry in entries.orderBy("written_at", "folder").collect():
        current = [*([] if entry["replaces"] else current), join_path(path, entry["folder"])]
    return current


def read(spark: SparkSession, path: str, schema, batch: str | None = None) -> DataFrame:
    """The table's rows now, or those of one batch; an unwritten table has none."""
    paths = folders(spark, path, batch)
    if not paths:
        return spark.createDataFrame([], schema)
    # The folders share one root, so each may have partition folders of its own.
    return spark.read.schema(schema).option("basePath", path).parquet(*paths).drop("write")
