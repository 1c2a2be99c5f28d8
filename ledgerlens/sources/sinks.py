"""Table sinks: idempotent appends and CSV / JSON exports."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.utils import AnalysisException

from ..operators._scope import null_safe_join
from ..session import job_dir


OPEN_FILES_CONF = "spark.sql.maxConcurrentOutputFileWriters"
OPEN_FILES_PER_TASK = 100
"""Folders that a task writes to at once in :func:`unsorted_writes`."""


def read_if_exists(
    spark: SparkSession, path: str, fmt: str = "parquet", schema: StructType | None = None
) -> DataFrame | None:
    """The table at ``path``, or None when the path is missing; any other failure is raised.

    With a ``schema`` a table without files, left by a write of no rows, reads as empty.
    """
    reader = spark.read.format(fmt)
    try:
        return (reader.schema(schema) if schema else reader).load(path)
    except AnalysisException as e:
        if e.getCondition() == "PATH_NOT_FOUND":
            return None
        raise


def store_table(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to the shared folder and read it back, for results that several steps use."""
    path = job_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def clustered(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Rows brought together by ``columns`` before a partitioned write, so that each folder gets few files.

    Spark splits large groups and merges small ones, so a busy month is still written by many tasks.
    """
    return df.hint("rebalance", *[F.col(c) for c in columns])


@contextmanager
def unsorted_writes(spark: SparkSession) -> Iterator[None]:
    """Partitioned writes started in this block keep a file open per folder instead of sorting their rows.

    A task that reads many rows would spill them all to sort them by folder. Only the rows of
    folders beyond the first ``OPEN_FILES_PER_TASK`` of a task are still sorted.
    """
    before = spark.conf.get(OPEN_FILES_CONF, None)
    spark.conf.set(OPEN_FILES_CONF, OPEN_FILES_PER_TASK)
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(OPEN_FILES_CONF)
        else:
            spark.conf.set(OPEN_FILES_CONF, before)


def append_new(
    spark: SparkSession,
    df: DataFrame,
    path: str,
    keys: Sequence[str],
    *,
    partition_by: Sequence[str] = (),
) -> None:
    """Append the rows of ``df`` whose ``keys`` are not yet in the table at ``path``.

    Rerunning with the same input therefore adds no rows. Keys compare null-safe.
    """
    existing = read_if_exists(spark, path, schema=df.schema)
    fresh = df if existing is None else null_safe_join(df, existing.select(*keys), list(keys), "left_anti")
    if partition_by:
        clustered(fresh, partition_by).write.mode("append").partitionBy(*partition_by).parquet(path)
    else:
        fresh.write.mode("append").parquet(path)


def write_csv(df: DataFrame, path: str, *, single_file: bool = False) -> None:
    """Header CSV with ISO dates and empty fields for null; text is kept as is.

    The target folder must not exist yet: nothing already there is replaced.

    Spark's writer trims surrounding spaces by default, which would alter padded
    names, so trimming is switched off.

    ``single_file`` writes one part file (for small extracts); a sorted DataFrame
    keeps its order across part files, which Spark names in order.
    """
    out = df.coalesce(1) if single_file else df
    (
        out.write.option("header", True)
        .option("dateFormat", "yyyy-MM-dd")
        .option("timestampFormat", "yyyy-MM-dd HH:mm:ss.SSSSSS")
        .option("nullValue", "")
        .option("emptyValue", "")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )
