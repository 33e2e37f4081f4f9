"""Reading the input tables of a data folder, as batch or as a stream, and
writing the tables that later steps read."""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadenza.schemas import TABLE_SCHEMAS


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one input table with its explicit schema (no inference)."""
    reader = spark.read
    schema = TABLE_SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(data_dir, name))


def qualified(spark: SparkSession, path: str):
    """The file system of a path and the path in full, with its scheme."""
    found = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    system = found.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return system, system.makeQualified(found).toString()


def files_state(spark: SparkSession, data_dir: str, names: Sequence[str]) -> tuple[str, int]:
    """A digest of the files behind some input tables, by path, size and time of
    change, and their bytes.  The files are listed, not read."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(
        [table_path(data_dir, name) for name in names]).select("path", "modificationTime", "length")
    row = files.agg(F.count(F.lit(1)), F.sum(F.xxhash64("path", "modificationTime", "length")
                                             .cast("decimal(20,0)")), F.sum("length")).first()
    return f"{row[0]}-{row[1]}", row[2] or 0


def is_folder(spark: SparkSession, path: str) -> bool:
    system, full = qualified(spark, path)
    found = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(full)
    return system.exists(found) and system.getFileStatus(found).isDirectory()


def write_table(df: DataFrame, path: str, mode: str = "errorifexists",
                partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as Parquet to a new folder and return the table read
    back, which also cuts the lineage of everything computed before it.
    An existing folder is an error, never silently replaced."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)


def read_table_stream(spark: SparkSession, data_dir: str, name: str,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Read one input table as a file stream with its explicit schema.

    A table stored as a folder is watched itself.  A table in one file is
    selected in its data folder by name; later ``<name>-<part>.parquet`` files
    are picked up as they land.
    """
    reader = spark.readStream.schema(TABLE_SCHEMAS[name])
    path = table_path(data_dir, name)
    if is_folder(spark, path):
        data_dir = path
    else:
        reader = reader.option("pathGlobFilter", f"{name}{{,-*}}.parquet")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(data_dir)


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """Raw text files as one ``line`` row per line of text, the input shape
    of the line parsers; a folder or glob reads many files in parallel."""
    return spark.read.text(path).withColumnRenamed("value", "line")
