"""Readers of the input tables, each with a declared schema.

Declaring the schema keeps a scan from inferring types from the files and makes a
drifted file fail loudly instead of changing column types downstream.  Every reader
is a plain Parquet scan, so Catalyst prunes columns and pushes filters into it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

CAPTURES = T.StructType([
    T.StructField("capture_id", T.LongType()),
    T.StructField("source", T.StringType()),
    T.StructField("captured_at", T.TimestampType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("html", T.StringType()),
])

PAGE_SOURCES = T.StructType([
    T.StructField("source", T.StringType()),
    T.StructField("url", T.StringType()),
    T.StructField("index_name", T.StringType()),
    T.StructField("tz", T.StringType()),
    T.StructField("footer_rows", T.IntegerType()),
    T.StructField("row_cap", T.IntegerType()),
    T.StructField("string_headers", T.ArrayType(T.StringType())),
    T.StructField("file_prefix", T.StringType()),
])

GRID_FILES = T.StructType([
    T.StructField("file_id", T.LongType()),
    T.StructField("path", T.StringType()),
    T.StructField("written_at", T.TimestampType()),
    T.StructField("body", T.StringType()),
])

LEGACY_OBJECTS = T.StructType([
    T.StructField("object_key", T.StringType()),
    T.StructField("version_id", T.StringType()),
    T.StructField("last_modified", T.TimestampType()),
    T.StructField("row_pos", T.IntegerType()),
    T.StructField("codigo", T.StringType()),
    T.StructField("acao", T.StringType()),
    T.StructField("tipo", T.StringType()),
    T.StructField("qtde_teorica", T.DoubleType()),
    T.StructField("part_pct", T.DoubleType()),
    T.StructField("codigo_noaccent", T.DoubleType()),
])

RUN_LOG = T.StructType([
    T.StructField("run_id", T.StringType()),
    T.StructField("source", T.StringType()),
    T.StructField("scheduled_at", T.TimestampType()),
    T.StructField("started_at", T.TimestampType()),
    T.StructField("ended_at", T.TimestampType()),
    T.StructField("status_code", T.IntegerType()),
    T.StructField("capture_id", T.LongType()),
    T.StructField("body", T.StringType()),
])

SCHEMAS = {
    "captures": CAPTURES,
    "page_sources": PAGE_SOURCES,
    "grid_files": GRID_FILES,
    "legacy_objects": LEGACY_OBJECTS,
    "run_log": RUN_LOG,
}


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` in a folder that holds one ``<name>.parquet`` per table."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Scan table ``name`` under ``root`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


def read_captures(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "captures")


def read_page_sources(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "page_sources")


def read_grid_files(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "grid_files")


def read_legacy_objects(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "legacy_objects")


def read_run_log(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "run_log")
