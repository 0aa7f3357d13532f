"""Declared schemas of the input tables and typed readers.

Tables are read with their declared types (never inferred). Parquet is the
default format; header CSV, as written by older exports, is also accepted.
A job reads only the columns it needs so the scan prunes the rest.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

ACTIVITY_LOGS = T.StructType(
    [
        T.StructField("Student_ID", T.StringType()),
        T.StructField("Timestamp", T.TimestampNTZType()),
        T.StructField("Session_ID", T.StringType()),
        T.StructField("Action_Type", T.StringType()),
        T.StructField("Subject", T.StringType()),
        T.StructField("Duration_Seconds", T.LongType()),
        T.StructField("Archetype", T.StringType()),
    ]
)

DEMOGRAPHICS = T.StructType(
    [
        T.StructField("Student_ID", T.StringType()),
        T.StructField("Grade_Level", T.StringType()),
        T.StructField("School_ID", T.StringType()),
        T.StructField("State", T.StringType()),
        T.StructField("Enrollment_Start", T.DateType()),
        T.StructField("Enrollment_End", T.DateType()),
        T.StructField("Withdrawn", T.BooleanType()),
        T.StructField("At_Risk_Status", T.StringType()),
        T.StructField("IEP_Status", T.BooleanType()),
        T.StructField("Enrollment_Reason", T.StringType()),
        T.StructField("Subjects", T.StringType()),
    ]
)

ACADEMIC_OUTCOMES = T.StructType(
    [
        T.StructField("Student_ID", T.StringType()),
        T.StructField("Subject", T.StringType()),
        T.StructField("Final_Grade", T.LongType()),
        T.StructField("Assignment_Average", T.LongType()),
        T.StructField("Quiz_Average", T.LongType()),
        T.StructField("Standardized_Test_Score", T.LongType()),
        T.StructField("Course_Completion_Percentage", T.LongType()),
        T.StructField("Pass_Fail", T.StringType()),
    ]
)

INTERACTION_METADATA = T.StructType(
    [
        T.StructField("Interaction_ID", T.LongType()),
        T.StructField("Student_ID", T.StringType()),
        T.StructField("Interaction_Type", T.StringType()),
        T.StructField("Timestamp", T.TimestampNTZType()),
    ]
)

SCHOOLS = T.StructType(
    [
        T.StructField("School_ID", T.StringType()),
        T.StructField("State", T.StringType()),
        T.StructField("School_Name", T.StringType()),
        T.StructField("Opened_Year", T.LongType()),
    ]
)

HOLIDAYS = T.StructType(
    [
        T.StructField("Holiday_Date", T.DateType()),
        T.StructField("Holiday_Name", T.StringType()),
    ]
)

SCHEMAS: dict[str, T.StructType] = {
    "activity_logs": ACTIVITY_LOGS,
    "prior_activity_logs": ACTIVITY_LOGS,
    "prior_academic_outcomes": ACADEMIC_OUTCOMES,
    "demographics": DEMOGRAPHICS,
    "academic_outcomes": ACADEMIC_OUTCOMES,
    "interaction_metadata": INTERACTION_METADATA,
    "schools": SCHOOLS,
    "holidays": HOLIDAYS,
}

# Columns without which a table cannot be used at all.
REQUIRED: dict[str, tuple[str, ...]] = {
    "activity_logs": ("Student_ID", "Timestamp", "Session_ID", "Action_Type"),
    "demographics": ("Student_ID",),
    "academic_outcomes": ("Student_ID", "Subject", "Final_Grade", "Pass_Fail"),
}


class MissingColumnsError(ValueError):
    """A table lacks columns that a job requires."""


def require_columns(df: DataFrame, required: Iterable[str], table: str = "table") -> DataFrame:
    missing = [c for c in required if c not in df.columns]
    if missing:
        raise MissingColumnsError(f"{table} is missing required columns: {', '.join(missing)}")
    return df


def table_path(data_dir: str, name: str, fmt: str = "parquet") -> str:
    return os.path.join(data_dir, f"{name}.{fmt}")


def load_columns(
    spark: SparkSession, path: str, schema: T.StructType, required: Iterable[str], fmt: str = "parquet"
) -> DataFrame:
    """The columns of ``schema`` that the file has, found by name and cast to their declared types.

    Fails when one of ``required`` is missing. CSV columns are found by their
    header; a CSV value that does not fit its type becomes null.
    """
    df = spark.read.option("header", True).csv(path) if fmt == "csv" else spark.read.format(fmt).load(path)
    require_columns(df, required, path)
    fields = [f for f in schema.fields if f.name in df.columns]
    if fmt == "csv":
        return df.select(*[F.col(f.name).try_cast(f.dataType).alias(f.name) for f in fields])
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in fields])


def read_path(
    spark: SparkSession,
    path: str,
    schema: T.StructType,
    columns: Sequence[str] | None = None,
    fmt: str = "parquet",
) -> DataFrame:
    """Read one table with declared types; optionally only some columns."""
    wanted = list(columns) if columns is not None else schema.names
    return load_columns(spark, path, schema, wanted, fmt).select(*wanted)


def read_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    columns: Sequence[str] | None = None,
    fmt: str = "parquet",
) -> DataFrame:
    """Read table ``name`` from ``data_dir`` (``<data_dir>/<name>.<fmt>``)."""
    return read_path(spark, table_path(data_dir, name, fmt), SCHEMAS[name], columns, fmt)


def read_event_log(
    spark: SparkSession,
    data_dir: str,
    columns: Sequence[str] | None = None,
    fmt: str = "parquet",
) -> DataFrame:
    """Read the activity log; fails when an entity, time, session or action column is missing."""
    df = read_table(spark, data_dir, "activity_logs", columns, fmt)
    if columns is None:
        require_columns(df, REQUIRED["activity_logs"], "activity_logs")
    return df
