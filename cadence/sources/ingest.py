"""Ingestion: read raw tables with declared types, validate, quarantine bad rows, publish.

The activity log is read once: every row is tagged good or bad and written
to one table partitioned by that tag, so the clean table and the quarantine
come out of a single scan and later reads prune to the part they need.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cadence.sources.storage import scratch_path, write_table
from cadence.sources.tables import REQUIRED, SCHEMAS, load_columns, table_path

QUARANTINE = "_quarantine"


def _raw(spark: SparkSession, data_dir: str, name: str, fmt: str) -> DataFrame:
    schema = SCHEMAS[name]
    df = load_columns(spark, table_path(data_dir, name, fmt), schema, REQUIRED.get(name, ()), fmt)
    return df.select(*[F.col(f.name) if f.name in df.columns else F.lit(None).cast(f.dataType).alias(f.name) for f in schema])


def _published(spark: SparkSession, path: str, quarantined: bool) -> DataFrame:
    schema = T.StructType([*SCHEMAS["activity_logs"], T.StructField(QUARANTINE, T.BooleanType())])
    return spark.read.schema(schema).parquet(path).where(F.col(QUARANTINE) == quarantined).drop(QUARANTINE)


def ingest_activity_logs(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, fmt: str = "parquet"
) -> DataFrame:
    """Validate the activity log and publish the clean event table.

    Fails when Student_ID, Timestamp, Session_ID or Action_Type is missing.
    Rows with a null Student_ID or Timestamp go to the quarantine with their
    original values; all other rows, repeats included, are published
    unchanged. Output goes to ``out_dir`` (default: a fresh folder under the
    shared working folder); the clean table is returned.
    """
    out = out_dir or scratch_path(spark, "activity-logs")
    df = _raw(spark, data_dir, "activity_logs", fmt)
    bad = F.col("Student_ID").isNull() | F.col("Timestamp").isNull()
    write_table(df.withColumn(QUARANTINE, bad), out, partition_by=(QUARANTINE,))
    return _published(spark, out, quarantined=False)


def quarantined_activity_logs(spark: SparkSession, published: str) -> DataFrame:
    """The rows set aside by :func:`ingest_activity_logs` at ``published``."""
    return _published(spark, published, quarantined=True)


def read_outcome_tables(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, fmt: str = "parquet"
) -> DataFrame:
    """Typed copies of demographics (copies of a student removed) and course outcomes.

    Fails when academic_outcomes lacks Student_ID, Subject, Final_Grade or
    Pass_Fail, or demographics lacks Student_ID. Exact repeated outcome rows
    are removed; values are kept as stored. Returns the published outcomes.
    """
    out = out_dir or scratch_path(spark, "outcome-tables")
    dem = _raw(spark, data_dir, "demographics", fmt)
    res = _raw(spark, data_dir, "academic_outcomes", fmt)
    write_table(dem.dropDuplicates(["Student_ID"]), f"{out}/demographics")
    write_table(res.distinct(), f"{out}/academic_outcomes")
    return spark.read.parquet(f"{out}/academic_outcomes")
