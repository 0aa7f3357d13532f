"""Writers and the shared working folder.

Intermediate results that must survive the loss of an executor are written
under the cluster's shared checkpoint folder (``spark.checkpoint.dir``), never
to a machine-local temporary folder.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, as configured for the session."""
    d = spark.sparkContext.getCheckpointDir()
    if not d:
        d = spark.conf.get("spark.checkpoint.dir", None)
        if not d:
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a folder shared by all executors"
            )
        spark.sparkContext.setCheckpointDir(d)
    return d


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique path under the shared folder for one job's intermediate output."""
    return f"{shared_dir(spark).rstrip('/')}/cadence-{name}-{uuid.uuid4().hex}"


def stage(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once as Parquet under the shared folder and read it back.

    Cuts the lineage like a reliable checkpoint, but computes ``df`` a single
    time, keeps nothing in executor memory, and the copy is columnar, so later
    readers scan only the columns they use. Used for results that several
    later steps read (fitted labels, held-out scores, model inputs).
    """
    spark = df.sparkSession
    path = scratch_path(spark, name)
    df.write.parquet(path)
    return spark.read.parquet(path)


def write_table(
    df: DataFrame,
    path: str,
    fmt: str = "parquet",
    partition_by: Sequence[str] = (),
    mode: str = "errorifexists",
) -> str:
    """Write a result table; CSV gets a header so it opens in any spreadsheet. A folder in use is never replaced."""
    w = df.write.mode(mode).format(fmt)
    if fmt == "csv":
        w = w.option("header", True)
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.save(path)
    return path


def read_if_there(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet table at ``path``, or None if nothing has been written there."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise


def publish(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Make ``df`` the current version of the table at ``path`` and return it as :func:`published` does.

    The rows go to a new folder in ``path/versions``; only when all are written
    does a line in ``path/published`` name it, so readers see the old version or
    the new one and never a part. Earlier versions stay for jobs that still read
    them; remove them by your own retention rule.
    """
    spark = df.sparkSession
    before = read_if_there(spark, f"{path}/published")
    number = 1 + (before.agg({"number": "max"}).first()[0] if before is not None else 0)
    folder = f"{number}-{uuid.uuid4().hex}"
    write_table(df, f"{path}/versions/{folder}", partition_by=partition_by)
    line = spark.createDataFrame([(number, folder, df.schema.json())], "number bigint, folder string, schema string")
    write_table(line.coalesce(1), f"{path}/published", mode="append")
    return published(spark, path)


def published(spark: SparkSession, path: str) -> DataFrame | None:
    """The current version of the table at ``path``; None if none has been published there."""
    lines = read_if_there(spark, f"{path}/published")
    if lines is None:
        return None
    last = lines.orderBy("number", "folder", ascending=False).first()
    schema = StructType.fromJson(json.loads(last["schema"]))
    return spark.read.schema(schema).parquet(f"{path}/versions/{last['folder']}").select(*schema.names)
