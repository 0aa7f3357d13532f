"""Keep the weekly feature table current while log files arrive.

Design (Structured Streaming, ``foreachBatch``):

* The source is a folder of log files read as a file stream; the stream's
  checkpoint records which files were consumed, so a restart resumes where
  it stopped.
* Each micro-batch is reduced to mergeable partial aggregates: one row per
  (entity, week) with counts and a bit mask of weekdays, and one bare row per
  session. Keeping the session as a key (rather than a set of sessions per week)
  means no group is ever gathered into one value, however many sessions an
  account has, and no task holds all counts of every session.
* The table lies in buckets, one per week and share of the entities. A batch
  merges its partials with the buckets they fall in and writes new versions of
  those; all others stay as they are. The cost of a batch follows the buckets it
  touches, and a late event rewrites its own old week only.
* When a batch is written, one line in ``commits`` names its buckets. Readers take
  the last version of each bucket, so they never merge the past, and a batch that
  is replayed after a failure is applied once.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cadence.config import DEFAULT_ROLES, TIME_BIN_NAMES, TIME_PREFIX, LogRoles, action_columns
from cadence.functions import event_date, hour_of, week_start, weekday_bit
from cadence.operators.features import action_count_columns, clean_events, time_count_columns
from cadence.sources.storage import read_if_there, scratch_path, stage
from cadence.sources.tables import ACTIVITY_LOGS

WEEK = "week_start"


def _count_columns(roles: LogRoles) -> list[str]:
    return action_columns(roles.actions) + [TIME_PREFIX + b for b in TIME_BIN_NAMES] + ["total_actions"]


def _with_sessions(counts: DataFrame, rows: DataFrame, keys: list[str]) -> DataFrame:
    """``counts`` per ``keys`` (their session is null), and a row without counts for each session in ``rows``."""
    sessions = rows.where(F.col("_session").isNotNull()).select(*keys, "_session").distinct()
    return counts.withColumn("_session", F.lit(None).cast("string")).unionByName(sessions, allowMissingColumns=True)


def batch_partials(events: DataFrame, roles: LogRoles = DEFAULT_ROLES) -> DataFrame:
    """Mergeable weekly partial aggregates of one batch of events."""
    keys = [roles.entity, WEEK]
    ev = clean_events(events, roles).withColumn(WEEK, week_start(roles.time)).withColumn("_session", F.col(roles.session))
    counts = ev.groupBy(*keys).agg(
        *action_count_columns(roles),
        *time_count_columns(hour_of(roles.time)),
        F.count(F.lit(1)).alias("total_actions"),
        F.bit_or(weekday_bit(event_date(roles.time))).alias("_days"),
    )
    return _with_sessions(counts, ev, keys)


def _no_partials(spark: SparkSession, roles: LogRoles) -> DataFrame:
    return batch_partials(spark.createDataFrame([], ACTIVITY_LOGS), roles).withColumn("bucket", F.lit(""))


def merge_partials(partials: DataFrame, roles: LogRoles = DEFAULT_ROLES) -> DataFrame:
    """Partials of the same (entity, week) added up and each session once; they keep their bucket, if they have one."""
    keys = [c for c in (roles.entity, WEEK, "bucket") if c in partials.columns]
    counts = partials.groupBy(*keys).agg(
        *[F.sum(c).cast("bigint").alias(c) for c in _count_columns(roles)], F.bit_or("_days").alias("_days")
    )
    return _with_sessions(counts, partials, keys)


def features_of(sessions: DataFrame, roles: LogRoles = DEFAULT_ROLES) -> DataFrame:
    """Weekly features from merged partials, in the column order of the batch build; they keep their bucket, if they have one."""
    counts = _count_columns(roles)
    bucket = [c for c in sessions.columns if c == "bucket"]
    merged = sessions.groupBy(roles.entity, WEEK, *bucket).agg(
        *[F.sum(c).cast("bigint").alias(c) for c in counts],
        F.count("_session").alias("n_sessions"),
        F.bit_count(F.bit_or("_days")).cast("bigint").alias("active_days"),
    )
    names = [*[c for c in counts if c != "total_actions"], "n_sessions", "active_days", "total_actions"]
    return merged.select(roles.entity, WEEK, *names, *bucket)


def _current(spark: SparkSession, out_dir: str) -> dict[str, str]:
    """The version of every bucket: a few per week."""
    commits = read_if_there(spark, f"{out_dir}/commits")
    if commits is None:
        return {}
    last = commits.select("batch_id", "version", F.explode("buckets").alias("bucket"))
    return {r["bucket"]: r["version"] for r in last.groupBy("bucket").agg(F.max_by("version", "batch_id").alias("version")).collect()}


def _read_buckets(spark: SparkSession, base: str, schema: StructType, versions: dict[str, str]) -> DataFrame:
    if not versions:
        return spark.createDataFrame([], schema)
    folders = [f"{base}/version={version}/bucket={bucket}" for bucket, version in sorted(versions.items())]
    return spark.read.schema(schema).option("basePath", base).parquet(*folders).select(*schema.names)


def _apply_batch(spark: SparkSession, out_dir: str, roles: LogRoles, shares: int):
    def apply(batch: DataFrame, batch_id: int) -> None:
        commits = read_if_there(spark, f"{out_dir}/commits")
        if commits is not None and not commits.where(F.col("batch_id") == batch_id).isEmpty():
            return  # written before a failure that kept the stream from noting it
        share = F.pmod(F.xxhash64(roles.entity), F.lit(shares)).cast("string")
        bucket = F.concat_ws("_", F.date_format(WEEK, "yyyy-MM-dd"), share)
        changes = stage(batch_partials(batch, roles).withColumn("bucket", bucket), "weekly-changes")
        touched = [r["bucket"] for r in changes.select("bucket").distinct().collect()]
        version = f"{batch_id}-{uuid.uuid4().hex}"
        if touched:
            now = _current(spark, out_dir)
            old = _read_buckets(spark, f"{out_dir}/sessions", changes.schema, {b: now[b] for b in touched if b in now})
            sessions = merge_partials(old.unionByName(changes), roles).hint("rebalance", "bucket")
            sessions.write.partitionBy("bucket").parquet(f"{out_dir}/sessions/version={version}")
            sessions = _read_buckets(spark, f"{out_dir}/sessions", changes.schema, dict.fromkeys(touched, version))
            features = features_of(sessions, roles).hint("rebalance", "bucket")
            features.write.partitionBy("bucket").parquet(f"{out_dir}/features/version={version}")
        line = spark.createDataFrame([(batch_id, version, touched)], "batch_id bigint, version string, buckets array<string>")
        line.coalesce(1).write.mode("append").parquet(f"{out_dir}/commits")

    return apply


def start_weekly_features_stream(
    spark: SparkSession,
    source: str,
    out_dir: str,
    roles: LogRoles = DEFAULT_ROLES,
    max_files_per_trigger: int = 1000,
    available_now: bool = True,
    shares: int = 16,
):
    """Start the stream from the log files at ``source``; state and output live in ``out_dir``.

    Each week has ``shares`` buckets. Versions that no bucket uses any more stay
    in ``sessions`` and ``features``; remove them by your own retention rule.
    """
    stream = (
        spark.readStream.schema(ACTIVITY_LOGS)
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .parquet(source)
    )
    writer = (
        stream.writeStream.foreachBatch(_apply_batch(spark, out_dir, roles, shares))
        .option("checkpointLocation", f"{out_dir}/_checkpoint")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_weekly_features(spark: SparkSession, out_dir: str, roles: LogRoles = DEFAULT_ROLES) -> DataFrame:
    """The maintained weekly feature table, in the column order of the batch build."""
    columns = features_of(_no_partials(spark, roles), roles).schema
    return _read_buckets(spark, f"{out_dir}/features", columns, _current(spark, out_dir)).drop("bucket")


def stream_weekly_features(
    spark: SparkSession, source: str, out_dir: str | None = None, roles: LogRoles = DEFAULT_ROLES
) -> DataFrame:
    """Run the stream over everything now available at ``source`` and return the table.

    Calling it again with the same ``out_dir`` resumes from the saved
    progress: only new files are read.
    """
    out = out_dir or scratch_path(spark, "weekly-stream")
    q = start_weekly_features_stream(spark, source, out, roles)
    q.awaitTermination()
    return read_weekly_features(spark, out, roles)
