"""Tables that jobs publish and read: CSV by header, the quarantine, the weekly table, patterns."""

import numpy as np
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from cadence import sources
from cadence.operators import clustering as cl
from cadence.operators import prediction as pr
from cadence.plans import context, explain, outcomes, patterns, stability, weekly
from cadence.sources import MissingColumnsError, read_event_log, write_table


def test_csv_columns_are_found_by_their_header(spark, tmp_path):
    (tmp_path / "activity_logs.csv").write_text(
        "Student_ID,Archetype,Timestamp,Action_Type,Session_ID,Duration_Seconds\n"
        "S1,Night_Owl,2025-09-01 08:00:00,Login,a,12\n"
        "S2,Night_Owl,no time,Login,b,7\n"
    )
    columns = ["Session_ID", "Duration_Seconds", "Archetype"]
    log = read_event_log(spark, str(tmp_path), columns, fmt="csv")
    assert sorted(map(tuple, log.collect())) == [("a", 12, "Night_Owl"), ("b", 7, "Night_Owl")]

    out = str(tmp_path / "published")
    good = sources.ingest_activity_logs(spark, str(tmp_path), out, fmt="csv")
    bad = sources.quarantined_activity_logs(spark, out)
    assert [r.Student_ID for r in good.collect()] == ["S1"]
    assert [r.Student_ID for r in bad.collect()] == ["S2"]


def test_a_missing_required_column_is_an_error(spark, tmp_path):
    (tmp_path / "activity_logs.csv").write_text("Student_ID,Timestamp,Action_Type\nS1,2025-09-01 08:00:00,Login\n")
    with pytest.raises(MissingColumnsError):
        sources.ingest_activity_logs(spark, str(tmp_path), str(tmp_path / "out"), fmt="csv")


def test_a_folder_in_use_is_not_replaced(spark, tmp_path):
    path = write_table(spark.range(3), str(tmp_path / "t"))
    with pytest.raises(AnalysisException):
        write_table(spark.range(1), path)
    assert spark.read.parquet(path).count() == 3


def test_jobs_start_from_the_published_weekly_table(spark, sf001, tmp_path):
    built = weekly.build_weekly_features(spark, sf001, str(tmp_path / "weekly"))
    table = weekly.read_weekly_features(spark, str(tmp_path / "weekly"))
    assert table.schema == built.schema
    got = stability.common_students(spark, sf001, weekly=table)
    assert not any("activity_logs" in f for f in got.inputFiles())
    assert sorted(got.collect()) == sorted(stability.common_students(spark, sf001).collect())
    with pytest.raises(MissingColumnsError):
        weekly.read_weekly_features(spark, write_table(spark.range(1), str(tmp_path / "other")))


def test_analyses_start_from_the_published_weekly_table(spark, sf001):
    table = weekly.build_weekly_features(spark, sf001)
    labels = table.select("Student_ID", "week_start", (F.col("active_days") % 3).cast("int").alias("label"))
    jobs = [
        lambda w: context.band_signatures(spark, sf001, labels, weekly=w),
        lambda w: explain.profile_table(spark, sf001, w),
        lambda w: outcomes.outcomes_by_cluster(spark, sf001, labels, weekly=w),
    ]
    for job in jobs:
        got = job(table)
        assert not any("activity_logs" in f for f in got.inputFiles())
        assert sorted(map(str, got.collect())) == sorted(map(str, job(None).collect()))


def test_cluster_table_is_published_with_its_model(spark, sf001, tmp_path):
    out = str(tmp_path / "clusters")
    table = weekly.build_weekly_features(spark, sf001)
    labels = patterns.cluster_student_weeks(spark, sf001, n_init=2, weekly=table, out_dir=out)
    assert labels.count() == table.count()
    assert spark.read.parquet(f"{out}/scaler").count() == 1
    assert spark.read.parquet(f"{out}/relabel").count() == 4
    assert len(cl.KMeansModel.load(f"{out}/kmeans_model").clusterCenters()) == 4


def _points(spark, n):
    return spark.range(n).select(
        F.format_string("E%05d", "id").alias("Student_ID"),
        F.to_date(F.lit("2025-09-01")).alias("week_start"),
        (F.col("id") % 3).cast("int").alias("label"),
        *[((F.xxhash64("id", F.lit(j)) % 1000) / 1000 + (F.col("id") % 3) * j).alias(f"x{j}") for j in range(3)],
    )


def test_labels_do_not_depend_on_the_input_partitions(spark):
    points = _points(spark, 900)
    few, _ = cl.kmeans_labels(points.repartition(2), ["x0", "x1", "x2"], k=5, n_init=2)
    many, _ = cl.kmeans_labels(points.repartition(13), ["x0", "x1", "x2"], k=5, n_init=2)
    assert sorted(few.collect()) == sorted(many.collect())


def test_sampled_rows_are_scored_against_all_rows(spark):
    cols = ["x0", "x1", "x2"]
    points = _points(spark, 300)
    sample = {r.Student_ID for r in cl.sample_rows(points, 40).collect()}
    assert len(sample) == 40
    rows = points.toPandas()
    x, label = rows[cols].to_numpy(), rows["label"].to_numpy()
    scores = []
    for i in np.flatnonzero(rows["Student_ID"].isin(sample)):
        d = np.sqrt(((x - x[i]) ** 2).sum(1))
        a = d[label == label[i]].sum() / ((label == label[i]).sum() - 1)
        b = min(d[label == other].mean() for other in set(label) - {label[i]})
        scores.append((b - a) / max(a, b))
    assert cl.silhouette(points, cols, sample_size=40).first()["score"] == pytest.approx(np.mean(scores), abs=1e-6)


def test_the_fit_sample_is_bounded(spark):
    rows = _points(spark, 5000)
    assert pr.fit_sample(rows, 10_000).count() == 5000
    assert 400 < pr.fit_sample(rows, 500).count() < 600


def test_the_sweep_fits_as_well_as_separate_fits(spark):
    cols = ["x0", "x1", "x2"]
    points = _points(spark, 900).cache()
    swept = cl.sweep_fits(points, cols, [2, 3, 5], n_init=5)
    vectors = cl.fit_layout(cl.assemble(points, cols).select("Student_ID", "features"), ["Student_ID"])
    for k, fits in swept.items():
        cost, centres = fits[0]
        assert len(fits) == 5 and cost == min(c for c, _ in fits) and len(centres) == k
        assert cost <= 1.01 * cl.fit_kmeans(vectors, k, n_init=5).cost


def test_publishing_again_replaces_what_readers_see(spark, tmp_path):
    path = str(tmp_path / "table")
    assert sources.storage.published(spark, path) is None
    first = sources.storage.publish(spark.range(5), path)
    second = sources.storage.publish(spark.range(3).withColumn("week", F.lit("w")), path, ["week"])
    assert first.count() == 5 and second.count() == sources.storage.published(spark, path).count() == 3
    assert sources.storage.publish(spark.range(0), path).columns == ["id"]


def test_the_weekly_table_can_be_published_twice(spark, sf001, tmp_path):
    path = str(tmp_path / "weekly")
    rows = weekly.build_weekly_features(spark, sf001, path).count()
    assert weekly.build_weekly_features(spark, sf001, path).count() == rows
    assert weekly.read_weekly_features(spark, path).count() == rows
