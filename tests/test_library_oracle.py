"""Library jobs against their DuckDB reference SQL at sf0.01."""

import pytest

from cadence import sources
from cadence.plans import contacts, context, explain, outcomes, paths, patterns, prediction, prepare, reference_sql, signals, stability, validation, weekly
from tests.oracle import assert_same, run_sql

JOBS = {
    "transition_signals": paths.transition_signals,
    "feedback_follow_up": contacts.feedback_follow_up,
    "success_signals": signals.success_signals,
    "navigation_flow": paths.navigation_flow,
    "first_archetype": validation.first_archetype,
    "adjacent_weeks": stability.adjacent_weeks,
    "common_students": stability.common_students,
    "risk_flags": context.risk_flags,
    "student_outcomes": outcomes.student_outcomes,
    "pass_label": outcomes.pass_label,
    "early_volume": prediction.early_volume,
    "relative_week": prediction.relative_week,
    "training_table": prediction.training_table,
    "stratified_split": prediction.stratified_split,
    "balanced_weights": prediction.balanced_weights,
    "sample_rows": patterns.sample_rows,
    "working_days": prepare.working_days,
    "enrolled_days": prepare.enrolled_days,
    "enrich_events": prepare.enrich_events,
    "explode_subjects": prepare.explode_subjects,
    "marker_sessions": prepare.marker_sessions,
    "sender_roles": prepare.sender_roles,
    "course_results": prepare.course_results,
    "read_outcome_tables": sources.read_outcome_tables,
    "ingest_activity_logs": sources.ingest_activity_logs,
    "effect_direction": explain.effect_direction,
}


def test_stream_equals_batch_build(spark, sf001):
    got = weekly.stream_weekly_features(spark, sf001)
    expected = run_sql(sf001, reference_sql("build_weekly_features"))
    assert_same(got, expected)
