"""Scores of groups too small to divide by."""

from cadence.operators.agreement import adjusted_rand_index
from cadence.operators.outcomes import anova


def test_a_single_labelled_row_agrees_with_itself(spark):
    one = spark.createDataFrame([("x", "y")], "a string, b string")
    assert [tuple(r) for r in adjusted_rand_index(one, "a", "b").select("ari", "n").collect()] == [(1.0, 1)]


def test_anova_of_one_group_has_no_statistic(spark):
    one = spark.createDataFrame([(1, 2.0), (1, 3.0)], "g int, v double")
    (row,) = anova(one, "g", "v").collect()
    assert row.f is None and row.df1 == 0 and row.df2 == 1
