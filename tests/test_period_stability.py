"""Dominant labels compared between two periods, worked by hand."""

from cadence.operators import stability as st


def _labels(spark, pairs):
    return spark.createDataFrame(pairs, "Student_ID string, dominant_label int")


def test_period_stability(spark):
    before = _labels(spark, [("a", 0), ("b", 0), ("c", 1), ("d", 1), ("gone", 2)])
    after = _labels(spark, [("a", 0), ("b", 0), ("c", 1), ("d", 0), ("new", 1)])
    moves = st.period_moves(before, after)
    assert tuple(st.period_stability(moves).first()) == (4, 0.0, 75.0)
    shares = {(r["from_label"], r["to_label"]): (r["n"], r["pct"]) for r in st.move_shares(moves).collect()}
    assert shares == {(0, 0): (2, 100.0), (1, 0): (1, 50.0), (1, 1): (1, 50.0)}


def test_fewer_than_two_common_entities(spark):
    one, none = _labels(spark, [("a", 0)]), _labels(spark, [("b", 1)])
    assert tuple(st.period_stability(st.period_moves(one, one)).first()) == (1, None, None)
    assert tuple(st.period_stability(st.period_moves(one, none)).first()) == (0, None, None)
