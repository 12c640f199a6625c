"""Random chart histories: the one-pass fact equals the day-by-day replay, for every day."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from chartlake.operators import ranking
from tests.test_ranking import _norm, _rows, _snapshot, replay

DAYS = [dt.date(2024, 1, 1) + dt.timedelta(days=i) for i in range(8)]
TITLES = ["a", "b", "c", "d", "e"]

# Random snapshots: some days missing (gaps), popularity with ties and nulls.
histories = st.lists(
    st.tuples(st.sampled_from(DAYS), st.sampled_from(TITLES), st.one_of(st.none(), st.integers(0, 4))),
    min_size=1, max_size=30,
).map(lambda rows: list({(d, i): (d, i, p) for d, i, p in rows}.values()))


@settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))
@given(histories)
def test_history_equals_replay(spark, rows):
    snap = _snapshot(spark, rows)
    ranked = ranking.daily_rank(snap)
    fact = _rows(ranking.rank_history(ranked))
    assert fact == _norm(replay(rows))
    last = max(d for d, _, _ in rows)
    assert _rows(ranking.fact_of_day(snap, last)) == [r for r in fact if r[0] == last]


# Random rows of a small dimension: repeated keys, null keys and nulls in every column.
dim_rows = st.lists(
    st.tuples(st.sampled_from(["k1", "k2", None]), st.sampled_from(["x", "y", None]), st.sampled_from([1, 2, None])),
    min_size=1, max_size=12,
)


def _survivor(rows):
    """The fewest nulls, then the smallest values in column order, nulls last."""
    def key(r):
        return (sum(v is None for v in r[1:]),) + tuple((v is None, v if v is not None else 0) for v in r[1:])
    best = {}
    for r in rows:
        if r[0] not in best or key(r) < key(best[r[0]]):
            best[r[0]] = r
    return sorted(best.values(), key=str)


@settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))
@given(dim_rows)
def test_dedupe_keeps_the_rule_survivor(spark, rows):
    from chartlake.operators import star

    df = spark.createDataFrame(rows, "k string, a string, b int")
    got = sorted((tuple(r) for r in star.dedupe(df, ["k"]).collect()), key=str)
    assert got == _survivor(rows)
