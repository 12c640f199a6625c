"""Scalar column functions on hand-made values, including the awkward ones."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from chartlake import functions as cf

D = dt.date


def _one(spark, expr, data, schema):
    return [r[0] for r in spark.createDataFrame(data, schema).select(expr).collect()]


def test_safe_double(spark):
    got = _one(spark, cf.safe_double("x"), [("7.5",), (" 6 ",), ("n/a",), (None,), ("NaN",)], "x string")
    assert got == [7.5, 6.0, None, None, None]


def test_keys_pad_without_truncating(spark):
    got = _one(spark, cf.episode_key("c", "s", "e"), [("t", 1, 2), ("t", 1, 100), ("t", None, 1), ("t", 12, 9)],
               "c string, s bigint, e bigint")
    assert got == ["t_S01_E02", "t_S01_E100", None, "t_S12_E09"]


def test_labels(spark):
    assert _one(spark, cf.role_label("r"), [("casting_director",), ("self",), ("co-star",)], "r string") == [
        "Casting Director", "Self", "Co-star"]
    assert _one(spark, cf.type_label("t"), [("tvMovie",), ("tvMiniSeries",), (None,)], "t string") == [
        "Movie", "TV-Series", "TV-Series"]
    assert _one(spark, cf.duration_label("m"), [(None,), (0,), (45,), (120,), (125,)], "m int") == [
        "-", "0m", "45m", "2h", "2h 5m"]
    assert _one(spark, cf.movement_label("c"), [(-3,), (2,), (999,), (0,), (None,)], "c int") == ["+3", "-2", "-999", "", ""]
    assert _one(spark, cf.or_dash("c"), [(None,), ("",), ("x",)], "c string") == ["-", "", "x"]
    assert _one(spark, cf.characters_text("c"), [(["a", "b"],), ([],), (None,)], "c array<string>") == ["a, b", "", None]


def test_short_text(spark):
    got = _one(spark, F.length(cf.short_text("t")), [("x" * 299,), ("x" * 300,), ("x" * 301,)], "t string")
    assert got == [299, 302, 302]


def test_countdown(spark):
    rows = [(D(2024, 1, 30), D(2024, 1, 30)), (D(2024, 1, 30), D(2025, 4, 2)), (D(2024, 1, 30), D(2023, 12, 25)),
            (D(2024, 1, 30), D(2023, 1, 30)), (D(2024, 1, 31), D(2024, 3, 1)), (D(2024, 2, 29), D(2025, 2, 28)),
            (D(2024, 1, 30), None)]
    got = _one(spark, cf.countdown_label("s", "e"), rows, "s date, e date")
    assert got == ["Same Day", "1 yrs 2 mths 3 days", "10 mths 25 days", "Same Day", "1 mths 1 days", "11 mths 30 days", None]


def test_compact_numbers_and_ratios(spark):
    money = _one(spark, cf.compact_number("v", "$"), [(999,), (1250,), (2_500_000,), (1_000_000_000,), (None,)], "v bigint")
    assert money == ["$999", "$1.3K", "$2.5M", "$1.0B", None]
    assert _one(spark, cf.compact_number("v", spaced=True), [(1500,)], "v bigint") == ["1.5 K"]
    assert _one(spark, cf.ratio_label("r"), [(0.125,), (-0.03,)], "r double") == ["0.13", "-0.03"]
    assert _one(spark, cf.ratio_label("r", percent=True), [(0.125,), (-0.03,), (None,)], "r double") == ["%12.5", "-%3.0", None]


def test_valid_date_and_utc_date(spark):
    got = _one(spark, cf.valid_date("t"), [("2024-02-29",), ("2023-02-29",), ("2024",), ("",), (None,)], "t string")
    assert got == [D(2024, 2, 29), None, None, None, None]
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        got = _one(spark, cf.utc_date(F.to_timestamp(F.lit("2026-06-01T23:30:00Z"))), [(1,)], "x int")
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert got == [D(2026, 6, 1)]


def test_numbers_payloads_and_timestamps_are_read_strictly(spark):
    # Made-up values that a lenient cast or parser would accept.
    from chartlake.functions.columns import compact_number, safe_double
    from chartlake.operators.popularity import mark_landing
    from chartlake.sources.payloads import payload_status

    texts = spark.createDataFrame([(t,) for t in ("7.5", "7.5d", "0x1p3", " -3e2 ", ".5", "x")], "t string")
    assert [r[0] for r in texts.select(safe_double("t")).collect()] == [7.5, None, None, -300.0, 0.5, None]
    money = spark.createDataFrame([(1_049_999_999,), (1_050_000_000,), (1_250,), (999,)], "v long")
    assert [r[0] for r in money.select(compact_number("v", "$")).collect()] == ["$1.0B", "$1.1B", "$1.3K", "$999"]
    bodies = spark.createDataFrame([(b,) for b in ('{"a":1}', '{"a":1} junk', "{}", "[]", '{"a"', "", '{"a":1}]', '{"a":1}}', '1,"b":2')], "b string")
    assert [r[0] for r in bodies.select(payload_status("b")).collect()] == ["ok", "malformed", "empty", "ok"] + 5 * ["malformed"]
    times = ("2026-06-01T06:12:03.120Z", "2026-06-01T06:12:03+00:00", "2026-06-01T06:12Z", "2026-06-01 06:12", "2026-06-01T23:12-0200", "2026", "06:12:03", "")
    pulls = spark.createDataFrame([("t", "movie", "1", 1.0, t, None) for t in times],
                                  "id string, type string, secondary_id string, popularity double, loaded_at string, ingested_at timestamp")
    assert [r["reason"] for r in mark_landing(pulls).collect()] == [None] * 5 + ["bad_loaded_at"] * 3
    assert [r["load_date"].day for r in mark_landing(pulls).where("reason IS NULL").collect()] == [1, 1, 1, 1, 2]


def test_chart_pages_keep_objects_only(spark):
    # Made-up pages: quoted JSON, an inner array, and text after the array.
    import datetime as dt

    from chartlake.operators import chart

    bodies = ['[{"id": "a", "type": "movie"}, "{\\"id\\": \\"b\\"}", [{"id": "c"}, 3], null]', '[{"id": "d"}] junk', '{"id": "e"}', "[]", '[{"id": "f"}]] junk']
    pulls = spark.createDataFrame([(i, "movies", dt.datetime(2026, 6, 1, 5), b) for i, b in enumerate(bodies)],
                                  "pull_id long, list_kind string, fetched_at timestamp, body string")
    assert sorted((r["position"], r["id"], r["type"]) for r in chart.chart_entries(pulls).collect()) == [(1, "a", "movie"), (2, "c", None)]
    assert sorted(r["pull_id"] for r in chart.quarantined_pages(pulls).collect()) == [1, 2, 4]
