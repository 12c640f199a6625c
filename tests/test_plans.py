"""Plan checks: no cartesian products, no Python outside fetching, pruned scans, partial aggregation."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from chartlake.operators import star
from chartlake.plans import catalog, jobs

QUERIES = [
    "rank_history", "chart_movers_latest", "content_ids", "current_payloads", "daily_snapshot",
    "dim_content", "bridge_person", "popularity_today", "type_rank_change", "content_profile",
    "genre_slice_totals", "top_cast", "hidden_gems_rank", "date_rollup", "chart_stays",
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", QUERIES)
def test_no_cartesian_product_or_python(spark, sf0001, name):
    plan = _plan(getattr(catalog, name)(spark, sf0001))
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython", "MapInPandas"):
        assert bad not in plan, bad


def test_scans_read_only_needed_columns(spark, sf0001):
    plan = _plan(catalog.rank_history(spark, sf0001))
    scans = [line for line in plan.split("\n") if "FileScan" in line]
    assert scans and all("ingested_at" not in s and "secondary_id" not in s for s in scans)
    plan = _plan(catalog.content_ids(spark, sf0001))
    assert all("page" not in s.split("ReadSchema")[-1] for s in plan.split("\n") if "FileScan" in s and "chart_pulls" in s)


def test_dedupe_combines_map_side(spark):
    df = spark.createDataFrame([("k", "a", None), ("k", "b", "x")], "k string, a string, b string")
    plan = _plan(star.dedupe(df, ["k"]))
    assert "partial_min" in plan and "Window" not in plan


def test_daily_job_reads_one_stored_partition(spark, sf0001):
    fact_path = os.path.join(tempfile.mkdtemp(prefix="fact-"), "fact")
    jobs.write_fact_history(spark, catalog.rank_history(spark, sf0001), fact_path)
    stored = jobs.read_fact(spark, fact_path).filter(F.col("load_date") == F.lit("2026-08-28").cast("date"))
    plan = _plan(stored)
    assert "PartitionFilters: [isnotnull(load_date" in plan and "2026-08-28" in plan
