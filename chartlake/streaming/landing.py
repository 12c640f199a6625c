"""Streaming versions of the landing and fact jobs.

Both read a landing folder of Parquet files as a stream (oldest files first) and
process each micro-batch with ``foreachBatch``. Every write a batch makes is keyed
by its batch id or replaces whole partitions, so a batch replayed after a restart
from the checkpoint rewrites the same rows: nothing is lost or repeated.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from chartlake import schemas
from chartlake.operators import chart, popularity
from chartlake.plans import jobs
from chartlake.sources.tables import read_table, write_overwrite, write_partitions


def _batch_dir(root: str, batch_id: int) -> str:
    return os.path.join(root, f"batch_id={batch_id}")


LANDED_POPULARITY = "id STRING, type STRING, secondary_id STRING, popularity DECIMAL(10,2), load_date DATE, batch_id BIGINT"


def popularity_fact_stream(spark: SparkSession, landing_dir: str, out_root: str, checkpoint: str,
                           files_per_batch: int = 1, available_now: bool = True) -> StreamingQuery:
    """Keep ``{out_root}/fact_popularity`` current from popularity pulls arriving as files.

    Each batch lands its good rows under its own batch folder, then restates the fact
    from the earliest chart day the batch touched, so a late row changes its day and
    every following day of the same run of days.
    """
    landed_root = os.path.join(out_root, "landed_popularity")
    fact_path = os.path.join(out_root, "fact_popularity")
    quarantine_root = os.path.join(out_root, "quarantined_popularity")

    def handle(batch: DataFrame, batch_id: int) -> None:
        marked = popularity.mark_landing(batch).withColumn("batch_id", F.lit(batch_id)).persist()
        good = marked.filter(F.col("reason").isNull()).select(
            "load_date", "batch_id", "id", "type", "secondary_id", "popularity"
        )
        # Landed rows are stored by chart day and batch: a replayed batch replaces
        # exactly its own partitions, and a restatement reads only the days it needs.
        (good.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("load_date", "batch_id").parquet(landed_root))
        write_overwrite(marked.filter(F.col("reason").isNotNull()).drop("load_date"), _batch_dir(quarantine_root, batch_id))
        first_day = good.agg(F.min("load_date")).first()[0]
        marked.unpersist()
        if first_day is None:
            return
        landed = read_table(spark, landed_root, LANDED_POPULARITY).filter(F.col("load_date") >= F.lit(first_day))
        jobs.restate_fact(spark, landed, fact_path, first_day)

    stream = (
        spark.readStream.schema(schemas.POPULARITY_PULLS)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(landing_dir)
    )
    writer = stream.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


LANDED_ENTRIES = "pull_id BIGINT, list_kind STRING, position INT, id STRING, type STRING, chart_date DATE, batch_id BIGINT"


def content_ids_stream(spark: SparkSession, landing_dir: str, id_links: DataFrame, out_root: str, checkpoint: str,
                       files_per_batch: int = 1, available_now: bool = True) -> StreamingQuery:
    """Keep ``{out_root}/content_ids`` (by chart day) current while chart pages arrive as files.

    Each batch stores its parsed entries under its batch folder, quarantines pages
    that are not JSON arrays, and rebuilds only the chart days it touched from all
    stored entries, so a page fetched twice adds nothing.
    """
    entries_root = os.path.join(out_root, "chart_entries")
    quarantine_root = os.path.join(out_root, "quarantined_pages")
    out_path = os.path.join(out_root, "content_ids")

    def handle(batch: DataFrame, batch_id: int) -> None:
        entries = chart.chart_entries(batch).withColumn("batch_id", F.lit(batch_id))
        # Entries are stored by chart day and batch, so a replayed batch replaces only
        # its own partitions and a rebuild reads only the touched days.
        (entries.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("chart_date", "batch_id").parquet(entries_root))
        write_overwrite(chart.quarantined_pages(batch), _batch_dir(quarantine_root, batch_id))
        stored = read_table(spark, entries_root, LANDED_ENTRIES)
        touched = [r[0] for r in stored.filter(F.col("batch_id") == batch_id).select("chart_date").distinct().collect()]
        if not touched:
            return
        days = stored.filter(F.col("chart_date").isin(touched))
        write_partitions(chart.daily_content_ids(days, id_links), out_path, "chart_date")

    stream = (
        spark.readStream.schema(schemas.CHART_PULLS)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(landing_dir)
    )
    writer = stream.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
