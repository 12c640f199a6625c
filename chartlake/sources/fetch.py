"""Looking up a table of keys against web sources in parallel, with retries.

``fetch_payloads`` spreads distinct keys over ``max_parallel`` tasks and runs
``mapInPandas`` over them: each task builds one client (``transport``) and fetches
its keys one by one, retrying a non-200 answer with a growing wait. Spark may rerun
a task, so the transport must be safe to call twice, and the result should be
written once before it is reused.
"""

from __future__ import annotations

import sys
import time
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The task-side functions are shipped by value, so Python workers need not have
# this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

FETCH_RESULT = "source string, key string, status int, body string, attempts int"


def backoff_seconds(attempt: int, base: float = 1.0, factor: float = 2.0, cap: float = 30.0) -> float:
    """Wait before retry ``attempt`` (1-based): ``base * factor ** (attempt - 1)``, capped."""
    return min(cap, base * factor ** (attempt - 1))


def fetch_with_retry(call: Callable[[str, str, int], tuple[int, str | None]], source: str, key: str,
                     max_attempts: int = 5, wait: Callable[[int], float] = backoff_seconds,
                     sleep: Callable[[float], None] = time.sleep) -> tuple[int, str | None, int]:
    """Call until a 200 answer or ``max_attempts``; returns ``(status, body, attempts)``.

    A failed lookup keeps its last status and a null body. Errors raised by the
    call count as status 0.
    """
    status, body = 0, None
    for attempt in range(1, max_attempts + 1):
        try:
            status, body = call(source, key, attempt)
        except Exception:
            status, body = 0, None
        if status == 200:
            return status, body, attempt
        if attempt < max_attempts:
            sleep(wait(attempt))
    return status, None, max_attempts


def fetch_payloads(keys: DataFrame, transport: Callable[[], Callable], max_attempts: int = 5,
                   max_parallel: int = 8, wait: Callable[[int], float] = backoff_seconds,
                   sleep: Callable[[float], None] = time.sleep) -> DataFrame:
    """Fetch every distinct ``(source, key)`` row; returns ``source, key, status, body, attempts``.

    ``transport`` is a picklable factory called once per task; it returns the call
    ``(source, key, attempt) -> (status, body)``. ``max_parallel`` bounds the number of
    concurrent tasks and therefore the load on the sources.
    """
    spread = keys.select("source", "key").distinct().repartition(max_parallel, "source", "key")

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        call = transport()
        for batch in batches:
            out = [(s, k, *fetch_with_retry(call, s, k, max_attempts, wait, sleep)) for s, k in zip(batch["source"], batch["key"])]
            yield pd.DataFrame(out, columns=["source", "key", "status", "body", "attempts"])

    return spread.mapInPandas(run, FETCH_RESULT)


def recorded_lookups(keys: DataFrame, responses: DataFrame, max_attempts: int = 5) -> DataFrame:
    """The same result as ``fetch_payloads`` from a recorded run: ``source, key, status, body, attempts``.

    ``responses`` holds one row per recorded answer (``source, key, attempt, http_status,
    body``). The first status 200 within ``max_attempts`` decides; otherwise the status is
    that of the last attempt, null when it got no answer, and there is no body.
    """
    within = responses.filter(F.col("attempt").between(1, max_attempts))
    answers = within.groupBy("source", "key").agg(
        F.min(F.when(F.col("http_status") == 200, F.struct("attempt", "body"))).alias("_ok"),
        F.max(F.when(F.col("attempt") == max_attempts, F.col("http_status"))).alias("_last"),
    )
    return keys.select("source", "key").distinct().join(answers, ["source", "key"], "left").select(
        "source", "key",
        F.when(F.col("_ok").isNotNull(), F.lit(200)).otherwise(F.col("_last")).alias("status"),
        F.col("_ok.body").alias("body"),
        F.coalesce(F.col("_ok.attempt"), F.lit(max_attempts)).alias("attempts"),
    )
