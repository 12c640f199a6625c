"""Parallel lookups with retries, against an in-process transport."""

from __future__ import annotations

from chartlake.sources import fetch


class FlakyTransport:
    """Made up for the test: key 'a' fails twice then answers, 'b' always fails, 'c' raises once."""

    def __init__(self):
        self.calls = {}

    def __call__(self, source, key, attempt):
        if key == "a":
            return (200, '{"ok": 1}') if attempt >= 3 else (429, None)
        if key == "b":
            return (503, None)
        if key == "c" and attempt == 1:
            raise ConnectionError("made-up failure")
        return (200, "{}")


def test_retry_until_success_or_exhausted():
    waits = []
    t = FlakyTransport()
    assert fetch.fetch_with_retry(t, "primary", "a", sleep=waits.append) == (200, '{"ok": 1}', 3)
    assert waits == [1.0, 2.0]
    assert fetch.fetch_with_retry(t, "primary", "b", max_attempts=5, sleep=lambda _: None) == (503, None, 5)
    assert fetch.fetch_with_retry(t, "primary", "c", sleep=lambda _: None) == (200, "{}", 2)


def test_backoff_grows_and_is_capped():
    assert [fetch.backoff_seconds(i) for i in (1, 2, 3, 10)] == [1.0, 2.0, 4.0, 30.0]


def test_fetch_payloads_runs_in_tasks(spark):
    keys = spark.createDataFrame([("primary", k) for k in ["a", "b", "c", "d", "a"]], "source string, key string")
    out = fetch.fetch_payloads(keys, FlakyTransport, max_parallel=3, sleep=lambda _: None)
    got = {r.key: (r.status, r.attempts) for r in out.collect()}
    assert got == {"a": (200, 3), "b": (503, 5), "c": (200, 2), "d": (200, 1)}
