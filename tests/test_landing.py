"""Tests for deduplication and shuffle cost when landing a request log. Log lines are synthetic."""

import pytest

from corpledger.sources.response_log import ResponseLog
from tests.support import collect_sorted_rows
from tests.test_plans import count_shuffled_records
from tests.test_sources import entry


@pytest.fixture
def log(spark, tmp_path):
    return ResponseLog(spark, str(tmp_path / "log"))


def land(log, path, ids):
    path.write_text("\n".join(entry(n, body=f"body {n}") for n in ids))
    log.land(str(path))


def test_drops_duplicate_and_existing_lines_without_shuffle(log, tmp_path, monkeypatch):
    append_metrics = []
    original_append = log.attempts.append

    def append_with_metrics(df):
        append_metrics.append((df.count(), count_shuffled_records(df, "body")))
        return original_append(df)

    monkeypatch.setattr(log.attempts, "append", append_with_metrics)
    land(log, tmp_path / "first.jsonl", [*range(20), 3, 3])
    land(log, tmp_path / "second.jsonl", range(22))
    assert append_metrics == [(20, 0), (2, 0)]
    assert collect_sorted_rows(log.attempts.read(), "body") == sorted(
        (f"body {n}",) for n in range(22)
    )


def test_deduplicates_lines_above_broadcast_threshold(log, tmp_path, monkeypatch):
    monkeypatch.setattr("corpledger.sources.response_log.BROADCAST_KEYS", 1)
    land(log, tmp_path / "log.jsonl", [*range(5)] * 2)
    assert collect_sorted_rows(log.attempts.read(), "body") == [
        (f"body {n}",) for n in range(5)
    ]
