"""Streams over a ledger split into files, including a stop and restart."""

import os

import pytest
from pyspark.sql import functions as F

from ledgerlens.compare import diff_frames
from ledgerlens.operators.activity import daily_structuring, hourly_sender_volume, sender_sessions
from ledgerlens.operators.features import account_features
from ledgerlens.operators.normalize import normalize_transactions
from ledgerlens.operators.quality import late_rows, with_max_seen
from ledgerlens.plans import jobs
from ledgerlens.sources.tables import ledger
from ledgerlens.streaming import ledger_stream as streams
from tests.helpers import line, raw_rows


@pytest.fixture(scope="module")
def split_source(spark, tiny):
    """The smallest ledger written as four files in line order."""
    import tempfile

    folder = tempfile.mkdtemp(prefix="ledgerlens-stream-src-", dir="/tmp")
    raw = ledger(spark, tiny)
    bounds = raw.agg(F.max("line_no")).first()[0] + 1
    step = bounds // 4 + 1
    for i in range(4):
        part = raw.where((F.col("line_no") >= i * step) & (F.col("line_no") < (i + 1) * step))
        tmp = os.path.join(folder, f"_part{i}")
        part.coalesce(1).write.parquet(tmp)
        name = [f for f in os.listdir(tmp) if f.endswith(".parquet")][0]
        os.rename(os.path.join(tmp, name), os.path.join(folder, f"ledger-{i}.parquet"))
        os.utime(os.path.join(folder, f"ledger-{i}.parquet"), (1_700_000_000 + i, 1_700_000_000 + i))
    return folder, raw


def _source(spark, folder):
    return streams.ledger_stream(spark, folder, pattern="ledger-*.parquet", files_per_batch=1)


def test_ingest_survives_restart(spark, split_source, workdir):
    folder, raw = split_source
    first = streams.stream_ingest_ledger(spark, _source(spark, folder), workdir)
    again = streams.stream_ingest_ledger(spark, _source(spark, folder), workdir)
    expected = normalize_transactions(raw).toPandas()
    assert diff_frames(first.toPandas(), expected) is None
    assert diff_frames(again.toPandas(), expected) is None
    quarantine = spark.read.parquet(os.path.join(workdir, "quarantine"))
    assert quarantine.count() + first.count() == raw.count()


def test_order_dependent_streams_match_batch(spark, split_source, workdir):
    folder, raw = split_source
    transfers = normalize_transactions(raw)
    late = streams.stream_late_rows(spark, _source(spark, folder), os.path.join(workdir, "late"))
    assert diff_frames(late.toPandas(), late_rows(transfers).toPandas()) is None
    hourly = streams.stream_hourly_sender_volume(spark, _source(spark, folder), os.path.join(workdir, "hourly"))
    seen = with_max_seen(transfers)
    kept = seen.where(F.col("max_seen").isNull() | (F.col("timestamp") >= F.col("max_seen") - F.expr("INTERVAL 96 HOURS")))
    assert diff_frames(hourly.toPandas(), hourly_sender_volume(kept).toPandas()) is None


def test_state_free_streams_match_batch(spark, split_source, workdir):
    folder, raw = split_source
    transfers = normalize_transactions(raw)
    sessions = streams.stream_sender_sessions(spark, _source(spark, folder), os.path.join(workdir, "s"))
    assert diff_frames(sessions.toPandas(), sender_sessions(transfers).toPandas()) is None
    watch = streams.stream_structuring_watch(spark, _source(spark, folder), os.path.join(workdir, "w"))
    assert diff_frames(watch.toPandas(), daily_structuring(transfers).toPandas()) is None
    feats = streams.upsert_account_features(spark, _source(spark, folder), os.path.join(workdir, "f"))
    assert diff_frames(feats.toPandas(), account_features(transfers).toPandas(), rel=1e-9) is None


@pytest.fixture(scope="module")
def table_in_parts(spark):
    """A ledger table stored as a folder whose files are not in line order."""
    import tempfile

    tables_dir = tempfile.mkdtemp(prefix="ledgerlens-parts-", dir="/tmp")
    hours = [5, 1, 1, 7, 3, 3, 9, 2]
    rows = [line(i, f"2024/03/01 {h:02d}:{i:02d}", "1", f"A{i % 2}", "2", "B", "9500.00") for i, h in enumerate(hours)]
    rows.append(line(8, "2024/03/09 00:00", "1", "A1", "2", "A0", "20.00"))
    rows.append(line(9, "2024/03/01 00:00", "1", "A1", "2", "A0", "30.00"))
    raw_rows(spark, rows).repartition(3, "line_no").write.parquet(os.path.join(tables_dir, "ledger.parquet"))
    return tables_dir


def _assert_result(found, expected):
    expected = expected.toPandas()
    assert len(expected) > 0
    assert diff_frames(found.toPandas(), expected, rel=1e-9) is None


def test_hourly_sender_volume_of_a_table_in_parts(spark, table_in_parts):
    in_time = normalize_transactions(ledger(spark, table_in_parts)).where("line_no != 9")
    _assert_result(jobs.stream_hourly_sender_volume(spark, table_in_parts), hourly_sender_volume(in_time))


def test_ingest_of_a_table_in_parts(spark, table_in_parts):
    _assert_result(jobs.stream_ingest_ledger(spark, table_in_parts), normalize_transactions(ledger(spark, table_in_parts)))

def test_late_rows_of_a_table_in_parts(spark, table_in_parts):
    _assert_result(jobs.stream_late_rows(spark, table_in_parts), late_rows(normalize_transactions(ledger(spark, table_in_parts))))

def test_sender_sessions_of_a_table_in_parts(spark, table_in_parts):
    transfers = normalize_transactions(ledger(spark, table_in_parts))
    _assert_result(jobs.stream_sender_sessions(spark, table_in_parts), sender_sessions(transfers))

def test_structuring_watch_of_a_table_in_parts(spark, table_in_parts):
    transfers = normalize_transactions(ledger(spark, table_in_parts))
    _assert_result(jobs.stream_structuring_watch(spark, table_in_parts), daily_structuring(transfers))

def test_upserted_features_of_a_table_in_parts(spark, table_in_parts):
    transfers = normalize_transactions(ledger(spark, table_in_parts))
    _assert_result(jobs.upsert_account_features(spark, table_in_parts), account_features(transfers))
