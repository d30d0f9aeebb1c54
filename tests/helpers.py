"""Builders for small ledgers used across tests."""

from ledgerlens.schemas import RAW_LEDGER_SCHEMA


def raw_rows(spark, rows):
    """A raw ledger from tuples of (line_no, 11 text fields)."""
    return spark.createDataFrame(rows, RAW_LEDGER_SCHEMA)


def line(no, ts, fb, fa, tb, ta, amount, cur="US Dollar", paid_cur=None, fmt="ACH", label="0", received=None):
    paid_cur = paid_cur or cur
    received = amount if received is None else received
    return (no, ts, fb, fa, tb, ta, received, cur, amount, paid_cur, fmt, label)


def edge_case_ledger(spark):
    """Thirteen transfers covering the structuring band edges, a hub, bursts,
    daily sends, a second currency and a self-transfer."""
    rows = [
        line(1, "2024/03/01 00:00", "1", "SMURF", "2", "R1", "9000.00"),
        line(2, "2024/03/01 00:15", "1", "SMURF", "2", "R2", "9999.99"),
        line(3, "2024/03/01 00:30", "1", "SMURF", "2", "R3", "9500.00", paid_cur="Euro"),
        line(4, "2024/03/01 00:45", "1", "SMURF", "2", "R4", "10000.00"),
        line(5, "2024/03/01 01:00", "1", "SMURF", "3", "HUB", "8999.99"),
        line(6, "2024/03/02 12:00", "1", "BURST", "3", "HUB", "100.00"),
        line(7, "2024/03/02 12:00", "1", "BURST", "3", "HUB", "100.00"),
        line(8, "2024/03/02 12:00", "1", "BURST", "3", "HUB", "100.00"),
        line(9, "2024/03/01 23:59", "1", "DAILY", "3", "HUB", "10.00"),
        line(10, "2024/03/02 23:59", "1", "DAILY", "3", "HUB", "20.00"),
        line(11, "2024/03/03 23:59", "1", "DAILY", "3", "HUB", "30.00"),
        line(12, "2024/03/04 00:00", "2", "R1", "3", "HUB", "50.00", paid_cur="Euro"),
        line(13, "2024/03/04 08:00", "4", "SELF", "4", "SELF", "75.00"),
    ]
    return raw_rows(spark, rows)
