from pyspark.sql import functions as F

from ledgerlens.operators.normalize import (
    bank_id_map,
    invalid_lines,
    normalize_accounts,
    normalize_transactions,
)
from ledgerlens.schemas import ACCOUNTS_SCHEMA, TRANSFER_COLUMNS
from tests.helpers import line, raw_rows


def test_each_line_is_valid_or_has_first_failing_check(spark):
    rows = [
        line(0, "2026/02/03 07:05", "0012", "A", "000", "B", "10.50"),
        line(1, "2026/2/3 7:5", "12", "A", "7", "B", "1"),
        line(2, "2026/02/30 10:00", "1", "A", "2", "B", "1.00"),
        line(3, "2026/02/03 24:00", "x1", "A", "2", "B", "1.00"),
        line(4, "2026/02/03 10:00", "1 ", "A", "2", "B", "1.00"),
        line(5, "2026/02/03 10:00", "1", "", "2", "B", "1.00"),
        line(6, "2026/02/03 10:00", "1", "A", "2", None, "1.00"),
        line(7, "2026/02/03 10:00", "1", "A", "2", "B", ""),
        line(8, "2026/02/03 10:00", "1", "A", "2", "B", "-5.00"),
        line(9, "2026/02/03 10:00", "1", "A", "2", "B", "1.00", label="2"),
        line(10, "2026/02/03 10:00", "1", "A", "2", "B", "1.00", fmt="ACH "),
        line(11, "12026/02/03 10:00", "1", "A", "2", "B", "1.00"),
        line(12, "2026/02/03 10:00", "1", "A", "2", "B", "1.", received="5"),
    ]
    raw = raw_rows(spark, rows)
    reasons = dict(invalid_lines(raw).collect())
    assert reasons == {
        2: "timestamp",
        3: "timestamp",
        4: "bank",
        5: "account",
        6: "account",
        7: "amount",
        8: "amount",
        9: "label",
        11: "timestamp",
        12: "amount",
    }
    valid = {r["line_no"]: r for r in normalize_transactions(raw).collect()}
    assert set(valid) == {0, 1, 10}
    assert valid[0]["from_bank"] == "12" and valid[0]["to_bank"] == "0"
    assert valid[1]["timestamp"].isoformat() == "2026-02-03T07:05:00"
    assert valid[10]["payment_format"] == "ACH "
    assert valid[0]["amount_paid"] == 10.5 and valid[0]["is_laundering"] is False
    assert normalize_transactions(raw).columns == TRANSFER_COLUMNS


def test_bank_id_map_shares_numbers_across_padding(spark):
    raw = raw_rows(
        spark,
        [line(0, "2026/02/03 07:05", "0012", "A", "12", "B", "1"), line(1, "2026/02/03 07:05", "00", "A", "x", "B", "1")],
    )
    got = {r["raw_bank"]: (r["bank_id"], r["valid"]) for r in bank_id_map(raw).collect()}
    assert got == {"0012": ("12", True), "12": ("12", True), "00": ("0", True), "x": (None, False)}


def test_normalize_accounts_keeps_repeats_and_drops_bad_banks(spark):
    rows = [("Bank Ż", "0042", "AAA", "E1", "Trust #1"), ("Bank Ż", "0042", "AAA", "E1", "Trust #1"), ("B", "4a", "C", "E", "N")]
    out = normalize_accounts(spark.createDataFrame(rows, ACCOUNTS_SCHEMA)).collect()
    assert len(out) == 2 and all(r["bank_id"] == "42" and r["bank_name"] == "Bank Ż" for r in out)
    assert F is not None


def test_line_breaks_are_not_part_of_valid_fields(spark):
    from pyspark.sql import functions as F

    from ledgerlens.functions import is_digit_text, parse_ledger_time

    fields = spark.createDataFrame([("12\n", "2026/02/03 07:05\n"), ("12\r", "2026/02/03 07:05\r"), ("12", "2026/02/03 07:05")], "b string, t string")
    found = fields.select(is_digit_text(F.col("b")), parse_ledger_time(F.col("t")).isNotNull()).collect()
    assert [tuple(row) for row in found] == [(False, False), (False, False), (True, True)]


def test_sums_keep_small_and_large_amounts(spark):
    from pyspark.sql import functions as F

    from ledgerlens.functions import money

    amounts = spark.createDataFrame([("0.00000012",), ("1234567890123456789.5",)], "a string")
    total = amounts.agg(F.sum(money(F.col("a")))).first()[0]
    assert str(total) == "1234567890123456789.5000001200"


def test_a_time_is_parsed_once_whatever_uses_it(spark):
    late = normalize_transactions(raw_rows(spark, [line(1, "2024/03/01 00:00", "1", "A", "2", "B", "1.00")])).where("timestamp > '2024-01-01'")
    assert late.count() == 1
    assert late._jdf.queryExecution().executedPlan().toString().count("RLIKE(timestamp") == 1
