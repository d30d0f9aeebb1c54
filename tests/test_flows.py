"""Money followed through accounts, against plain searches over small random ledgers."""

import datetime as dt
import random

import pytest

from ledgerlens.operators.activity import unusual_transfers
from ledgerlens.operators.exposure import illicit_exposure, sent_by
from ledgerlens.schemas import TRANSFER_SCHEMA

START = dt.datetime(2026, 2, 2)


def transfer(no, hours, sender, receiver, amount=100.0, illicit=False, currency="Euro", received=None):
    time = START + dt.timedelta(hours=hours)
    received = amount if received is None else received
    return (no, time, "1", sender, "2", receiver, received, currency, amount, currency, "ACH", illicit)


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def ledger():
    """Few accounts and few times, so that ties, cycles and self-transfers are common; a chain of 40 accounts."""
    rng = random.Random(4)
    rows = []
    for no in range(700):
        sender, receiver = rng.choice("ABCDEFGHIJKLMNOP"), rng.choice("ABCDEFGHIJKLMNOPQ")
        amount = rng.choice([0.0, 90.0, 100.0, 110.0, 111.11, 99.99, 1000.0])
        currency = rng.choice(["Euro", "Yen", None])
        rows.append(transfer(no, rng.randrange(300), sender, receiver, amount, rng.random() < 0.01, currency))
    rows += [transfer(1000 + i, 400 + i, f"chain{i}", f"chain{i + 1}", illicit=i == 0) for i in range(40)]
    return rows


def test_exposure_follows_time(spark, ledger):
    moves = sorted({(r[1], r[3], r[5], r[11]) for r in ledger})
    # Every (account, time, hops) that a chain can end in.
    states = {(to, time, 1) for time, _, to, illicit in moves if illicit}
    new = states
    while new:
        new = {(to, t2, n + 1) for account, t1, n in new for t2, sender, to, _ in moves if sender == account and t2 > t1} - states
        states = states | new
    expected = {}
    for account, time, n in states:
        first, hops = expected.get(account, (time, n))
        expected[account] = (min(first, time), min(hops, n))
    table = spark.createDataFrame(ledger, TRANSFER_SCHEMA)
    found = {r["account_id"]: (r["first_exposed"], r["min_hops"]) for r in illicit_exposure(table).collect()}
    assert found == expected and found["chain40"][1] == 40
    assert illicit_exposure(table.where("not is_laundering")).count() == 0


def test_other_senders_are_left_out_before_a_join(spark):
    sent = spark.range(20_000).selectExpr("concat('S', id % 5000) as from_account", "id")
    wanted = spark.range(100).selectExpr("concat('S', id) as from_account")
    kept = [r["from_account"] for r in sent_by(sent, wanted).collect()]
    assert sum(int(a[1:]) < 100 for a in kept) == 400
    assert len(kept) < 500
    assert sent_by(sent, wanted.where("false")).count() == 0


def test_unusual_transfers(spark, ledger):
    rows = ledger + [transfer(2000, 299, "A", "B", 9e6, currency=None), transfer(2001, 299, "A", "B", 9e6, currency=None)]
    expected = {}
    for r in rows:
        before = [q[8] for q in rows if q[3] == r[3] and q[9] == r[9] and q[1] < r[1]]
        if len(before) >= 10 and r[8] > 0 and r[8] * len(before) >= 10 * sum(before) - 1e-6:
            expected[r[0]] = (len(before), pytest.approx(sum(before) / len(before)))
    found = unusual_transfers(spark.createDataFrame(rows, TRANSFER_SCHEMA)).collect()
    assert {r["line_no"]: (r["history_count"], r["history_mean"]) for r in found} == expected
    assert {2000, 2001} <= expected.keys()
