"""Monitoring scopes: which transfers an analysis looks at.

A :class:`Scope` holds optional date, amount, account, bank and payment-format
bounds and turns them into one predicate, which Catalyst pushes into the
Parquet scan. Unset bounds (``None`` or ``""``) do not restrict.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Fixed day lengths of the look-back units.
LOOKBACK_UNIT_DAYS = {"day": 1, "week": 7, "month": 30, "year": 365}


def _as_date(value, name: str) -> dt.date | None:
    if value is None or value == "":
        return None
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    if isinstance(value, str):
        try:
            return dt.date.fromisoformat(value)
        except ValueError as exc:
            raise ValueError(f"{name} must be an ISO date, got {value!r}") from exc
    raise TypeError(f"{name} must be a date or ISO string, got {type(value).__name__}")


def _unset(value) -> bool:
    return value is None or (isinstance(value, str) and value == "")


def _bank_number(bank_id: str) -> str:
    text = str(bank_id).strip()
    if not text.isascii() or not text.isdigit():
        raise ValueError(f"bank_id must be digits, got {bank_id!r}")
    return text.lstrip("0") or "0"


@dataclass(frozen=True)
class Scope:
    """Optional bounds on transfers; all set bounds must hold (inclusive).

    ``min_transaction_count`` doesn't restrict transfers. It is the count that a sender
    must reach in threshold reports that name none themselves.
    """

    start_date: dt.date | str | None = None
    end_date: dt.date | str | None = None
    min_amount: float | None = None
    max_amount: float | None = None
    account_id: str | None = None
    bank_id: str | None = None
    payment_format: str | None = None
    min_transaction_count: int | None = None

    def predicate(self) -> Column:
        """One boolean column: the conjunction of every set bound."""
        ts, paid = F.col("timestamp"), F.col("amount_paid")
        preds: list[Column] = []
        start = _as_date(self.start_date, "start_date")
        end = _as_date(self.end_date, "end_date")
        # Compare the timestamp itself against day boundaries so the bound
        # reaches the Parquet reader as a range.
        if start is not None:
            preds.append(ts >= F.lit(dt.datetime.combine(start, dt.time())).cast("timestamp_ntz"))
        if end is not None:
            next_day = dt.datetime.combine(end + dt.timedelta(days=1), dt.time())
            preds.append(ts < F.lit(next_day).cast("timestamp_ntz"))
        if not _unset(self.min_amount):
            preds.append(paid >= F.lit(float(self.min_amount)))
        if not _unset(self.max_amount):
            preds.append(paid <= F.lit(float(self.max_amount)))
        if not _unset(self.account_id):
            a = F.lit(self.account_id)
            preds.append((F.col("from_account") == a) | (F.col("to_account") == a))
        if not _unset(self.bank_id):
            b = F.lit(_bank_number(self.bank_id))
            preds.append((F.col("from_bank") == b) | (F.col("to_bank") == b))
        if not _unset(self.payment_format):
            preds.append(F.col("payment_format") == F.lit(self.payment_format))
        return reduce(lambda x, y: x & y, preds, F.lit(True))

    def apply(self, transfers: DataFrame) -> DataFrame:
        """Rows passing every set bound; on a day-partitioned transfers table the
        date bounds also prune partitions."""
        pred = self.predicate()
        if "day" in transfers.columns:
            start = _as_date(self.start_date, "start_date")
            end = _as_date(self.end_date, "end_date")
            if start is not None:
                pred = pred & (F.col("day") >= F.lit(start))
            if end is not None:
                pred = pred & (F.col("day") <= F.lit(end))
        return transfers.where(pred)


def filter_scope(transfers: DataFrame, scope: Scope | None = None) -> DataFrame:
    """Transfers passing every set bound of ``scope``; all of them without one."""
    return transfers if scope is None else scope.apply(transfers)


def filter_date_range(transfers: DataFrame, start_date=None, end_date=None) -> DataFrame:
    """Transfers whose calendar date lies in [start_date, end_date]."""
    return Scope(start_date=start_date, end_date=end_date).apply(transfers)


def filter_amount_range(transfers: DataFrame, min_amount=None, max_amount=None) -> DataFrame:
    """Transfers whose paid amount, in its own currency, lies in [min, max]."""
    return Scope(min_amount=min_amount, max_amount=max_amount).apply(transfers)


def filter_account(transfers: DataFrame, account_id: str) -> DataFrame:
    """Transfers with ``account_id`` as sender or receiver, at any bank."""
    return Scope(account_id=account_id).apply(transfers)


def filter_bank(transfers: DataFrame, bank_id: str) -> DataFrame:
    """Transfers with the bank on either side; padding of ``bank_id`` is ignored."""
    return Scope(bank_id=bank_id).apply(transfers)


def filter_payment_format(transfers: DataFrame, payment_format: str) -> DataFrame:
    """Transfers whose payment format equals ``payment_format`` exactly."""
    return Scope(payment_format=payment_format).apply(transfers)


def lookback_start(as_of, n: int, unit: str) -> dt.date:
    """The first date of a look-back of ``n`` units ending at ``as_of``."""
    if unit not in LOOKBACK_UNIT_DAYS:
        raise ValueError(f"unit must be one of {sorted(LOOKBACK_UNIT_DAYS)}, got {unit!r}")
    if n < 0:
        raise ValueError("n must not be negative")
    as_of_date = _as_date(as_of, "as_of") or dt.date.today()
    return as_of_date - dt.timedelta(days=n * LOOKBACK_UNIT_DAYS[unit])


def lookback_scope(as_of=None, n: int = 1, unit: str = "day", **bounds) -> Scope:
    """A scope keeping dates on or after ``as_of`` minus ``n`` units, with no upper bound."""
    return Scope(start_date=lookback_start(as_of, n, unit), **bounds)


def filter_lookback(transfers: DataFrame, as_of=None, n: int = 1, unit: str = "day") -> DataFrame:
    """Transfers dated within the last ``n`` units before ``as_of`` (today by default)."""
    return lookback_scope(as_of, n, unit).apply(transfers)
