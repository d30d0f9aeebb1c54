"""Declared schemas and fixed names shared by every job.

Nothing in this package infers a schema: ledger fields arrive as text and are
parsed by explicit rules (see :mod:`ledgerlens.functions.validation`).
"""

from __future__ import annotations

from pyspark.sql import types as T

# The eleven raw ledger fields, in export order.
RAW_FIELDS = [
    "timestamp",
    "from_bank",
    "from_account",
    "to_bank",
    "to_account",
    "amount_received",
    "receiving_currency",
    "amount_paid",
    "payment_currency",
    "payment_format",
    "is_laundering",
]

RAW_LEDGER_SCHEMA = T.StructType(
    [T.StructField("line_no", T.LongType())]
    + [T.StructField(name, T.StringType()) for name in RAW_FIELDS]
)

TRANSFER_SCHEMA = T.StructType(
    [
        T.StructField("line_no", T.LongType()),
        T.StructField("timestamp", T.TimestampNTZType()),
        T.StructField("from_bank", T.StringType()),
        T.StructField("from_account", T.StringType()),
        T.StructField("to_bank", T.StringType()),
        T.StructField("to_account", T.StringType()),
        T.StructField("amount_received", T.DoubleType()),
        T.StructField("receiving_currency", T.StringType()),
        T.StructField("amount_paid", T.DoubleType()),
        T.StructField("payment_currency", T.StringType()),
        T.StructField("payment_format", T.StringType()),
        T.StructField("is_laundering", T.BooleanType()),
    ]
)
TRANSFER_COLUMNS = [f.name for f in TRANSFER_SCHEMA.fields]

# The loaded transfers table: typed transfers with their labels, in a folder per day.
LOADED_TRANSFER_SCHEMA = T.StructType(
    [
        *TRANSFER_SCHEMA.fields,
        T.StructField("pattern_type", T.StringType()),
        T.StructField("attempt_id", T.LongType()),
        T.StructField("day", T.DateType()),
    ]
)

ACCOUNT_FIELDS = ["bank_name", "bank_id", "account_number", "entity_id", "entity_name"]
ACCOUNTS_SCHEMA = T.StructType([T.StructField(n, T.StringType()) for n in ACCOUNT_FIELDS])

PATTERN_LINES_SCHEMA = T.StructType(
    [T.StructField("line_no", T.LongType()), T.StructField("line", T.StringType())]
)

# CSV headers of the labelled transactions file; "Account" appears twice, so
# the file is always read by position.
TRANSACTIONS_CSV_HEADER = [
    "Timestamp",
    "From Bank",
    "Account",
    "To Bank",
    "Account",
    "Amount Received",
    "Receiving Currency",
    "Amount Paid",
    "Payment Currency",
    "Payment Format",
    "Is Laundering",
    "Pattern Type",
    "Attempt ID",
]
ACCOUNTS_CSV_HEADER = ["Bank Name", "Bank ID", "Account Number", "Entity ID", "Entity Name"]

LABELLED_TEXT_SCHEMA = T.StructType(
    [T.StructField(n, T.StringType()) for n in RAW_FIELDS]
    + [T.StructField("pattern_type", T.StringType()), T.StructField("attempt_id", T.StringType())]
)

# The eleven behavioural features, in the order the anomaly model reads them.
FEATURE_COLUMNS = [
    "transaction_count",
    "total_amount_sent",
    "total_amount_received",
    "avg_amount_sent",
    "amount_std_sent",
    "max_amount",
    "distinct_counterparties_out",
    "distinct_counterparties_in",
    "near_threshold_count",
    "avg_hours_between_txns",
    "unique_currencies_used",
]
LONG_FEATURES = {
    "transaction_count",
    "distinct_counterparties_out",
    "distinct_counterparties_in",
    "near_threshold_count",
    "unique_currencies_used",
}

# Rule names, in the fixed order used by triggered_rules and explanations.
RULE_STRUCTURING = "near_threshold_transactions"
RULE_FAN = "high_fan_in_or_out"
RULE_RAPID = "rapid_succession_transfers"
RULE_CURRENCY = "multi_currency_activity"
RULE_NAMES = [RULE_STRUCTURING, RULE_FAN, RULE_RAPID, RULE_CURRENCY]

# Risk tiers and the action recommended for each.
HIGH, MEDIUM, LOW = "HIGH", "MEDIUM", "LOW"
ACTIONS = {HIGH: "report", MEDIUM: "flag_for_review", LOW: "monitor"}

# Laundering typologies named in the attempt file.
TYPOLOGIES = [
    "STACK",
    "CYCLE",
    "FAN-IN",
    "FAN-OUT",
    "BIPARTITE",
    "GATHER-SCATTER",
    "SCATTER-GATHER",
    "RANDOM",
]
UNSPECIFIED = "UNSPECIFIED"
NO_PATTERN = "NONE"

ALERT_COLUMNS = [
    "rank",
    "entity_id",
    "entity_type",
    "risk_score",
    "risk_level",
    "pattern_type",
    "explanation",
    "recommended_action",
]
