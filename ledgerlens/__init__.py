"""ledgerlens: anti-money-laundering transaction monitoring on Spark.

Load and validate a bank-transfer ledger, label it from the laundering-attempt
file, compute behavioural features per account, score accounts with four rules
and an isolation forest, and produce ranked, explained alerts. Every job is a
DataFrame transformation, so Catalyst plans it and the cluster runs it.
"""

__version__ = "0.1.0"
