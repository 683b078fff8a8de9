"""ledgerloom: wallet and payment-ledger analytics on Spark.

Reads the wallet tables (users, accounts, transfers, audit logs, budgets,
notifications, recurring schedules, money requests, split bills and their
participants, plus the raw client command log) and computes reports, applies
batches of commands and keeps streaming views current, all with the DataFrame
API, Spark SQL and Structured Streaming.
"""

__version__ = "0.1.0"
