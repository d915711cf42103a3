"""Column layouts of the transaction feed and of each table layer.

The landing format carries eleven transaction fields; the uneven spelling of
``oldbalanceOrg`` and ``newbalanceOrig`` is part of that format and is kept.
"""

from __future__ import annotations

from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    StringType,
    StructField,
    StructType,
)

# The eleven transaction fields, in file order.
TRANSACTION_COLUMNS = (
    "step",
    "type",
    "amount",
    "nameOrig",
    "oldbalanceOrg",
    "newbalanceOrig",
    "nameDest",
    "oldbalanceDest",
    "newbalanceDest",
    "isFraud",
    "isFlaggedFraud",
)

TRANSACTION_SCHEMA = StructType(
    [
        StructField("step", IntegerType(), True),
        StructField("type", StringType(), True),
        StructField("amount", DoubleType(), True),
        StructField("nameOrig", StringType(), True),
        StructField("oldbalanceOrg", DoubleType(), True),
        StructField("newbalanceOrig", DoubleType(), True),
        StructField("nameDest", StringType(), True),
        StructField("oldbalanceDest", DoubleType(), True),
        StructField("newbalanceDest", DoubleType(), True),
        StructField("isFraud", IntegerType(), True),
        StructField("isFlaggedFraud", IntegerType(), True),
    ]
)

# The five valid transaction kinds, compared exactly (case and spaces count).
TRANSACTION_TYPES = ("CASH_IN", "CASH_OUT", "DEBIT", "PAYMENT", "TRANSFER")

# Both account columns, pseudonymized together in the silver layer.
ACCOUNT_COLUMNS = ("nameOrig", "nameDest")

# Output columns of the scored velocity table, in order.
VELOCITY_COLUMNS = (
    "nameOrig",
    "transaction_type",
    "transaction_date",
    "tx_count",
    "total_amount",
    "avg_amount",
    "max_amount",
    "fraud_count",
    "high_value_count",
    "window_start",
    "window_end",
    "fraud_score",
    "is_suspicious",
)

# Output columns of the per-account prototype velocity, in order.
ACCOUNT_VELOCITY_COLUMNS = (
    "nameOrig",
    "window_start",
    "window_end",
    "tx_count",
    "total_amount",
    "avg_amount",
    "max_amount",
    "fraud_count",
    "high_value_count",
    "fraud_score",
    "is_suspicious",
)

# Output columns of the daily fraud report, in order.
DAILY_REPORT_COLUMNS = (
    "transaction_date",
    "transaction_type",
    "total_transactions",
    "total_volume",
    "avg_transaction_amount",
    "fraud_transactions",
    "legitimate_transactions",
    "fraud_volume",
    "high_value_transactions",
    "unique_originators",
    "unique_recipients",
    "fraud_rate",
    "fraud_volume_rate",
)

# The nine columns of the batch runner's compact daily report.
COMPACT_REPORT_COLUMNS = (
    "transaction_date",
    "transaction_type",
    "total_transactions",
    "total_volume",
    "avg_transaction_amount",
    "fraud_transactions",
    "high_value_transactions",
    "unique_originators",
    "fraud_rate",
)
