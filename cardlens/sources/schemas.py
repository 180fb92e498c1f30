"""Declared schemas of the input tables (no inference on read)."""

from __future__ import annotations

from pyspark.sql.types import (
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

PAYMENT_COLUMNS = [
    "transaction_id",
    "user_id",
    "payment_timestamp",
    "amount",
    "issuer_bank",
    "card_brand",
    "interchange_fee",
    "payment_status",
]
OPTIONAL_PAYMENT_COLUMNS = {"interchange_fee"}

PAYMENTS = StructType(
    [
        StructField("transaction_id", StringType()),
        StructField("user_id", LongType()),
        StructField("payment_timestamp", TimestampNTZType()),
        StructField("amount", DecimalType(18, 2)),
        StructField("issuer_bank", StringType()),
        StructField("card_brand", StringType()),
        StructField("interchange_fee", DecimalType(18, 4)),
        StructField("payment_status", StringType()),
    ]
)

# Legacy export names, in the legacy column order, and their canonical names.
LEGACY_TO_CANONICAL = {
    "Transaction_ID": "transaction_id",
    "User_ID": "user_id",
    "Timestamp": "payment_timestamp",
    "Amount": "amount",
    "Issuer_Bank": "issuer_bank",
    "Card_Brand": "card_brand",
    "Status": "payment_status",
}

LEGACY_PAYMENTS = StructType(
    [
        StructField("Transaction_ID", StringType()),
        StructField("User_ID", LongType()),
        StructField("Timestamp", StringType()),
        StructField("Amount", StringType()),
        StructField("Issuer_Bank", StringType()),
        StructField("Card_Brand", StringType()),
        StructField("Status", StringType()),
    ]
)

FRAUD_BASE_COLUMNS = [
    "transaction_id",
    "transaction_time",
    "amount",
    "user_id",
    "device_type",
    "merchant_category",
    "ip_country",
    "entry_mode",
]
CATEGORY_COLUMNS = ["device_type", "merchant_category", "ip_country", "entry_mode"]

FRAUD_RAW = StructType(
    [
        StructField("transaction_id", LongType()),
        StructField("transaction_time", StringType()),
        StructField("amount", DecimalType(18, 2)),
        StructField("user_id", LongType()),
        StructField("device_type", StringType()),
        StructField("merchant_category", StringType()),
        StructField("ip_country", StringType()),
        StructField("entry_mode", StringType()),
        StructField("is_fraud", IntegerType()),
    ]
)
SCORING_RAW = StructType([f for f in FRAUD_RAW.fields if f.name != "is_fraud"])

DECLINE_CODES = StructType(
    [
        StructField("decline_code", StringType()),
        StructField("decline_reason", StringType()),
        StructField("decline_family", StringType()),
        StructField("policy_class", StringType()),
        StructField("automatic_retry_allowed", StringType()),
        StructField("customer_action_required", StringType()),
        StructField("recommended_wait_min_minutes", IntegerType()),
        StructField("recommended_wait_max_minutes", IntegerType()),
        StructField("operational_action", StringType()),
        StructField("customer_action", StringType()),
        StructField("source_basis", StringType()),
        StructField("source_url", StringType()),
        StructField("policy_note", StringType()),
    ]
)

TABLE_SCHEMAS = {
    "payments": PAYMENTS,
    "legacy_payments": LEGACY_PAYMENTS,
    "fraud_transactions": FRAUD_RAW,
    "scoring_batch": SCORING_RAW,
    "decline_codes": DECLINE_CODES,
}
