"""Names and schemas shared across the warehouse.

The eight extracts, their primary keys and references, the wide analytical
table and the account activity summary are declared here once.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Extract names in load order: every parent precedes its children.
EXTRACTS = (
    "districts",
    "accounts",
    "persons",
    "dispositions",
    "loans",
    "payment_orders",
    "postings",
    "cards",
)

# Primary key of each extract: its first column.
PRIMARY_KEYS = {
    "districts": "a1",
    "accounts": "account_id",
    "persons": "client_id",
    "dispositions": "disp_id",
    "loans": "loan_id",
    "payment_orders": "order_id",
    "postings": "trans_id",
    "cards": "card_id",
}

# Declared references: (child, column, parent, parent key).
FOREIGN_KEYS = (
    ("accounts", "district_id", "districts", "a1"),
    ("persons", "district_id", "districts", "a1"),
    ("dispositions", "client_id", "persons", "client_id"),
    ("dispositions", "account_id", "accounts", "account_id"),
    ("loans", "account_id", "accounts", "account_id"),
    ("payment_orders", "account_id", "accounts", "account_id"),
    ("postings", "account_id", "accounts", "account_id"),
    ("cards", "disp_id", "dispositions", "disp_id"),
)

# Columns the warehouse declares NOT NULL, besides every primary key.
REQUIRED_COLUMNS = {
    "districts": ("a1",),
    "accounts": ("account_id", "district_id", "frequency", "date"),
    "persons": ("client_id",),
    "dispositions": ("disp_id", "type"),
    "loans": ("loan_id", "status"),
    "payment_orders": ("order_id", "bank_to", "account_to"),
    "postings": ("trans_id",),
    "cards": ("card_id",),
}

# The change feeds delivered after the build.
LOAN_FEED = "loan_feed"
WIDE_CHANGES = "analytics_changes"

WIDE_TABLE = "financial_analytics"
SUMMARY_TABLE = "account_activity_summary"

WIDE_SCHEMA = T.StructType(
    [
        T.StructField("account_id", T.LongType()),
        T.StructField("account_creation_date", T.DateType()),
        T.StructField("account_frequency", T.StringType()),
        T.StructField("loan_amount", T.DecimalType(10, 0)),
        T.StructField("loan_duration", T.IntegerType()),
        T.StructField("loan_status", T.StringType()),
        T.StructField("client_id", T.LongType()),
        T.StructField("client_birth_year", T.DateType()),
        T.StructField("client_gender", T.StringType()),
        T.StructField("client_region", T.StringType()),
        T.StructField("urban_inhabitants", T.DecimalType(10, 0)),
        T.StructField("average_salary", T.IntegerType()),
        T.StructField("unemployment_rate_1995", T.DecimalType(10, 0)),
        T.StructField("unemployment_rate_1996", T.DecimalType(10, 0)),
        T.StructField("transaction_total", T.DecimalType(32, 0)),
        T.StructField("transaction_type", T.StringType()),
        T.StructField("credit_card_type", T.StringType()),
        T.StructField("order_total_amount", T.DecimalType(32, 0)),
    ]
)
WIDE_COLUMNS = tuple(f.name for f in WIDE_SCHEMA.fields)

SUMMARY_SCHEMA = T.StructType(
    [
        T.StructField("account_id", T.LongType()),
        T.StructField("account_creation_date", T.DateType()),
        T.StructField("account_frequency", T.StringType()),
        T.StructField("total_transactions", T.DecimalType(38, 0)),
        T.StructField("avg_order_amount", T.DecimalType(36, 4)),
        T.StructField("loan_presence", T.StringType()),
        T.StructField("account_status", T.StringType()),
    ]
)
SUMMARY_COLUMNS = tuple(f.name for f in SUMMARY_SCHEMA.fields)

CHANGE_SCHEMA = T.StructType(
    [
        T.StructField("seq", T.LongType(), False),
        T.StructField("op", T.StringType(), False),
        T.StructField("old", WIDE_SCHEMA),
        T.StructField("new", WIDE_SCHEMA),
    ]
)

LOAN_FEED_SCHEMA = T.StructType(
    [
        T.StructField("seq", T.LongType(), False),
        T.StructField("loan_id", T.LongType(), False),
        T.StructField("account_id", T.LongType()),
        T.StructField("date", T.StringType()),
        T.StructField("amount", T.DoubleType()),
        T.StructField("duration", T.IntegerType()),
        T.StructField("payments", T.DoubleType()),
        T.StructField("status", T.StringType(), False),
    ]
)

# Summary labels.
HAS_LOAN = "Has Loan"
NO_LOAN = "No Loan"
ACTIVE = "Active"
INACTIVE = "Inactive"
UNKNOWN_REGION = "Unknown"
NO_CARD = "No Card"
