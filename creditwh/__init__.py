"""creditwh: a retail-bank credit warehouse built on Spark DataFrames.

Raw extracts of districts, accounts, clients, dispositions, loans, payment
orders, postings and cards are cleansed, loaded into typed operational
tables with key checks and orphan pruning, joined into a wide analytical
table, summarised into marts and an account activity summary, and kept
current from change feeds in batch or with Structured Streaming.
"""

__version__ = "0.1.0"
