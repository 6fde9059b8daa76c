"""Wallet-ledger analytics on Spark.

Raw JSON transaction events are typed and flagged into a transaction table,
then turned into a signed ledger, daily balances, transfer reconciliation,
financial summaries and data-quality reports. Ingestion covers landing files
and a topic, in batch and as Structured Streaming jobs.
"""
