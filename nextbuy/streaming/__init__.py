"""Incremental jobs: order-line ingestion and per-customer activity as files arrive."""
