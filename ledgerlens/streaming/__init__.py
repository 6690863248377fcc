"""Incremental ingestion of broker exports and market data with Structured Streaming."""
