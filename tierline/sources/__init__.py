"""Readers and writers: Parquet and CSV tables, CSV text exports, JSON ledgers, log text."""
