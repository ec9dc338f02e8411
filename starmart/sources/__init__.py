"""Readers that load Parquet exports, CSV files and ZIP archives into typed tables."""
