"""Measure and column profiling, with drift, outlier and anomaly detection."""
