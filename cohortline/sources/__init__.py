"""Scans and sinks: CSV deliveries, bronze landing, staging, views and tables."""
