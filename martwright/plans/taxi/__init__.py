"""Taxi trip sources and marts, with data quality checks and reports for both."""
