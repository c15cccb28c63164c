"""Observability for export runs, database connections and statements, and their dashboard."""
