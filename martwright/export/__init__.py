"""Batch export: ingest pinned files, then build, stage, validate and publish marts together."""

from martwright.export.definition import Feed, Gate, Mart, Source, Summary
from martwright.export.inventory import inventory
from martwright.export.job import ExportRun, run_export
from martwright.export.storage import ExportStorage

__all__ = [
    "ExportRun",
    "ExportStorage",
    "Feed",
    "Gate",
    "Mart",
    "Source",
    "Summary",
    "inventory",
    "run_export",
]
