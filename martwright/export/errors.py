"""Exceptions and helpers for export failures caused by input data."""

import re
from collections.abc import Iterable

# Spark SQLSTATE codes for invalid values, failed assertions, and missing, empty or unreadable files.
_DATA_ERROR_SQLSTATE_PATTERN = re.compile(
    r"SQLSTATE: (22\w{3}|P0001|42K03|42KD9|KD001)"
)


class ExportFailure(Exception):
    """Base class for run failures caused by the input data rather than the export itself."""


class IngestError(ExportFailure):
    """Raised when a source file is rejected.

    For a column contract violation, ``column`` is the first invalid column. For quality gate
    failures, ``gates`` holds the sorted names of the failed gates.
    """

    def __init__(
        self,
        url: str,
        reason: str,
        column: str | None = None,
        gates: Iterable[str] = (),
    ) -> None:
        super().__init__(f"cannot ingest {url}: {reason}")
        self.url = url
        self.column = column
        self.gates = sorted(gates)


class BuildError(ExportFailure):
    """Raised when a mart cannot be built."""


class PublishValidationError(ExportFailure):
    """Raised when any staged mart fails validation, in which case no marts are published."""


def is_data_error(error: Exception) -> bool:
    """Return whether a Spark error or any of its causes indicates bad input, not a cluster fault."""
    return bool(_DATA_ERROR_SQLSTATE_PATTERN.search(str(error)))


def format_error(error: Exception) -> str:
    """Return the error message without its JVM stack trace."""
    return str(error).partition("\n\tat ")[0] or type(error).__name__
