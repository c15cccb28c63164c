"""An append-only log of small JSON records, each stored in a sequentially numbered file."""

import json
from collections.abc import Mapping
from itertools import count, takewhile
from typing import Any

from pyspark.sql import DataFrame

from martwright.sources.folders import Folder
from martwright.sources.literals import create_empty_df


class Journal:
    """A log of records numbered consecutively from 1. Appending a record commits a change.

    Concurrency control is optimistic: writers supply the next sequence number, so a stale writer
    gets ``FileExistsError``. Where renames are not atomic, as on S3, allow one writer at a time.
    """

    def __init__(self, folder: Folder) -> None:
        self.folder = folder

    def last_number(self) -> int:
        """Return the latest sequence number, or 0. Uses binary search to avoid listing all files."""
        lower, upper = 0, 1
        while self.folder.has(_file_name(upper)):
            lower, upper = upper, 2 * upper
        while upper - lower > 1:
            middle = (lower + upper) // 2
            if self.folder.has(_file_name(middle)):
                lower = middle
            else:
                upper = middle
        return lower

    def record(self, seq_num: int) -> dict[str, Any]:
        """Read a record by sequence number, including its ``number`` field."""
        return json.loads(self.folder.read_text(_file_name(seq_num)))

    def records(self, after: int = 0) -> list[dict[str, Any]]:
        """Return the records with a sequence number greater than ``after``, oldest first."""
        seq_nums = takewhile(
            lambda seq_num: self.folder.has(_file_name(seq_num)), count(after + 1)
        )
        return [self.record(seq_num) for seq_num in seq_nums]

    def add(self, seq_num: int, record: Mapping[str, Any]) -> None:
        """Append a record. ``seq_num`` must be the next sequence number."""
        self.folder.add_text(
            _file_name(seq_num), json.dumps({**record, "number": seq_num})
        )

    def read(self, schema: str) -> DataFrame:
        """Read all existing records as a DataFrame."""
        if not self.folder.exists():
            return create_empty_df(self.folder.spark, schema)
        return self.folder.spark.read.schema(schema).json(
            self.folder.path, mode="FAILFAST"
        )

    def read_stream(self, schema: str) -> DataFrame:
        """Read all existing and future records as a streaming DataFrame."""
        self.folder.create()
        return self.folder.spark.readStream.schema(schema).json(
            self.folder.path, mode="FAILFAST"
        )


def _file_name(seq_num: int) -> str:
    return f"{seq_num:012d}.json"
