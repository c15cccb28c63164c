"""Per-file summaries of the raw layer, so that incremental runs only read new files."""

from pyspark.sql import DataFrame

from martwright.export.definition import Summary
from martwright.export.raw import RawLayer
from martwright.sources.store import UNPARTITIONED, StoredTable, TableStore


def update_summary(store: TableStore, raw: RawLayer, summary: Summary) -> DataFrame:
    """Summarize any new files and return the summary of all logged files.

    A file's partition covers all of its dates, pinned or not, so out-of-range rows are included as
    soon as their month is pinned. Partitions are keyed by the file's raw layer path, which is
    unique per URL, so a repeated or restarted run cannot double-count a file.
    """
    snapshot = store.current()
    files = raw.logged_files(summary.table)
    schema = summary.summarize(raw.rows(summary.table, [])).schema
    stored = snapshot.tables.get(summary.name)
    is_reusable = (
        stored is not None and stored.schema.simpleString() == schema.simpleString()
    )
    partitions = dict(stored.parts) if is_reusable else {}
    new_files = {
        f"file-{file.number}": file for file in files if file.path not in partitions
    }
    if new_files:
        summary_dfs = {
            name: summary.summarize(raw.rows(summary.table, [file]))
            for name, file in new_files.items()
        }
        for name, written_table in store.write(summary_dfs, label=summary.name).items():
            partitions[new_files[name].path] = written_table.parts[UNPARTITIONED]
        store.commit(
            snapshot, {**snapshot.tables, summary.name: StoredTable(schema, partitions)}
        )
    return StoredTable(
        schema, {file.path: partitions[file.path] for file in files}
    ).read(store.spark)
