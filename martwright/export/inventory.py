"""Read-only inventory of the tables and files in export storage."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, lit, substring_index

from martwright.export.storage import ExportStorage
from martwright.operators.combine import union_all


def inventory(storage: ExportStorage) -> DataFrame:
    """Return row counts for the raw tables, marts and ingested files in storage.

    Rows are ordered by ``position``: the ``raw`` and ``marts`` layers by name, then ``files`` in
    ingestion order. The result is empty if storage is missing or empty.
    """
    layers = {"raw": storage.raw.tables(), "marts": storage.staging.current()}
    tables = [(layer, name) for layer, dfs in layers.items() for name in sorted(dfs)]
    table_count_dfs = [
        layers[layer][name].agg(
            lit(position).alias("position"),
            lit(layer).alias("layer"),
            lit(name).alias("name"),
            count("*").alias("row_count"),
        )
        for position, (layer, name) in enumerate(tables, start=1)
    ]
    files_df = storage.raw.log_table().select(
        (col("number") + len(tables)).alias("position"),
        lit("files").alias("layer"),
        substring_index("source_url", "/", -1).alias("name"),
        "row_count",
    )
    # There is only one row per table or file, so sort in a single partition to avoid the sampling
    # job that range partitioning requires.
    return (
        union_all([*table_count_dfs, files_df])
        .repartition(1)
        .sortWithinPartitions("position")
    )
