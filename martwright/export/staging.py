"""Write a run's marts into the staging area."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from martwright.export.definition import Mart
from martwright.sources.store import Snapshot, TableStore


def stage_run(
    staging: TableStore,
    marts: Sequence[Mart],
    mart_dfs: Mapping[str, DataFrame],
    run_id: str,
) -> Snapshot:
    """Conform each mart to its declared schema and write it to a new folder for the run.

    The snapshot is committed only after all marts are written. Folders from earlier runs are never
    modified, though the oldest may expire under the store's retention policy.
    """
    base_snapshot = staging.current()
    dfs = {
        mart.spec.name: _apply_write_layout(mart, mart_dfs[mart.spec.name])
        for mart in marts
    }
    return staging.commit(
        base_snapshot, staging.write(dfs, label=run_id), {"run_id": run_id}
    )


def _apply_write_layout(mart: Mart, df: DataFrame) -> DataFrame:
    conformed_df = mart.spec.conform(df)
    return (
        conformed_df.sortWithinPartitions(*mart.sort_by)
        if mart.sort_by
        else conformed_df
    )
