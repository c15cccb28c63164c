"""Data quality checks that staged marts must pass before they are published."""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct

from martwright.operators.combine import row_count_subquery, union_labelled
from martwright.operators.constraints import AuditResult, TableSpec, audit_table
from martwright.operators.gates import DROPPED, EMPTY, OK, check_row_count


class MartAudit(NamedTuple):
    """A staged mart's constraint results and its row count check against the published version."""

    findings: AuditResult
    old_rows: int
    verdict: str

    def objections(self, spec: TableSpec) -> list[str]:
        """Return a message for each failed check. Any failure blocks publishing."""
        messages_by_verdict = {
            OK: [],
            EMPTY: [f"{spec.name} is empty"],
            DROPPED: [
                f"{spec.name} drops from {self.old_rows} to {self.findings.row_count} rows"
            ],
        }
        return messages_by_verdict[self.verdict] + self.findings.violations(spec)


def audit_marts(
    specs: Sequence[TableSpec],
    staged: Mapping[str, DataFrame],
    published: Mapping[str, DataFrame],
) -> dict[str, MartAudit]:
    """Audit all staged marts in a single query that collects one row of counts per mart."""
    audit_dfs = {
        spec.name: audit_table(spec, staged).withColumn(
            "old_rows", row_count_subquery(published[spec.name])
        )
        for spec in specs
    }
    report_df = union_labelled(audit_dfs, "mart").select(
        "mart",
        struct(*AuditResult._fields),
        "old_rows",
        check_row_count(col("old_rows"), col("row_count")),
    )
    return {
        mart: MartAudit(AuditResult(*findings), old_row_count, verdict)
        for mart, findings, old_row_count, verdict in report_df.collect()
    }
