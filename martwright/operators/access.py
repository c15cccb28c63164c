"""Role-based access control for tables, operations, columns and rows.

Access is denied by default. Roles and claims are assumed to be already verified. This module
filters the data served to consumers; it is not a security boundary against anyone with access to
the Spark session.

A policy can be applied to a single caller, returning filtered views of the tables, or evaluated
over a whole table of requests as column expressions.
"""

from collections.abc import Collection, Iterable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_except, array_size, coalesce, col, expr, lit

from martwright.functions.logic import any_of, first_matching_condition, is_true

SELECT = "select"
AGGREGATE = "aggregate"
INSERT = "insert"
UPDATE = "update"
DELETE = "delete"

ALLOWED = "allowed"
ANONYMOUS = "anonymous"
NO_TABLE = "no_table"
NO_OPERATION = "no_operation"
NO_COLUMN = "no_column"
NO_CLAIM = "no_claim"


class AccessDenied(Exception):
    """Raised when a request exceeds the caller's grants. ``verdict`` holds the denial reason."""

    def __init__(self, verdict: str, message: str) -> None:
        super().__init__(message)
        self.verdict = verdict


@dataclass(frozen=True)
class Caller:
    """A caller's role (None if anonymous) and claims."""

    role: str | None
    claims: Mapping[str, object] = field(default_factory=dict)

    def claim(self, name: str) -> Column:
        """Return a claim as a literal column. Raises ``AccessDenied`` if it is missing."""
        if self.claims.get(name) is None:
            raise AccessDenied(NO_CLAIM, f"{self.role} needs the claim {name}")
        return lit(self.claims[name])


@dataclass(frozen=True)
class RowOwnershipFilter:
    """Limits a grant to rows whose ``column`` equals the caller's ``claim``.

    Rows whose ``public_flag`` column is true are accessible regardless of owner. On insert,
    ``column`` is set from the claim, so that callers cannot write rows owned by someone else.
    """

    column: str
    claim: str
    public_flag: str | None = None

    @property
    def is_public(self) -> Column:
        """Whether a row is public. Never null."""
        return is_true(col(self.public_flag)) if self.public_flag else lit(False)


@dataclass(frozen=True)
class Grant:
    """Operations that a role may run on a table, by default on all its columns and rows.

    ``rows`` filters by the caller's claim, and ``where`` by a SQL predicate on the stored row.
    """

    role: str
    table: str
    operations: Collection[str]
    columns: Sequence[str] | None = None
    rows: RowOwnershipFilter | None = None
    where: str | None = None

    @property
    def is_whole(self) -> bool:
        """Whether the grant covers all columns and rows."""
        return self.columns is None and self.rows is None and self.where is None

    def reaches(self, df: DataFrame, caller: Caller) -> Column:
        """Build the grant's row filter. Raises ``AccessDenied`` if a required claim is missing."""
        condition = expr(self.where or "true")
        if row_filter := self.rows:
            claim = caller.claim(row_filter.claim).cast(
                df.schema[row_filter.column].dataType
            )
            condition &= row_filter.is_public | (col(row_filter.column) == claim)
        return condition


class Policy:
    """A set of grants, at most one for each role, table and operation."""

    def __init__(self, grants: Iterable[Grant]) -> None:
        self.grants = tuple(grants)
        self._by_request: dict[tuple[str, str, str], Grant] = {}
        for grant in self.grants:
            for operation in grant.operations:
                request = (grant.role, grant.table, operation)
                if self._by_request.setdefault(request, grant) is not grant:
                    raise ValueError(f"{request} is granted twice")

    def grant(self, role: str | None, table: str, operation: str) -> Grant:
        """Return the grant for a request. An unauthorised table is reported as not found."""
        if role is None:
            raise AccessDenied(ANONYMOUS, "anonymous callers get nothing")
        if (role, table, operation) in self._by_request:
            return self._by_request[role, table, operation]
        if any(grant.role == role and grant.table == table for grant in self.grants):
            raise AccessDenied(NO_OPERATION, f"{role} may not {operation} {table}")
        raise AccessDenied(NO_TABLE, f"table {table} not found")

    def slice(
        self,
        tables: Mapping[str, DataFrame],
        table: str,
        caller: Caller,
        operation: str = SELECT,
    ) -> DataFrame:
        """Return the rows and columns the caller may access. Raises if a claim is missing."""
        grant = self.grant(caller.role, table, operation)
        df = tables[table].filter(grant.reaches(tables[table], caller))
        columns = df.columns if grant.columns is None else grant.columns
        # Without the alias, Spark would let a later filter or sort resolve the excluded columns.
        return df.select(*columns).alias(table)

    def slices(
        self, tables: Mapping[str, DataFrame], caller: Caller
    ) -> dict[str, DataFrame]:
        """Return the caller's filtered view of each table that their role may read."""
        readable = [name for name in tables if self.permits(caller.role, name, SELECT)]
        return {name: self.slice(tables, name, caller) for name in readable}

    def insertable(self, df: DataFrame, table: str, caller: Caller) -> DataFrame:
        """Authorise an insert and overwrite any ownership column with the caller's claim."""
        grant = self.grant(caller.role, table, INSERT)
        if grant.columns is not None and (
            denied_columns := set(df.columns) - set(grant.columns)
        ):
            raise AccessDenied(NO_COLUMN, f"column {min(denied_columns)} not found")
        if grant.rows is None:
            return df
        return df.withColumn(grant.rows.column, caller.claim(grant.rows.claim))

    def permits(self, role: str | None, table: str, operation: str) -> bool:
        """Return whether any grant covers the request, ignoring columns and claims."""
        return (role, table, operation) in self._by_request

    def covers(self, role: Column, table: Column, operation: Column) -> Column:
        """Evaluate ``permits`` for each row of a table of requests. Never null."""
        return is_true(
            any_of(
                _matches_grant(grant, role, table, operation) for grant in self.grants
            )
        )

    def verdict(
        self,
        role: Column,
        table: Column,
        operation: Column,
        columns: Column,
        claims: Mapping[str, Column],
    ) -> Column:
        """Return ``allowed`` or the first denial reason for each row of a table of requests."""
        has_table_grant = any_of(
            (role == grant.role) & (table == grant.table) for grant in self.grants
        )
        has_denied_columns = any_of(
            _matches_grant(grant, role, table, operation)
            & (array_size(array_except(columns, lit(list(grant.columns)))) > 0)
            for grant in self.grants
            if grant.columns is not None
        )
        is_claim_missing = any_of(
            _matches_grant(grant, role, table, operation)
            & claims[grant.rows.claim].isNull()
            for grant in self.grants
            if grant.rows
        )
        denial_reason = first_matching_condition(
            {
                ANONYMOUS: role.isNull(),
                NO_TABLE: ~is_true(has_table_grant),
                NO_OPERATION: ~self.covers(role, table, operation),
                NO_COLUMN: has_denied_columns,
                NO_CLAIM: is_claim_missing,
            }
        )
        return coalesce(denial_reason, lit(ALLOWED))


def _matches_grant(
    grant: Grant, role: Column, table: Column, operation: Column
) -> Column:
    return (
        (role == grant.role)
        & (table == grant.table)
        & operation.isin(*grant.operations)
    )
