"""Export configuration classes. Adding a dataset only requires new configuration."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession

from martwright.functions.temporal import DayRange
from martwright.operators.constraints import TableSpec
from martwright.sources.contracts import ColumnContract
from martwright.sources.formats import read_parquet

PERIOD_PLACEHOLDER = "{period}"

UrlResolver = Callable[[str], str]


@dataclass(frozen=True)
class Gate:
    """Per-file quality gate: at most ``max_percent`` of converted rows may match ``violating``."""

    name: str
    violating: Column
    max_percent: float


@dataclass(frozen=True)
class Feed:
    """Ingestion settings for one raw table.

    Attributes:
        table: Name of the raw table.
        url: Source file URL. If it contains ``{period}``, there is one file per pinned month or
            year. Otherwise the feed is a lookup table, which is loaded once and never refreshed.
        contract: Columns to select from each file.
        read: Reader function for the file format.
        min_rows: Minimum row count. Files with fewer rows are rejected as truncated.
        gates: Quality gates. A file is rejected if it fails any, and otherwise ingested in full.
    """

    table: str
    url: str
    contract: ColumnContract
    read: Callable[[SparkSession, str], DataFrame] = read_parquet
    min_rows: int = 0
    gates: Sequence[Gate] = ()

    @property
    def is_lookup(self) -> bool:
        """Whether this feed is a single lookup file that is loaded once."""
        return PERIOD_PLACEHOLDER not in self.url

    def urls(self, periods: Sequence[str]) -> list[str]:
        """Return the deduplicated file URLs for ``periods``, preserving order."""
        return list(
            dict.fromkeys(
                self.url.replace(PERIOD_PLACEHOLDER, period) for period in periods
            )
        )


@dataclass(frozen=True)
class Summary:
    """A pre-aggregation of a raw table that is shared by several marts and can be stored per file.

    Attributes:
        name: Name that marts use to look up the summary. Marts receive the rows for the pinned date
            range and must re-aggregate them, since each file may contribute its own row per group.
        table: Name of the raw table.
        summarize: Aggregates any subset of the table by ``day`` and any other keys the marts need.
    """

    name: str
    table: str
    summarize: Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class Mart:
    """A table in the serving layer.

    Attributes:
        spec: Table schema and constraints.
        build: Builds the mart for the pinned date range from raw tables and summaries, keyed by
            name.
        sort_by: Columns that readers filter on. Files are sorted by these columns so that Parquet
            statistics enable data skipping.
    """

    spec: TableSpec
    build: Callable[[Mapping[str, DataFrame], DayRange], DataFrame]
    sort_by: Sequence[str] = ()


@dataclass(frozen=True)
class Source:
    """A dataset to export.

    Attributes:
        feeds: Raw table feeds, in ingestion order.
        marts: Serving tables, with parent tables listed before their children.
        locate: Resolves a URL to a path that Spark can read. Defaults to the URL itself.
        summaries: Pre-aggregations that marts read instead of a large raw table.
    """

    feeds: Sequence[Feed]
    marts: Sequence[Mart]
    locate: UrlResolver = str
    summaries: Sequence[Summary] = ()

    def __post_init__(self) -> None:
        seen_marts: set[str] = set()
        for spec in self.specs:
            if spec.name in seen_marts:
                raise ValueError(f"mart {spec.name} is defined twice")
            if (
                missing := {foreign_key.parent for foreign_key in spec.foreign_keys}
                - seen_marts
            ):
                raise ValueError(
                    f"mart {spec.name} must come after {', '.join(sorted(missing))}"
                )
            seen_marts.add(spec.name)

    def build(
        self, tables: Mapping[str, DataFrame], date_range: DayRange
    ) -> dict[str, DataFrame]:
        """Build all marts from the raw tables and summaries, and return them keyed by name.

        The results are neither written nor validated.
        """
        return {mart.spec.name: mart.build(tables, date_range) for mart in self.marts}

    @property
    def specs(self) -> list[TableSpec]:
        """The schema and constraints of each mart, in definition order."""
        return [mart.spec for mart in self.marts]
