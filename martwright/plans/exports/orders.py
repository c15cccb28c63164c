"""A second source for the same export pipeline: yearly order files and a customer lookup."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, lpad, replace, zeroifnull

from martwright.concurrency import run_concurrently
from martwright.export import Feed, Mart, Source
from martwright.export.definition import PERIOD_PLACEHOLDER
from martwright.functions.exact import (
    exact_total,
    finite_or_null,
    finalize_sum,
    to_decimal,
)
from martwright.functions.temporal import DayRange
from martwright.operators.constraints import TableSpec
from martwright.operators.skew import join_lookup
from martwright.plans.exports.drill import empty_drill
from martwright.sources.contracts import ColumnContract, ContractColumn
from martwright.sources.tables import read_table

CUSTOMER_FEED = Feed(
    "customers",
    "https://orders.example/customers.parquet",
    ColumnContract(
        [
            ContractColumn("c_custkey", "customer_id", "bigint"),
            ContractColumn("c_mktsegment", "segment", "string"),
        ]
    ),
)
ORDER_FEED = Feed(
    "orders",
    "https://orders.example/orders_{period}.parquet",
    ColumnContract(
        [
            ContractColumn("o_orderkey", "order_id", "bigint"),
            ContractColumn("o_custkey", "customer_id", "bigint"),
            ContractColumn("o_orderdate", "ordered_at", "timestamp_ntz"),
            ContractColumn("o_totalprice", "price", "double"),
        ]
    ),
    min_rows=1,
)
SEGMENT_DAILY_STATS = TableSpec(
    "segment_daily_stats",
    {
        "segment": "string",
        "day": "date",
        "order_count": "bigint",
        "revenue": "decimal(24,2)",
    },
    key=["segment", "day"],
    not_null=["order_count", "revenue"],
)


def build_segment_daily_stats(
    raw: Mapping[str, DataFrame], days: DayRange
) -> DataFrame:
    """Aggregate order count and revenue by market segment and day.

    Orders without a matching customer are excluded. Invalid prices count as 0.
    """
    orders = raw["orders"].filter(days.holds_time(col("ordered_at")))
    unrounded_revenue = zeroifnull(finalize_sum("revenue", places=3))
    revenue = to_decimal(unrounded_revenue, SEGMENT_DAILY_STATS.columns["revenue"])
    return (
        join_lookup(orders, raw["customers"], ["customer_id"], "inner")
        .withColumn("price", finite_or_null(col("price")))
        .groupBy(
            coalesce("segment", lit("other")).alias("segment"),
            col("ordered_at").cast("date").alias("day"),
        )
        .agg(count("*").alias("order_count"), exact_total("price").alias("revenue"))
        .withColumn("revenue", revenue)
    )


ORDER_SOURCE = Source(
    feeds=(CUSTOMER_FEED, ORDER_FEED),
    marts=[Mart(SEGMENT_DAILY_STATS, build_segment_daily_stats, sort_by=["day"])],
)


def export_second_source(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Export all years of the archived orders and return the published mart."""
    orders = read_table(spark, sf_dir, "orders")
    customers = read_table(spark, sf_dir, "customer")
    year = lpad(F.year("o_orderdate").cast("string"), 4, "0")
    years = sorted(row[0] for row in orders.select(year).dropna().distinct().collect())
    if not years:
        return SEGMENT_DAILY_STATS.empty(spark)
    order_url = replace(lit(ORDER_FEED.url), lit(PERIOD_PLACEHOLDER), year)
    with empty_drill(spark, ORDER_SOURCE) as harness:
        orders_with_url = orders.withColumn("url", order_url)
        run_concurrently(
            spark,
            lambda: harness.landing.unpack(
                orders_with_url, "url", ORDER_FEED.urls(years)
            ),
            lambda: harness.landing.add_parquet(customers, CUSTOMER_FEED.url),
        )
        return harness.export(years).published[SEGMENT_DAILY_STATS.name]
