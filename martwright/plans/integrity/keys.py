"""Find values that violate a primary key, a to-one relationship or a foreign key."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from martwright.operators.combine import union_all, union_labelled
from martwright.operators.constraints import (
    ForeignKey,
    count_foreign_key_violations,
    repeated_keys,
)
from martwright.sources.tables import read_table

# (table, column) pairs used as a primary key or as the target of a to-one relationship.
UNIQUE_COLUMNS = [
    ("zone_lookup_revised", "locationid"),
    ("authors", "name"),
    ("articles", "id"),
    ("app_users", "id"),
    ("app_roles", "role"),
]
# Named foreign keys for each child table.
FOREIGN_KEYS = {
    "trip_records": {
        "pickup_zone": ForeignKey("pulocationid", "zone_lookup", "locationid"),
        "dropoff_zone": ForeignKey("dolocationid", "zone_lookup", "locationid"),
        "pickup_zone_revised": ForeignKey(
            "pulocationid", "zone_lookup_revised", "locationid"
        ),
    },
    "articles": {"article_author": ForeignKey("author_id", "authors", "id")},
}


def check_unique_key(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the duplicate values, cast to string, in each column that should be unique."""
    duplicates = {
        f"{table}.{column}": repeated_keys(
            read_table(spark, sf_dir, table), [column]
        ).select(col(column).cast("string").alias("key_value"), "row_count")
        for table, column in UNIQUE_COLUMNS
    }
    return union_labelled(duplicates, "key_name")


def check_foreign_key(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each foreign key value missing from its parent table, with its orphaned row count."""
    parent_names = {fk.parent for fks in FOREIGN_KEYS.values() for fk in fks.values()}
    parents = {name: read_table(spark, sf_dir, name) for name in parent_names}
    return union_all(
        count_foreign_key_violations(read_table(spark, sf_dir, child), fks, parents)
        for child, fks in FOREIGN_KEYS.items()
    )
