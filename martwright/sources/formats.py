"""Readers and writers for source file formats. Each file is read with its own schema."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, nullif

# Standard CSV: quotes are escaped by doubling; backslashes and surrounding spaces are preserved.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def read_parquet(spark: SparkSession, path: str) -> DataFrame:
    """Read Parquet with its own schema, as an explicit one would fill missing columns with null."""
    return spark.read.parquet(path)


def read_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read CSV with a header as string columns. Empty fields become null; ``N/A`` is preserved."""
    reader = spark.read.options(multiLine=True, enforceSchema=False, mode="FAILFAST")
    df = reader.csv(path, **_CSV_OPTIONS)
    return df.select([nullif(f"`{name}`", lit("")).alias(name) for name in df.columns])


def write_csv(df: DataFrame, path: str) -> None:
    """Write CSV with a header to a new folder so that strings round-trip through ``read_csv``."""
    df.write.csv(path, quoteAll=True, **_CSV_OPTIONS)
