"""Draw bounded samples for training codebooks and classifiers."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import pmod, xxhash64


def bounded_sample(df: DataFrame, key_col: str, max_rows: int) -> DataFrame:
    """Sample up to ``max_rows`` rows in pseudorandom order by hashing ``key_col``.

    The key must be unique. The sample is deterministic and independent of partitioning.
    """
    key_hash = xxhash64(key_col)
    # Prefilter, since with a limit alone every partition would send its top rows to a single task.
    is_candidate = pmod(key_hash, max(df.count(), 1)) < 2 * max_rows + 100
    return df.filter(is_candidate).orderBy(key_hash).limit(max_rows)
