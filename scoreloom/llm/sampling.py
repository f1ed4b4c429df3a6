"""Size-bounded sampling for model fitting."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import xxhash64


def bounded_sample(df: DataFrame, size: int, *columns: str) -> DataFrame:
    """Return a deterministic sample of at most `size` rows with the lowest hashes of `columns`.

    A sort and limit alone would send every partition's top rows to a single task. Hashes too high
    to be sampled are therefore filtered out first, leaving about twice the sample size.
    """
    row_hash = xxhash64(*columns)
    fraction = (2 * size + 100) / max(df.count(), 1)
    return df.filter(row_hash / 2.0**64 + 0.5 <= fraction).orderBy(row_hash).limit(size)
