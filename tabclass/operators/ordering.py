"""Top-N selection without a global sort."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit, pmod, xxhash64

from tabclass.functions.columns import column
from tabclass.runtime import get_shuffle_partitions


def get_top_n_rows(df: DataFrame, n: int, sort_cols: Sequence[str]) -> DataFrame:
    """Return the first `n` rows in ascending order of `sort_cols`, nulls first.

    Spark's built-in top-N sends `n` full rows from every input partition to a single task. A first
    pass over the leading sort column finds an upper bound that covers at least `n` rows. Filtering
    on it shrinks the sort input and lets the scan skip most files.
    """
    leading_col = column(sort_cols[0])
    bucket_minima_df = df.groupBy(pmod(xxhash64(leading_col), lit(2 * n + 1))).agg(
        F.min(leading_col).alias("least")
    )
    n_minima, upper_bound = (
        bucket_minima_df.orderBy("least")
        .limit(n)
        .agg(count("*"), F.max("least"))
        .first()
    )
    # Other types, such as timestamps, may not round-trip through Python exactly.
    if n_minima == n and isinstance(upper_bound, (int, str)):
        df = df.filter(leading_col.isNull() | (leading_col <= upper_bound))
    # Many rows remain if the leading column is skewed, so also cap the partitions feeding the top-N.
    df = df.repartition(get_shuffle_partitions(df.sparkSession))
    return df.orderBy(*map(column, sort_cols)).limit(n)
