"""Top-N rows per group."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, xxhash64

_GROUP_LIMIT_SETTING = "spark.sql.optimizer.windowGroupLimitThreshold"
_NUM_SALTS = 1024


def top_n(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    n: int,
    rank_col: str = "rank",
) -> DataFrame:
    """Return the first ``n`` rows of each key, numbered from 1 in ``rank_col``.

    Up to the window group limit threshold, Spark limits each map task's output before the shuffle,
    so no task receives all rows of a large key. Above it, a salted first pass has the same effect.
    """

    def limit_per_group(
        input_df: DataFrame, partition_cols: Sequence[Column | str]
    ) -> DataFrame:
        row_number = F.row_number().over(
            Window.partitionBy(*partition_cols).orderBy(*order)
        )
        return input_df.withColumn(rank_col, row_number).where(col(rank_col) <= n)

    if n > int(df.sparkSession.conf.get(_GROUP_LIMIT_SETTING)):
        df = limit_per_group(df, [*keys, pmod(xxhash64(*df.columns), lit(_NUM_SALTS))])
    return limit_per_group(df, keys)
