"""Skew-resistant lookup and as-of joins that distribute hot keys across tasks."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    concat_ws,
    count,
    desc,
    explode,
    least,
    lit,
    octet_length,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from wickline.plans.ordered import OrderedFrame, running_max
from wickline.session import checkpoint, materialize

BROADCAST_ROWS = 250_000
BROADCAST_TEXT_BYTES = 32 << 20

_SALTS = 8
# Up to this many cores, fixed salting splits a key holding a third of all rows into buckets no
# larger than one core's share of the data.
_FIXED_SALT_CORES = 3 * _SALTS
_ROWS_PER_COPY = 10_000
_MOST_HOT_KEYS = 100_000
_MOST_COPIES_PER_PARTITION = 4


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    join_keys: Sequence[str],
    spread_by: str,
    how: str = "inner",
    strategy: str | None = None,
) -> DataFrame:
    """Join a large DataFrame to a lookup table with few rows per key, such as one per symbol.

    Spark broadcasts the lookup table if it is small enough and no ``strategy`` hint overrides that.
    Otherwise, each key's rows are distributed by a salt hashed from ``spread_by``. Salting also
    gives the lookup table its own shuffle, which adaptive query execution needs to split any
    partition that is still skewed.

    Small clusters use a fixed number of salts per key. Larger clusters use ``balanced_join``.
    """
    if df.sparkSession.sparkContext.defaultParallelism > _FIXED_SALT_CORES:
        return balanced_join(df, lookup, join_keys, spread_by, how, strategy)
    df, lookup = (side.withColumn("_copies", lit(_SALTS)) for side in (df, lookup))
    return _join_with_replication(df, lookup, join_keys, spread_by, how, strategy)


def balanced_join(
    df: DataFrame,
    lookup: DataFrame,
    join_keys: Sequence[str],
    spread_by: str,
    how: str = "inner",
    strategy: str | None = None,
    tasks: int | None = None,
) -> DataFrame:
    """Join like ``salted_join`` when the lookup table is too large or wide to replicate in full.

    Rows are counted per key first. Each lookup row is then replicated once per 10,000 matching
    rows, so most are not replicated and a hot key can span every task. Replication factors for the
    100,000 most frequent keys are broadcast. All other keys are small and are not split.

    Spark sizes join tasks by their input. If the output is much larger, set ``tasks`` explicitly.
    Hot keys are then split finely enough to distribute their rows across all tasks.
    """
    key_types = dict(df.dtypes)
    key_hash = xxhash64(*(col(key).try_cast(key_types[key]) for key in join_keys))
    num_partitions = tasks or int(
        df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    max_copies = _MOST_COPIES_PER_PARTITION * num_partitions
    rows_per_copy = _ROWS_PER_COPY
    if tasks:
        rows_per_copy = min(rows_per_copy, df.count() // max_copies + 1)
    required_copies = ceil(col("count") / rows_per_copy)
    copies = least(required_copies, lit(max_copies))
    hot_keys = materialize(
        df.groupBy(key_hash.alias("_key"))
        .count()
        .where(required_copies > 1)
        .orderBy(desc("count"))
        .limit(_MOST_HOT_KEYS)
        .select("_key", copies.alias("_copies"))
    )

    def with_replication_factor(side: DataFrame) -> DataFrame:
        joined = side.withColumn("_key", key_hash).join(
            broadcast(hot_keys), "_key", "left"
        )
        return joined.withColumn("_copies", coalesce("_copies", lit(1))).drop("_key")

    df = with_replication_factor(df)
    lookup = with_replication_factor(lookup)
    return _join_with_replication(
        df, lookup, join_keys, spread_by, how, strategy, tasks
    )


def _join_with_replication(
    df: DataFrame,
    lookup: DataFrame,
    join_keys: Sequence[str],
    spread_by: str,
    how: str,
    strategy: str | None,
    tasks: int | None = None,
) -> DataFrame:
    """Salt ``df``, replicate ``lookup`` and join them. Both must agree on ``_copies`` per key."""
    copies = col("_copies")
    salted = df.withColumn("_salt", pmod(F.hash(spread_by), copies)).drop("_copies")
    replicated = lookup.withColumn("_salt", explode(sequence(lit(0), copies - 1))).drop(
        "_copies"
    )
    if tasks:
        salted, replicated = (
            side.repartition(tasks, *join_keys, "_salt")
            for side in (salted, replicated)
        )
    replicated = replicated.hint(strategy) if strategy else replicated
    return salted.join(replicated, [*join_keys, "_salt"], how).drop("_salt")


def summary_join(
    df: DataFrame,
    summaries: DataFrame,
    join_keys: Sequence[str],
    spread_by: str,
    how: str = "inner",
) -> DataFrame:
    """Join a very large DataFrame to per-key aggregates.

    The summaries are checkpointed and measured first. If they are small enough to broadcast, the
    large DataFrame is not shuffled. Otherwise, a salted sort-merge join is used.
    """
    summaries = checkpoint(summaries)
    text = concat_ws(
        "", *(name for name, dtype in summaries.dtypes if dtype == "string")
    )
    row_count, text_bytes = summaries.agg(count("*"), F.sum(octet_length(text))).first()
    if row_count <= BROADCAST_ROWS and (text_bytes or 0) <= BROADCAST_TEXT_BYTES:
        return df.join(broadcast(summaries), list(join_keys), how)
    return salted_join(df, summaries, join_keys, spread_by, how, strategy="merge")


def asof_join(
    probes: DataFrame,
    facts: DataFrame,
    join_keys: Sequence[str],
    probe_time: Column,
    fact_time: Column,
    facts_like: DataFrame | None = None,
) -> DataFrame:
    """Left-join each probe row to the latest fact with the same key at or before its time.

    Facts must have non-null keys and times that are unique in combination. Both sides are unioned
    into one timeline, so a probe is never paired with more than one fact. ``facts_like`` is a
    cheaper DataFrame with roughly the same keys and times as ``facts``, sampled to detect hot keys.
    """
    value_cols = [name for name in facts.columns if name not in join_keys]
    # Facts sort first on a null tie-breaker. Probes get distinct ones so hot timestamps can split.
    tagged_probes = probes.withColumns(
        {"_time": probe_time, "_tie": xxhash64(*probes.columns)}
    )

    def build_timeline(fact_df: DataFrame, *columns: Column) -> DataFrame:
        fact_df = fact_df.select(*join_keys, fact_time.alias("_time"), *columns)
        return tagged_probes.unionByName(fact_df, allowMissingColumns=True)

    timeline = OrderedFrame.by(
        build_timeline(
            facts, struct(fact_time.alias("_time"), *value_cols).alias("_fact")
        ),
        join_keys,
        ["_time", "_tie"],
        sample_from=build_timeline(facts if facts_like is None else facts_like),
    )
    return (
        timeline.running(_latest=running_max("_fact"))
        .where(col("_tie").isNotNull())
        .select(
            *probes.columns, *(col("_latest")[name].alias(name) for name in value_cols)
        )
    )
