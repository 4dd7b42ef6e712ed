"""Exact co-occurrence counts for symbols watched by the same users.

The counts are the product of the sparse user-by-symbol matrix's transpose with the matrix itself.
It is computed in tiles, so a very large watchlist is spread across many tasks, and each tile
returns only the top partners per symbol. Users are also sharded to bound the rows per task. Each
shard emits its counts for a tile as one compressed array, avoiding a row for every symbol pair.
"""

import math
import zlib
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    col,
    collect_list,
    collect_set,
    desc,
    explode,
    lit,
    pmod,
    sort_array,
    when,
)

from wickline.operators.watchlists import count_watchers
from wickline.plans import tiles
from wickline.plans.joins import salted_join
from wickline.plans.ranking import top_n
from wickline.session import materialize

# Target maximum number of rows per shard for one side of a tile.
SHARD_ROWS = 4_000_000

_PAIRS_AT_ONCE = 1 << 22
_PACKED_SHARD = f"{tiles.TILE} bigint, shard int, symbols array<string>, peers array<string>, counts binary"
# Above this many blocks, it is worth pruning the rows a tile does not need up front.
_FEW_BLOCKS = 3


def find_co_watched_symbols(watchlist_df: DataFrame, count: int = 10) -> DataFrame:
    """For each symbol, return the top ``count`` other symbols by number of shared watchers.

    ``watchlist_df`` has one row per user and symbol. It is read several times, so it should be
    materialized.
    """
    watcher_counts_df = count_watchers(watchlist_df)
    if watcher_counts_df.count() <= _FEW_BLOCKS * tiles.BLOCK_SYMBOLS:
        pairs_df = _count_co_occurrences(watchlist_df, count)
    else:
        remaining_df, precomputed_df = _split_single_watcher_symbols(
            watchlist_df, count
        )
        pairs_df = _count_co_occurrences(remaining_df, count).unionByName(
            precomputed_df
        )
    top_pairs_df = top_n(
        pairs_df, ["symbol"], [desc("shared_users"), "other_symbol"], count, "pair_rank"
    )

    other_counts_df = watcher_counts_df.toDF("other_symbol", "other_count")
    union_size = col("watcher_count") + col("other_count") - col("shared_users")
    return salted_join(
        top_pairs_df.join(watcher_counts_df, "symbol"),
        other_counts_df,
        ["other_symbol"],
        "symbol",
    ).select(
        "symbol",
        "pair_rank",
        "other_symbol",
        "shared_users",
        (col("shared_users") / union_size).alias("overlap_ratio"),
    )


def _split_single_watcher_symbols(
    watchlist_df: DataFrame, count: int
) -> tuple[DataFrame, DataFrame]:
    """Return the rows that need the matrix product, and precomputed pairs for the other symbols.

    A symbol with a single watcher shares exactly one user with every symbol on that watchlist, and
    ties are broken by ascending symbol. If it sorts after the first ``count + 1`` entries, it is
    never a top partner, and its own top partners are the first ``count`` entries. This keeps the
    cost linear for a very large watchlist of symbols that no one else watches.
    """
    first_symbols_df = (
        top_n(watchlist_df, ["user_id"], ["symbol"], count + 1)
        .groupBy("user_id")
        .agg(sort_array(collect_list("symbol")).alias("head"))
    )
    with_counts_df = salted_join(
        watchlist_df, count_watchers(watchlist_df), ["symbol"], spread_by="user_id"
    )
    can_precompute = (col("watcher_count") == 1) & (col("symbol") > array_max("head"))
    with_partners_df = materialize(
        salted_join(
            with_counts_df, first_symbols_df, ["user_id"], spread_by="symbol"
        ).select(
            "user_id",
            "symbol",
            when(can_precompute, F.slice("head", 1, count)).alias("partners"),
        )
    )
    precomputed_df = with_partners_df.select(
        "symbol",
        explode("partners").alias("other_symbol"),
        lit(1).alias("shared_users"),
    )
    return (
        with_partners_df.where(col("partners").isNull()).drop("partners"),
        precomputed_df,
    )


def _count_co_occurrences(watchlist_df: DataFrame, count: int) -> DataFrame:
    """Compute exact ``shared_users`` for at least the top ``count`` partners of every symbol."""
    stats_df = count_watchers(watchlist_df).agg(
        F.count("*"), F.sum("watcher_count"), F.max("watcher_count")
    )
    num_symbols, total_rows, max_watchers = stats_df.fillna(0).first()
    num_blocks = tiles.block_count(watchlist_df.sparkSession, num_symbols)
    num_shards = max(
        1, math.ceil((total_rows / num_blocks + max_watchers) / SHARD_ROWS)
    )

    sharded_df = watchlist_df.withColumn(
        "shard", pmod(F.hash("user_id"), lit(num_shards))
    )
    if num_blocks > _FEW_BLOCKS:
        user_blocks = collect_set(tiles.assign_block(num_blocks)).alias(tiles.MEETS)
        sharded_df = salted_join(
            sharded_df,
            watchlist_df.groupBy("user_id").agg(user_blocks),
            ["user_id"],
            "symbol",
        )
    shard_groups = tiles.replicate_to_tiles(sharded_df, num_blocks).groupBy(
        tiles.TILE, "shard"
    )
    packed_df = shard_groups.applyInPandas(_count_shard, _PACKED_SHARD)
    return tiles.reduce_tiles(
        packed_df,
        "shard",
        lambda shards: _select_top_partners(shards, count),
        "symbol string, other_symbol string, shared_users bigint",
    )


def _count_shard(rows: pd.DataFrame) -> pd.DataFrame:
    """Count co-occurrences for one shard of a tile and pack them into a single row."""
    left, right = tiles.split_tile_blocks(rows.sort_values("user_id"))
    (symbol_codes, symbols), (peer_codes, peers) = (
        pd.factorize(side["symbol"], sort=True) for side in (left, right)
    )
    starts = np.searchsorted(right["user_id"], left["user_id"], side="left")
    lengths = np.searchsorted(right["user_id"], left["user_id"], side="right") - starts
    counts = np.zeros(len(symbols) * len(peers), np.int64)
    batch_boundaries = np.flatnonzero(np.diff(lengths.cumsum() // _PAIRS_AT_ONCE)) + 1
    for batch in np.split(np.arange(len(left)), batch_boundaries):
        # Join on user_id: each left row matches one contiguous range of right row indices.
        run_lengths = lengths[batch]
        right_indices = np.repeat(
            starts[batch] - (run_lengths.cumsum() - run_lengths), run_lengths
        ) + np.arange(run_lengths.sum())
        flat_indices = (
            np.repeat(symbol_codes[batch] * len(peers), run_lengths)
            + peer_codes[right_indices]
        )
        counts += np.bincount(flat_indices, minlength=len(counts))
    group_key = rows[[tiles.TILE, "shard"]].head(1)
    compressed_counts = zlib.compress(counts, level=1)
    return group_key.assign(
        symbols=[list(symbols)], peers=[list(peers)], counts=[compressed_counts]
    )


def _select_top_partners(shards: Iterator[pd.DataFrame], count: int) -> pd.DataFrame:
    def unpack_shard(shard: pd.DataFrame) -> tiles.Tile:
        symbols, peers = (
            pd.Index(shard[name].iloc[0], object) for name in ("symbols", "peers")
        )
        counts = np.frombuffer(zlib.decompress(shard["counts"].iloc[0]), np.int64)
        return tiles.Tile(symbols, peers, counts.reshape(1, len(symbols), len(peers)))

    def select_top_pairs(tile: tiles.Tile) -> pd.DataFrame:
        shared_users = tile.values[0] * (
            tile.symbols.to_numpy()[:, None] != tile.peers.to_numpy()
        )
        row_indices, col_indices = tiles.top_n_cells(shared_users, count)
        pairs = {
            "symbol": tile.symbols[row_indices],
            "other_symbol": tile.peers[col_indices],
        }
        counts = shared_users[row_indices, col_indices]
        return pd.DataFrame({**pairs, "shared_users": counts})[counts > 0]

    merged_tile = reduce(
        lambda acc, tile: acc.merged(tile, np.add), map(unpack_shard, shards)
    )
    return pd.concat(map(select_top_pairs, merged_tile.directions()))
