"""Symmetric symbol-by-symbol matrices, computed as blocked matrix products.

Symbols are hashed into blocks, whose number scales with the symbol count, not the row count. A
tile compares two blocks, once for both directions, and returns only what the caller needs, such as
each symbol's top-N peers. It reads its input one chunk at a time, so its memory use does not grow
with the length of the history.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)

BLOCK_SYMBOLS = 1_024

# Optional input column that restricts which blocks a row is compared with.
MEETS = "_meets"
TILE = "tile"

_SIDE = "side"


class Tile(NamedTuple):
    """Matrices, stacked in ``values``, with a row per symbol and a column per peer, both sorted."""

    symbols: pd.Index
    peers: pd.Index
    values: np.ndarray

    def directions(self) -> list[Tile]:
        """Return the tile, plus its transpose unless it compares a block with itself."""
        transposed = Tile(self.peers, self.symbols, self.values.swapaxes(1, 2))
        return [self] if self.symbols.equals(self.peers) else [self, transposed]

    def merged(
        self, other: Tile, combine: Callable[[np.ndarray, np.ndarray], np.ndarray]
    ) -> Tile:
        """Merge two partial results for a tile, zero-filling symbols missing from either."""
        symbols = self.symbols.union(other.symbols)
        peers = self.peers.union(other.peers)
        return Tile(
            symbols, peers, combine(self._on(symbols, peers), other._on(symbols, peers))
        )

    def _on(self, symbols: pd.Index, peers: pd.Index) -> np.ndarray:
        values = np.zeros(
            (len(self.values), len(symbols), len(peers)), self.values.dtype
        )
        row_indices = symbols.get_indexer(self.symbols)
        col_indices = peers.get_indexer(self.peers)
        values[:, row_indices[:, None], col_indices] = self.values
        return values


def block_count(spark: SparkSession, symbols: int) -> int:
    """Return the block count needed to respect ``BLOCK_SYMBOLS`` and give most cores a tile."""
    blocks_for_parallelism = min(
        math.sqrt(spark.sparkContext.defaultParallelism), symbols
    )
    return math.ceil(max(1, blocks_for_parallelism, symbols / BLOCK_SYMBOLS))


def assign_block(blocks: int) -> Column:
    """Hash a row's ``symbol`` to a block number."""
    return pmod(xxhash64("symbol"), lit(blocks))


def replicate_to_tiles(rows: DataFrame, blocks: int) -> DataFrame:
    """Replicate each row to every ``TILE`` of its block: once per peer block, not once per peer."""
    peer_blocks = (
        col(MEETS) if MEETS in rows.columns else sequence(lit(0), lit(blocks - 1))
    )
    block = assign_block(blocks)
    peer_block = col(MEETS)
    tile_cols = {
        TILE: least(block, peer_block) * blocks + greatest(block, peer_block),
        _SIDE: block - peer_block,
    }
    return (
        rows.withColumn(MEETS, explode(peer_blocks)).withColumns(tile_cols).drop(MEETS)
    )


def split_tile_blocks(rows: pd.DataFrame) -> tuple[pd.DataFrame, pd.DataFrame]:
    """Split a tile's replicated rows into its two blocks, which are equal for a diagonal tile."""
    return rows[rows[_SIDE] <= 0], rows[rows[_SIDE] >= 0]


def reduce_tiles(
    rows: DataFrame,
    part: str,
    reduce: Callable[[Iterator[pd.DataFrame]], pd.DataFrame],
    schema: str,
) -> DataFrame:
    """Call ``reduce`` on each tile's rows, passed as one chunk per non-null value of ``part``.

    Batches never span tiles, so a task does not hold the rows of pending tiles in memory.
    """

    # The iterator type hints make Spark stream a tile in batches instead of loading it all at once.
    def reduce_tile(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        batch_groups = (
            group for batch in batches for group in batch.groupby(part, sort=False)
        )
        chunks = itertools.groupby(batch_groups, key=lambda group: group[0])
        result = reduce(pd.concat(pdf for _, pdf in groups) for _, groups in chunks)
        if len(result):
            yield result

    sorted_df = rows.repartition(TILE).sortWithinPartitions(TILE, part)
    return sorted_df.groupBy(TILE).applyInPandas(reduce_tile, schema)


def top_n_cells(scores: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the row and column indices of each row's top scores. Ties go to the lower column."""
    top_indices = np.argsort(-scores, axis=1, kind="stable")[:, :count]
    return np.indices(top_indices.shape)[0].ravel(), top_indices.ravel()
