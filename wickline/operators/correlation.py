"""Pairwise correlation of symbols' hourly returns.

The Pearson correlation of two symbols is computed over their shared hours, provided there are
enough and both symbols have nonzero variance. The matrix is computed in tiles and never stored:
each tile returns only the top peers per symbol, or one edge per symbol to a cluster representative.

Within a tile, each block is split into strips of symbols, and strips are multiplied one pair at a
time to produce a patch. A task thus keeps one set of running moments and small working arrays.
"""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    coalesce,
    col,
    collect_list,
    desc,
    floor,
    lit,
    pmod,
    struct,
)

from wickline.functions.intervals import HOUR
from wickline.functions.numbers import log_ratio
from wickline.operators.market import filter_valid_hourly_candles
from wickline.plans import tiles
from wickline.plans.components import find_component_roots
from wickline.plans.joins import salted_join
from wickline.plans.ranking import top_n
from wickline.session import checkpoint, materialize

MIN_SHARED_HOURS = 24

# Returns are shuffled and multiplied in time spans of this length.
_SPAN_MS = 1_024 * HOUR
_STRIP_SYMBOLS = 256
# Hours are batched because windows not aligned to the hour can give a span any number of starts.
_HOURS_AT_ONCE = 2_048
# Compare correlations at this precision so floating-point error does not affect ranks or edges.
_DECIMALS = 9
# A variance below this fraction of the sum of squares has lost too much precision to cancellation.
_SHAKY_VARIANCE = 1e-4
_SHAKY_RETURNS_AT_ONCE = 1 << 17


class _ReturnMatrix(NamedTuple):
    """Sorted symbols with a symbol-by-hour matrix of returns and a matching 0/1 presence mask."""

    symbols: pd.Index
    returns: np.ndarray
    present: np.ndarray


def correlated_peers(
    candles: DataFrame, count: int = 5, min_hours: int = MIN_SHARED_HOURS
) -> DataFrame:
    """Return the ``count`` peers with the highest correlation for each symbol."""

    def select_top_peers(tile: tiles.Tile) -> pd.DataFrame:
        symbols, peers, (correlation, shared_hours) = tile
        score = correlation.round(_DECIMALS)
        row, column = tiles.top_n_cells(score, count)
        pairs = {
            "symbol": symbols[row],
            "peer_symbol": peers[column],
            "correlation": correlation[row, column],
            "shared_hours": shared_hours[row, column].astype("int64"),
            "score": score[row, column],
        }
        return pd.DataFrame(pairs).dropna()

    candidates = _map_tiles(
        _pack_hourly_returns(candles),
        lambda tile: pd.concat(map(select_top_peers, tile.directions())),
        "symbol string, peer_symbol string, correlation double, shared_hours bigint, score double",
        min_hours,
    )
    top_peers = top_n(
        candidates, ["symbol"], [desc("score"), "peer_symbol"], count, "peer_rank"
    )
    return top_peers.select(
        "symbol", "peer_rank", "peer_symbol", "correlation", "shared_hours"
    )


def cluster_by_correlation(
    candles: DataFrame, threshold: float = 0.7, min_hours: int = MIN_SHARED_HOURS
) -> DataFrame:
    """Group symbols into connected components, linked by correlations of at least ``threshold``.

    Each cluster is identified by its smallest symbol. ``link_count`` is a symbol's degree.
    """

    def find_tile_components(tile: tiles.Tile) -> pd.DataFrame:
        symbols, peers, (correlation, _) = tile
        adjacency = correlation.round(_DECIMALS) >= threshold
        row, column = np.nonzero(
            np.triu(adjacency) if symbols.equals(peers) else adjacency
        )
        nodes = symbols.union(peers)
        endpoints = nodes.get_indexer(symbols)[row], nodes.get_indexer(peers)[column]
        degrees = np.bincount(np.concatenate(endpoints), minlength=len(nodes))
        roots = nodes[_local_component_roots(len(nodes), *endpoints)]
        return pd.DataFrame({"node": nodes, "other": roots, "links": degrees})

    schema = "node string, other string, links bigint"
    forest = checkpoint(
        _map_tiles(
            _pack_hourly_returns(candles), find_tile_components, schema, min_hours
        )
    )
    members = (
        forest.groupBy("node")
        .agg(F.sum("links").alias("link_count"))
        .join(find_component_roots(forest), "node", "left")
        .withColumn("cluster_symbol", coalesce("root", "node"))
    )
    sizes = members.groupBy("cluster_symbol").agg(F.count("*").alias("cluster_size"))
    return salted_join(members, sizes, ["cluster_symbol"], spread_by="node").select(
        col("node").alias("symbol"), "cluster_symbol", "cluster_size", "link_count"
    )


def _pack_hourly_returns(candles: DataFrame) -> DataFrame:
    """Pack hourly log returns into one row per symbol and time span."""
    hourly_return = struct(
        "window_start", log_ratio("close_price", "open_price").alias("value")
    )
    return materialize(
        filter_valid_hourly_candles(candles)
        .groupBy("symbol", floor(col("window_start") / _SPAN_MS).alias("span"))
        .agg(collect_list(hourly_return).alias("hours"))
        .select("symbol", "span", "hours.window_start", "hours.value")
    )


def _map_tiles(
    spans: DataFrame,
    summarize: Callable[[tiles.Tile], pd.DataFrame],
    schema: str,
    min_hours: int,
) -> DataFrame:
    """Apply ``summarize`` to each tile of correlations (NaN if undefined) and shared hours."""

    def correlate(parts: Iterator[pd.DataFrame]) -> pd.DataFrame:
        tile = _compute_correlations(_aggregate_patch_moments(parts), min_hours)
        return summarize(tile) if tile.values.size else pd.DataFrame()

    (symbol_count,) = spans.agg(approx_count_distinct("symbol")).first()
    num_blocks = tiles.block_count(spans.sparkSession, symbol_count)
    # Use a different hash than block assignment, or a block's symbols could all land in one strip.
    strip = pmod(
        F.hash("symbol"), lit(1 + symbol_count // (num_blocks * _STRIP_SYMBOLS))
    )
    replicated = tiles.replicate_to_tiles(spans.withColumn("strip", strip), num_blocks)
    return tiles.reduce_tiles(replicated, "span", correlate, schema)


def _compute_correlations(patches: list[tiles.Tile], min_hours: int) -> tiles.Tile:
    """Compute a tile's correlations (NaN if undefined) and shared hours from its patch moments."""
    symbols = pd.Index(
        sorted({symbol for patch in patches for symbol in patch.symbols})
    )
    peers = pd.Index(sorted({peer for patch in patches for peer in patch.peers}))
    values = np.zeros((2, len(symbols), len(peers)))
    values[0] = np.nan
    for patch in patches:
        rows = symbols.get_indexer(patch.symbols)
        columns = peers.get_indexer(patch.peers)
        shared_hours, _, _, m2_x, m2_y, comoment = patch.values
        is_valid = patch.symbols.to_numpy()[:, None] != patch.peers.to_numpy()
        is_valid &= (shared_hours >= min_hours) & (m2_x > 0) & (m2_y > 0)
        correlation = comoment / np.sqrt(np.where(is_valid, m2_x * m2_y, np.nan))
        values[:, rows[:, None], columns] = correlation.clip(-1, 1), shared_hours
    return tiles.Tile(symbols, peers, values)


def _aggregate_patch_moments(parts: Iterator[pd.DataFrame]) -> list[tiles.Tile]:
    """Aggregate the moments of each strip pair in a tile across all spans."""
    moments = {}
    for part in parts:
        for key, patch in _iter_patch_moments(*tiles.split_tile_blocks(part)):
            moments[key] = (
                moments[key].merged(patch, _merge_moments) if key in moments else patch
            )
    return list(moments.values())


def _iter_patch_moments(
    left: pd.DataFrame, right: pd.DataFrame
) -> Iterator[tuple[tuple[int, int], tiles.Tile]]:
    """Yield each strip pair with its moments, once per batch of hours common to both sides."""
    if left.empty or right.empty:
        return
    starts = (
        pd.unique(np.concatenate([*side["window_start"]])) for side in (left, right)
    )
    common_hours = np.intersect1d(*starts)
    for hours in map(
        pd.Index, np.array_split(common_hours, 1 + len(common_hours) // _HOURS_AT_ONCE)
    ):
        right_matrices = {
            strip: _build_return_matrix(spans, hours)
            for strip, spans in right.groupby("strip")
        }
        for left_strip, spans in left.groupby("strip"):
            left_matrix = _build_return_matrix(spans, hours)
            for right_strip, right_matrix in right_matrices.items():
                yield (left_strip, right_strip), _compute_moments(
                    left_matrix, right_matrix
                )


def _compute_moments(left: _ReturnMatrix, right: _ReturnMatrix) -> tiles.Tile:
    """Compute the moments of each symbol pair in two strips over its shared hours: the count, both
    means, both sums of squared deviations (M2), and the sum of deviation products (co-moment).
    """
    (symbols, x, has_x), (peers, y, has_y) = left, right
    factors = (
        (has_x, has_y),
        (x, has_y),
        (has_x, y),
        (x * x, has_y),
        (has_x, y * y),
        (x, y),
    )
    shared_hours, sum_x, sum_y, sum_xx, sum_yy, sum_xy = (a @ b.T for a, b in factors)
    mean_x = sum_x / np.maximum(shared_hours, 1)
    mean_y = sum_y / np.maximum(shared_hours, 1)
    m2_x = sum_xx - sum_x * mean_x
    m2_y = sum_yy - sum_y * mean_y
    values = np.stack(
        [shared_hours, mean_x, mean_y, m2_x, m2_y, sum_xy - sum_x * mean_y]
    )

    is_unstable = (m2_x < _SHAKY_VARIANCE * sum_xx) | (m2_y < _SHAKY_VARIANCE * sum_yy)
    unstable_pairs = np.argwhere(is_unstable & (shared_hours > 1))
    batch_size = _SHAKY_RETURNS_AT_ONCE // max(x.shape[1], 1)
    for start in range(0, len(unstable_pairs), batch_size):
        row, column = unstable_pairs[start : start + batch_size].T
        has_both = has_x[row] * has_y[column]
        (mean_x, dx), (mean_y, dy) = _centre_rows(x[row], has_both), _centre_rows(
            y[column], has_both
        )
        products = ((a * b).sum(axis=1) for a, b in ((dx, dx), (dy, dy), (dx, dy)))
        values[1:, row, column] = mean_x, mean_y, *products
    return tiles.Tile(symbols, peers, values)


def _centre_rows(values: np.ndarray, mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's masked mean and deviations. Constant rows give exactly zero deviations."""
    origin = np.take_along_axis(values, mask.argmax(axis=1)[:, None], axis=1)
    offsets = (values - origin) * mask
    mean_offset = offsets.sum(axis=1, keepdims=True) / mask.sum(axis=1, keepdims=True)
    return (origin + mean_offset).ravel(), (offsets - mean_offset) * mask


def _merge_moments(one: np.ndarray, other: np.ndarray) -> np.ndarray:
    """Merge the moments of two spans (Chan, Golub and LeVeque, 1983)."""
    count = one[0] + other[0]
    weight = other[0] / np.maximum(count, 1)
    dx, dy = deltas = other[1:3] - one[1:3]
    correction = one[0] * weight * np.stack([dx * dx, dy * dy, dx * dy])
    return np.concatenate(
        [[count], one[1:3] + weight * deltas, one[3:] + other[3:] + correction]
    )


def _build_return_matrix(spans: pd.DataFrame, hours: pd.Index) -> _ReturnMatrix:
    """Build the return matrix for a strip's symbols at the given hours."""
    symbols = pd.Index(sorted(spans["symbol"]))
    rows = np.repeat(symbols.get_indexer(spans["symbol"]), spans["value"].map(len))
    columns = hours.get_indexer(np.concatenate([*spans["window_start"]]))
    in_hours = columns >= 0
    cells = rows[in_hours], columns[in_hours]
    returns, present = np.zeros((2, len(symbols), len(hours)))
    returns[cells], present[cells] = np.concatenate([*spans["value"]])[in_hours], 1
    return _ReturnMatrix(symbols, returns, present)


def _local_component_roots(
    size: int, sources: np.ndarray, targets: np.ndarray
) -> np.ndarray:
    """Label each node with the smallest node in its connected component within the tile."""
    labels = np.arange(size)
    while not np.array_equal(labels[sources], labels[targets]):
        np.minimum.at(labels, sources, labels[targets])
        np.minimum.at(labels, targets, labels[sources])
        labels = labels[labels]
    return labels
