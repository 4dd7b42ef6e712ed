"""Symbol recommendations using collaborative filtering on user watchlists.

The model is implicit-feedback matrix factorization (Hu, Koren and Volinsky, 2008), fitted by
alternating least squares on all training pairs. Every candidate is then scored for every user, in
blocks that return only the top N per user.
"""

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.ml.recommendation import ALS
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    col,
    collect_list,
    desc,
    explode,
    lit,
    sequence,
    struct,
    unix_micros,
    when,
)

from wickline.operators.watchlists import drop_null_symbols
from wickline.plans import tiles
from wickline.plans.joins import salted_join
from wickline.plans.ordered import OrderedFrame, running_count
from wickline.plans.ranking import top_n
from wickline.session import materialize

# A user needs this many symbols for one of them to be held out.
_MIN_SYMBOLS = 3
_USER_BATCH_SIZE = 4_096
_PAIRS_PER_ALS_BLOCK = 2_000_000


@dataclass(frozen=True)
class FactorizationParams:
    """ALS hyperparameters: latent factor count, confidence weight, regularization and iterations."""

    rank: int = 8
    confidence: float = 4.0
    penalty: float = 0.3
    steps: int = 10


def recommend_symbols(
    interactions: DataFrame,
    count: int = 5,
    params: FactorizationParams = FactorizationParams(),
) -> DataFrame:
    """Return each user's top ``count`` unwatched symbols, given one row per user and symbol."""
    if interactions.isEmpty():
        return interactions.select("user_id", lit(1).alias("suggestion_rank"), "symbol")
    return rank_candidates(
        interactions, *fit_latent_factors(interactions, params), count
    )


def fit_latent_factors(
    interactions: DataFrame, params: FactorizationParams
) -> tuple[DataFrame, DataFrame]:
    """Fit ALS and return the user and symbol factors (``features``), each with a 1-based ``id``."""
    user_ids, symbol_ids = (
        _index_distinct_values(interactions, name) for name in ("user_id", "symbol")
    )
    pairs = salted_join(
        interactions, symbol_ids.toDF("symbol", "item"), ["symbol"], spread_by="user_id"
    )
    pairs = pairs.join(user_ids.toDF("user_id", "user"), "user_id").withColumn(
        "rating", lit(1.0)
    )
    num_blocks = 1 + interactions.count() // _PAIRS_PER_ALS_BLOCK
    model = ALS(
        rank=params.rank,
        alpha=params.confidence,
        regParam=params.penalty,
        maxIter=params.steps,
        implicitPrefs=True,
        numUserBlocks=num_blocks,
        numItemBlocks=num_blocks,
        seed=0,
    ).fit(pairs)
    return user_ids.join(model.userFactors, "id"), symbol_ids.join(
        model.itemFactors, "id"
    )


def rank_candidates(
    interactions: DataFrame,
    user_factors: DataFrame,
    symbol_factors: DataFrame,
    count: int,
) -> DataFrame:
    """Return each user's top unwatched symbols by factor dot product, breaking ties by symbol."""
    cardinalities = interactions.agg(
        approx_count_distinct("user_id"), approx_count_distinct("symbol")
    )
    user_count, symbol_count = cardinalities.first()
    num_blocks = 1 + symbol_count // tiles.BLOCK_SYMBOLS
    num_batches = 1 + user_count // _USER_BATCH_SIZE
    block = tiles.assign_block(num_blocks).alias("block")
    watched_by_block = interactions.groupBy("user_id", block).agg(
        collect_list("symbol").alias("owned")
    )

    def explode_range(stop: int) -> Column:
        return explode(sequence(lit(0).cast("bigint"), lit(stop - 1)))

    def score_block(
        user_batch: pd.DataFrame, symbol_block: pd.DataFrame
    ) -> pd.DataFrame:
        if user_batch.empty or symbol_block.empty:
            return pd.DataFrame()
        symbol_block = symbol_block.set_index("symbol").sort_index()
        scores = (
            np.stack(user_batch["features"]).astype(float)
            @ np.stack(symbol_block["features"]).T
        )
        watched = user_batch["owned"].explode().dropna()
        scores[watched.index, symbol_block.index.get_indexer(watched)] = np.nan
        rows, columns = tiles.top_n_cells(scores, count)
        top_pairs = {
            "user_id": user_batch["user_id"].to_numpy()[rows],
            "symbol": symbol_block.index[columns],
        }
        return pd.DataFrame({**top_pairs, "score": scores[rows, columns]}).dropna()

    users = user_factors.withColumns(
        {"block": explode_range(num_blocks), "crowd": col("id") % num_batches}
    )
    candidates = symbol_factors.select(
        "symbol", "features", block, explode_range(num_batches).alias("crowd")
    )
    scored = (
        users.join(watched_by_block, ["user_id", "block"], "left")
        .groupBy("block", "crowd")
        .cogroup(candidates.groupBy("block", "crowd"))
        .applyInPandas(score_block, "user_id bigint, symbol string, score double")
    )
    ranked = top_n(
        scored, ["user_id"], [desc("score"), "symbol"], count, "suggestion_rank"
    )
    return ranked.select("user_id", "suggestion_rank", "symbol")


def hold_out_latest(watchlists: DataFrame) -> DataFrame:
    """Return user-symbol training pairs, each with the user's ``held_out_symbol``, if any.

    The held-out symbol is the one with the latest first-added time. Symbols without a timestamp
    count as oldest, and ties go to the smallest symbol.
    """
    pairs = (
        drop_null_symbols(watchlists)
        .groupBy("user_id", "symbol")
        .agg(F.min(unix_micros("added_at")).alias("added"))
    )
    latest_first = struct(col("added").isNull(), -col("added"), "symbol")
    held_out = when(F.count("*") >= _MIN_SYMBOLS, F.min(latest_first)["symbol"])
    per_user = pairs.groupBy("user_id").agg(held_out.alias("held_out_symbol"))
    return (
        salted_join(pairs, per_user, ["user_id"], spread_by="symbol")
        .where(~col("symbol").eqNullSafe(col("held_out_symbol")))
        .select("user_id", "symbol", "held_out_symbol")
    )


def evaluate_recommendations(watchlists: DataFrame, count: int = 5) -> DataFrame:
    """Train with each user's latest symbol held out, and join it to their recommendations."""
    training = materialize(hold_out_latest(watchlists))
    held_out = training.select("user_id", "held_out_symbol").distinct()
    return recommend_symbols(training.select("user_id", "symbol"), count).join(
        held_out, "user_id"
    )


def _index_distinct_values(df: DataFrame, column: str) -> DataFrame:
    """Assign an ``id`` to each distinct value of a column, since ALS requires 32-bit integers."""
    values = materialize(df.select(column).distinct())
    return (
        OrderedFrame.by(values, [], [column])
        .running(id=running_count())
        .select(column, "id")
    )
