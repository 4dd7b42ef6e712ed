"""Compute each row's link count and connected component from links between representatives.

Rows that link to each other and to the same other rows, such as exact duplicates, form a duplicate
group, identified by ``twin``. Only the row with the smallest key in each group is compared. A
``node`` is a row's key as a struct, ordered by id.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, nullif, struct, xxhash64

from wickline.llm.arrays import label_connected_components
from wickline.llm.rows import KEY_COLUMNS, KEY_SCHEMA, MAX_ID
from wickline.plans.components import find_component_roots
from wickline.plans.joins import salted_join

LINK_SCHEMA = f"{KEY_SCHEMA}, root_id long, root_version long, n_links long"


def content_digest(*columns: Column) -> Column:
    """Return a 128-bit digest of the columns, used as the duplicate group key."""
    low = xxhash64(*columns)
    high = xxhash64(lit(1), *columns)
    return struct(low.alias("low"), high.alias("high"))


def summarize_links(
    keys: np.ndarray, group_sizes: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Aggregate a task's links from one row per pair to one row per linked node.

    ``keys`` has one row per node, and each link must appear once. Each output row holds a node, the
    smallest node in its component under these links, and the number of rows it links to.
    """
    order = np.lexsort((keys[:, 1], keys[:, 0]))
    ranks = np.argsort(order)
    roots = order[
        label_connected_components(len(keys), ranks[left], ranks[right])[ranks]
    ]
    counts = np.bincount(left, group_sizes[right], len(keys))
    counts += np.bincount(right, group_sizes[left], len(keys))
    return np.column_stack([keys, keys[roots], counts.astype(np.int64)])[counts > 0]


def to_link_batch(summaries: list[np.ndarray]) -> pa.RecordBatch:
    """Convert ``summarize_links`` results to a record batch with ``LINK_SCHEMA``."""
    columns = np.concatenate([np.empty((0, 5), np.int64), *summaries]).T
    return pa.record_batch(
        list(columns), [*KEY_COLUMNS, "root_id", "root_version", "n_links"]
    )


def links_to_edges(links: DataFrame) -> DataFrame:
    """Convert ``LINK_SCHEMA`` rows to edges with columns ``node``, ``other`` and ``n_links``."""
    root = struct(col("root_id").alias("id"), col("root_version").alias("version"))
    return links.select(
        struct(*KEY_COLUMNS).alias("node"), root.alias("other"), "n_links"
    )


def assign_components(
    members: DataFrame, groups: DataFrame, links: DataFrame
) -> DataFrame:
    """Return the key, ``n_links`` and ``root`` node of each row that has a duplicate or a link.

    ``members`` has each row's key and duplicate group (``twin``). ``groups`` has each group's
    smallest ``node`` and its size (``copies``). ``links`` follows ``LINK_SCHEMA``.
    """
    links = links_to_edges(links)
    link_counts = links.groupBy("node").agg(F.sum("n_links").alias("outside"))
    linked_groups = (
        groups.join(link_counts, "node", "left")
        .join(find_component_roots(links), "node", "left")
        .select(
            "twin",
            (coalesce("outside", lit(0)) + col("copies") - 1).alias("n_links"),
            coalesce("root", "node").alias("root"),
        )
        .where(col("n_links") > 0)
    )
    return salted_join(
        members.select(*KEY_COLUMNS, "twin"), linked_groups, ["twin"], spread_by="id"
    ).drop("twin")


def component_columns() -> dict[str, Column]:
    """Return ``n_links`` and ``component_id`` for keyed rows left-joined to ``assign_components``."""
    return {
        "n_links": coalesce("n_links", lit(0)),
        "component_id": nullif(coalesce("root.id", "id"), lit(MAX_ID)),
    }


def is_root() -> Column:
    """Return whether a row left-joined to ``assign_components`` has its component's smallest key."""
    return coalesce(col("root") == struct(*KEY_COLUMNS), lit(True))
