"""Find near-duplicate embeddings using a robust-pruned flat graph.

The graph follows Subramanya et al., "DiskANN" (2019). Vectors are clustered into overlapping
shards of bounded size, each shard builds a pruned graph, and a vector's adjacency lists are merged
across its shards. Each vector then probes its nearest shards with a greedy search from their
medoids, expanding while it finds vectors in range. Matches are verified in double precision, and
recall is audited against brute force.

A vector also probes every shard whose centroid is in range, so a large group of near-duplicates is
split across many tasks without losing links. Tasks return one row per vector, never one per pair.
"""

import itertools
import logging
import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_sort,
    avg,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    desc,
    exists,
    explode,
    first,
    flatten,
    forall,
    greatest,
    least,
    lit,
    min_by,
    pmod,
    row_number,
    sequence,
    size,
    struct,
    try_divide,
    when,
    xxhash64,
)

from wickline.llm import arrays, clusters, flat_graph
from wickline.llm.rows import (
    KEY_COLUMNS,
    assign_row_keys,
    unpack_rows,
    use_small_batches,
)
from wickline.plans.joins import salted_join
from wickline.session import materialize, staging

# Each vector is a member of its two nearest shards. The nearest is its primary shard (``home``).
_SHARDS_PER_VECTOR = 2
_MAX_CHILDREN = 256
_SAMPLES_PER_CHILD = 64
_QUERIES_PER_MEMBER = 2
_QUERY_BATCH_SIZE = 512
# The search runs in single precision, so it uses a slightly lower threshold.
_SEARCH_TOLERANCE = 1e-4
_MAX_SEARCH_ATTEMPTS = 4

logger = logging.getLogger(__name__)

Stage = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class GraphIndex:
    """Parameters for building and searching the graph index.

    ``probes`` is the minimum number of shards searched per vector, and ``beam`` is the beam width.
    A cell with more than ``shard_size`` members is split by k-means, fitted on a sample of about
    64 members per centroid, with at most 256 centroids. Every vector is indexed.
    """

    shard_size: int = 2048
    degree: int = 16
    alpha: float = 1.2
    probes: int = 3
    beam: int = 12

    def __post_init__(self):
        if self.shard_size < 16 or min(self.degree, self.probes, self.beam) < 2:
            raise ValueError(
                f"Shards need 16 vectors, and degree, probes and beam 2: {self}"
            )


class NearDuplicateResult(NamedTuple):
    """The output rows and the link recall measured on the audit sample."""

    rows: DataFrame
    recall: float


def find_near_duplicate_vectors(
    vectors: DataFrame,
    threshold: float = 0.93,
    index: GraphIndex = GraphIndex(),
    min_recall: float = 0.95,
    audited: int = 1000,
) -> NearDuplicateResult:
    """Link rows with the same ``label`` and ``embedding`` cosine similarity >= ``threshold``.

    Adds ``n_links``, ``component_id`` (the smallest ``vec_id`` in the connected component) and
    ``kept``. There are no false positives. Recall is measured by comparing ``audited`` vectors,
    sampled by hash, with all rows. If it is below ``min_recall``, the search is retried with twice
    the probes and beam width, raising ``RuntimeError`` once all attempts are exhausted.

    A row has no links if its label is null, or its vector is null, empty or zero or has a null or
    non-finite component. Vectors of different dimensions never link. Identical rows with the same
    id count as one vector, but all are returned. Null ids sort last. Empty input returns no rows.
    Other columns are preserved unless their names collide with an output column.
    """
    if not 0 < threshold < 1:
        raise ValueError("threshold must lie between 0 and 1")
    use_small_batches(vectors.sparkSession)
    rows, distinct = assign_row_keys(vectors, "vec_id", _comparable_vector())
    with staging(vectors.sparkSession) as stage:
        members = distinct.dropna().withColumn(
            "twin", clusters.content_digest(col("content"))
        )
        points = stage(_distinct_vectors(members))
        ground_truth = stage(_brute_force_link_counts(points, threshold, audited))
        for _ in range(_MAX_SEARCH_ATTEMPTS):
            links = stage(
                _run_probes(
                    _assign_probes(points, index, threshold, stage), index, threshold
                )
            )
            recall = _compute_recall(ground_truth, links)
            logger.info("Audited recall with %s: %.4f", index, recall)
            if recall >= min_recall:
                break
            index = replace(index, probes=2 * index.probes, beam=2 * index.beam)
        else:
            raise RuntimeError(
                f"Recall is {recall:.3f}; try a larger degree or more probes"
            )
        components = materialize(clusters.assign_components(members, points, links))
    columns = clusters.component_columns()
    is_kept = coalesce("root.id", "id") == col("id")
    return NearDuplicateResult(
        unpack_rows(
            rows.join(components, KEY_COLUMNS, "left"), **columns, kept=is_kept
        ),
        recall,
    )


def _comparable_vector() -> Column:
    """Return a struct of the blocking key (``space``) and ``vector``, or null for invalid rows."""
    vector = col("embedding").cast("array<double>")
    is_finite = forall(vector, lambda value: F.abs(value) < math.inf)
    is_valid = (
        col("label").isNotNull() & is_finite & exists(vector, lambda value: value != 0)
    )
    space = xxhash64("label", size(vector))
    return when(
        is_valid, struct(space.alias("space"), col("embedding").alias("vector"))
    )


def _distinct_vectors(members: DataFrame) -> DataFrame:
    """Deduplicate vectors, keeping the smallest key and the row count of each group."""
    return (
        members.groupBy("twin")
        .agg(
            F.min(struct(*KEY_COLUMNS)).alias("node"),
            count("*").alias("copies"),
            first("content").alias("content"),
        )
        .select(
            "twin",
            "node",
            "node.*",
            xxhash64("node").alias("point"),
            "copies",
            "content.*",
        )
    )


def _to_unit_vectors(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    vectors = column.flatten().to_numpy().astype(np.float64).reshape(len(column), -1)
    # Scaling by a power of two is exact, and keeps the squares from overflowing.
    vectors = np.ldexp(
        vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1]
    )
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _assign_probes(
    points: DataFrame, index: GraphIndex, threshold: float, stage: Stage
) -> DataFrame:
    """Return one row per vector and shard (``cell``) to probe, ranked nearest first."""
    probes = points.select(
        *KEY_COLUMNS, "point", "copies", "vector", col("space").alias("cell")
    )
    probes = probes.withColumns({"closeness": lit(0.0), "rank": lit(1)})
    for level in itertools.count():
        oversized_cells = stage(
            probes.groupBy("cell")
            .agg(
                count_if(col("rank") <= _SHARDS_PER_VECTOR).alias("members"),
                count("*").alias("load"),
            )
            .where(col("members") > index.shard_size)
        )
        if oversized_cells.isEmpty():
            return probes
        joined = salted_join(
            probes, oversized_cells, ["cell"], spread_by="point", how="left"
        )
        unsplit = joined.where(col("members").isNull()).select(probes.columns)
        split = _split_oversized_cells(
            joined.where(col("members").isNotNull()), probes, index, threshold, level
        )
        nearest_first = Window.partitionBy(KEY_COLUMNS).orderBy(
            desc("closeness"), "cell"
        )
        probes = stage(
            unsplit.unionByName(split)
            .withColumn("rank", row_number().over(nearest_first))
            .where((col("rank") <= index.probes) | (col("closeness") >= threshold))
        )


def _split_oversized_cells(
    probes: DataFrame,
    template_df: DataFrame,
    index: GraphIndex,
    threshold: float,
    level: int,
) -> DataFrame:
    """Split oversized cells and reassign their probes to the nearest child cells."""
    target_children = ceil(2 * _SHARDS_PER_VECTOR * col("members") / index.shard_size)
    probes = probes.withColumns(
        {
            "children": least(target_children, lit(_MAX_CHILDREN)),
            "blocks": ceil(col("load") / (4 * index.shard_size)),
        }
    )
    hash_bucket = pmod(xxhash64("point", "cell"), col("members"))
    is_sampled = hash_bucket < col("children") * _SAMPLES_PER_CHILD
    sample = probes.where(is_sampled & (col("rank") <= _SHARDS_PER_VECTOR))
    columns = template_df.columns

    def fit_child_centroids(rows: pa.Table) -> pa.Table:
        vectors = _to_unit_vectors(rows.sort_by("point")["vector"])
        centroids = flat_graph.fit_centroids(
            vectors, rows["children"][0].as_py(), level
        )
        return rows.select(["cell", "blocks"])[:1].append_column(
            "centres", [[centroids.ravel()]]
        )

    def assign_child_cells(rows: pa.Table, centroid_table: pa.Table) -> pa.Table:
        if not len(rows):
            return rows.select(columns)
        vectors = _to_unit_vectors(rows["vector"])
        centroids = (
            centroid_table["centres"][0].values.to_numpy().reshape(-1, vectors.shape[1])
        )
        cells = arrays.mix64(
            rows["cell"].to_numpy()[:1] + np.arange(1, len(centroids) + 1)
        )
        # Break ties with a tiny jitter to spread out vectors that the centroids cannot separate.
        jitter = arrays.mix64(rows["point"].to_numpy().view(np.uint64)[:, None] ^ cells)
        similarity = vectors @ centroids.T + jitter * 1e-29
        top_k_cutoff = np.sort(similarity, axis=1)[
            :, -min(index.probes, len(centroids)), None
        ]
        row_idx, cell_idx = np.nonzero(
            similarity >= np.minimum(top_k_cutoff, threshold)
        )
        return (
            rows.drop_columns(["cell", "closeness"])
            .take(row_idx)
            .append_column("cell", [cells[cell_idx].view(np.int64)])
            .append_column("closeness", [similarity[row_idx, cell_idx]])
            .select(columns)
        )

    centroids_df = (
        sample.groupBy("cell")
        .applyInArrow(
            fit_child_centroids, "cell long, blocks long, centres array<double>"
        )
        .select(col("cell").alias("parent"), _explode_blocks().alias("part"), "centres")
    )
    blocks = probes.withColumn("block", pmod("point", "blocks")).groupBy(
        "cell", "block"
    )
    return blocks.cogroup(centroids_df.groupBy("parent", "part")).applyInArrow(
        assign_child_cells, template_df.schema
    )


def _explode_blocks() -> Column:
    return explode(sequence(lit(0), col("blocks") - 1))


def _merge_neighbour_lists(members: DataFrame, index: GraphIndex) -> DataFrame:
    """Build each shard's graph and merge each vector's ``neighbours`` across its shards."""

    def build_shard_graph(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("point")
        points = rows["point"].to_numpy()
        vectors = _to_unit_vectors(rows["vector"]).astype(np.float32)
        sources, targets = flat_graph.build_pruned_edges(
            vectors, index.degree, index.alpha
        )
        offsets = np.searchsorted(sources, np.arange(len(rows) + 1)).astype(np.int32)
        edges = pa.ListArray.from_arrays(offsets, points[targets])
        return pa.table({"point": points, "edges": edges})

    return (
        members.select("cell", "point", "vector")
        .groupBy("cell")
        .applyInArrow(build_shard_graph, "point long, edges array<long>")
        .groupBy("point")
        .agg(
            array_sort(array_distinct(flatten(collect_list("edges")))).alias(
                "neighbours"
            )
        )
    )


def _run_probes(probes: DataFrame, index: GraphIndex, threshold: float) -> DataFrame:
    """Run all probes, replicating heavily queried shards across several query blocks."""
    is_member = col("rank") <= _SHARDS_PER_VECTOR
    is_primary = col("rank") == 1
    routes = probes.groupBy("point").agg(
        min_by("cell", "rank").alias("home"), collect_list("cell").alias("route")
    )
    query_load = count_if(~is_member) / (_QUERIES_PER_MEMBER * index.shard_size)
    block_counts = probes.groupBy("cell").agg(
        greatest(ceil(query_load), lit(1)).alias("blocks")
    )
    point_metadata = routes.join(
        _merge_neighbour_lists(probes.where(is_member), index), "point"
    )
    blocks = when(is_member, sequence(lit(0), col("blocks") - 1)).otherwise(
        array(pmod("point", "blocks"))
    )
    return (
        salted_join(probes, block_counts, ["cell"], spread_by="point")
        .join(point_metadata, "point")
        .withColumns(
            {
                "route": when(is_primary, col("route")),
                "neighbours": when(is_member, col("neighbours")),
                "block": explode(blocks),
            }
        )
        .groupBy("cell", "block")
        .applyInArrow(
            lambda rows: _search_shard(rows, index, threshold), clusters.LINK_SCHEMA
        )
    )


def _search_shard(rows: pa.Table, index: GraphIndex, threshold: float) -> pa.Table:
    """Link one block of queries to the vectors that have this shard as their primary.

    If two vectors probe each other's primary shards, only the lower shard id emits the link.
    """
    rows = rows.sort_by([("rank", "ascending"), ("point", "ascending")])
    cell = rows["cell"][0].as_py()
    ranks = rows["rank"].to_numpy()
    primary_cells = rows["home"].to_numpy()
    n_primary, n_members = np.searchsorted(ranks, [1, _SHARDS_PER_VECTOR], "right")
    vectors_f64 = _to_unit_vectors(rows["vector"])
    matches = np.zeros((len(rows), n_primary), bool)
    if n_primary:
        first_query = n_members if rows["block"][0].as_py() else 0
        for queries, found in _search_graph(
            rows, vectors_f64, n_members, first_query, index, threshold
        ):
            found = found[:, :n_primary]
            query_idx = np.flatnonzero(found.any(axis=1))
            candidate_idx = np.flatnonzero(found.any(axis=0))
            verified = (
                vectors_f64[queries[query_idx]] @ vectors_f64[candidate_idx].T
                >= threshold
            )
            matches[np.ix_(queries[query_idx], candidate_idx)] = (
                found[np.ix_(query_idx, candidate_idx)] & verified
            )
    matches[:n_primary] = np.tril(matches[:n_primary] | matches[:n_primary].T, -1)

    unique_cells, cell_idx = np.unique(primary_cells, return_inverse=True)
    probed_cells, offsets = arrays.flatten_lists(
        rows["route"].combine_chunks()[:n_primary]
    )
    found, positions = arrays.find_in_sorted(
        probed_cells.to_numpy(), unique_cells[unique_cells < cell]
    )
    linked_elsewhere = np.zeros((len(unique_cells), n_primary), bool)
    linked_elsewhere[positions, np.searchsorted(offsets, found, "right") - 1] = True
    left, right = np.nonzero(matches & ~linked_elsewhere[cell_idx])
    keys = np.column_stack([rows[name].to_numpy() for name in KEY_COLUMNS])
    summary = clusters.summarize_links(keys, rows["copies"].to_numpy(), left, right)
    return pa.table(clusters.to_link_batch([summary]))


def _search_graph(
    rows: pa.Table,
    vectors_f64: np.ndarray,
    n_members: int,
    first_query: int,
    index: GraphIndex,
    threshold: float,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of query indices, each with a mask of candidate matches among the members."""
    vectors = vectors_f64.astype(np.float32)
    points = rows["point"].to_numpy()[:n_members]
    order = np.argsort(points)
    neighbours, offsets = arrays.flatten_lists(
        rows["neighbours"].combine_chunks()[:n_members]
    )
    found, positions = arrays.find_in_sorted(neighbours.to_numpy(), points[order])
    sources = np.searchsorted(offsets, found, "right") - 1
    adjacency = flat_graph.build_adjacency(n_members, sources, order[positions])
    medoids = flat_graph.find_medoids(vectors[:n_members])
    for start in range(first_query, len(rows), _QUERY_BATCH_SIZE):
        queries = np.arange(start, min(start + _QUERY_BATCH_SIZE, len(rows)))
        # Shard members also use their own graph node as an entry point.
        self_nodes = np.minimum(queries, n_members)
        entry_points = np.column_stack(
            [np.tile(medoids, (len(queries), 1)), self_nodes]
        )
        min_similarity = threshold - _SEARCH_TOLERANCE
        search = flat_graph.RangeSearch(
            vectors[:n_members], adjacency, vectors[queries], min_similarity
        )
        yield queries, search.run(entry_points, index.beam, 2 * index.degree)


def _brute_force_link_counts(
    points: DataFrame, threshold: float, audited: int
) -> DataFrame:
    """Compute exact link counts by brute force for a sample of ``audited`` vectors."""
    sample = points.orderBy("point").limit(audited).drop("twin", "node").toArrow()
    sample_spaces = sample["space"].to_numpy()

    def count_links(queries: pa.Table, rows: pa.RecordBatch) -> np.ndarray:
        is_linked = (
            _to_unit_vectors(queries["vector"]) @ _to_unit_vectors(rows["vector"]).T
            >= threshold
        )
        is_linked &= queries["point"].to_numpy()[:, None] != rows["point"].to_numpy()
        left, right = np.nonzero(is_linked)
        return np.bincount(left, rows["copies"].to_numpy()[right], len(queries)).astype(
            np.int64
        )

    def count_partition_links(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(len(sample), np.int64)
        for batch in batches:
            batch_spaces = batch["space"].to_numpy()
            for space in np.intersect1d(batch_spaces, sample_spaces):
                queries = sample.filter(sample_spaces == space)
                rows = batch.filter(batch_spaces == space)
                counts[sample_spaces == space] += count_links(queries, rows)
        link_counts = sample.select(KEY_COLUMNS).append_column("links", [counts])
        yield from link_counts.filter(counts > 0).to_batches()

    return (
        points.select("point", "space", "vector", "copies")
        .mapInArrow(count_partition_links, "id long, version long, links long")
        .groupBy(KEY_COLUMNS)
        .agg(F.sum("links").alias("links"))
    )


def _compute_recall(ground_truth: DataFrame, links: DataFrame) -> float:
    """Return the lower of micro-averaged (per link) and macro-averaged (per vector) recall."""
    audited_links = links.join(broadcast(ground_truth), KEY_COLUMNS, "left_semi")
    found_counts = audited_links.groupBy(KEY_COLUMNS).agg(
        F.sum("n_links").alias("found")
    )
    comparison = ground_truth.join(found_counts, KEY_COLUMNS, "left").fillna(
        0, ["found"]
    )
    recalls = try_divide(F.sum("found"), F.sum("links")), avg(
        col("found") / col("links")
    )
    return comparison.agg(coalesce(least(*recalls), lit(1.0))).first()[0]
