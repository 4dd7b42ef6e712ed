"""Exact Jaccard similarity self-join on word shingles, using a token-group matrix index.

The index follows Li, Yu and Koudas, "LES3: Learning-based Exact Set Similarity Search" (2021).
Similar documents are grouped, and each matrix row holds the union of a group's tokens. A query's
overlap with the union is an upper bound on its overlap with any member, so members are compared
only with queries whose bound meets the threshold. A token is the 64-bit hash of a shingle.

Three optimizations keep the matrix small and sparse without losing links. Tokens unique to one
document are counted but not stored. Documents that differ only in such tokens, like copies of a
form letter, are collapsed into one representative. Prefix filtering compares a query only with
groups that contain one of its rarest tokens, so boilerplate does not generate candidate pairs.

Counting links requires comparing every pair of groups in a cluster of near duplicates.
Deduplication needs only the connected components, so it connects each large cluster (a
``family``) first and then skips comparisons between its groups.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial
from typing import NamedTuple, TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_max,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    flatten,
    greatest,
    least,
    lit,
    pmod,
    shiftright,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from wickline.llm import arrays, clusters, parcels
from wickline.llm.parcels import Batches
from wickline.llm.rows import (
    KEY_COLUMNS,
    KEY_SCHEMA,
    hash_keys,
    assign_row_keys,
    unpack_rows,
    use_small_batches,
)
from wickline.plans.components import find_component_roots
from wickline.plans.joins import salted_join
from wickline.session import materialize, staging
from wickline.sources.files import ensure_min_partitions

THRESHOLD = 0.75
SHINGLE_WORDS = 5
GROUP_SIZE = 512

_IN_WORD = ~np.isin(np.arange(256), list(b" \t\n\v\f\r"))
_TEXT_BYTES_AT_ONCE = 1 << 19
_POSTING_BYTES = 32
_TEXT_BYTES_PER_WORD = 6
_GROUP_TOKENS = 1 << 18
_CELLS_AT_ONCE = 1 << 21
# An anchor is considered hot if its sets span more than this many groups.
_CROWD_GROUPS = 8
# Sentinel frequencies that mark a set-size record and a hot token, respectively.
_SIZE, _HOT = 0, 2**31 - 1

_Counts = TypeVar("_Counts", np.ndarray, Column)


def find_similar_documents(
    documents: DataFrame,
    threshold: float = THRESHOLD,
    shingle_words: int = SHINGLE_WORDS,
    group_size: int = GROUP_SIZE,
    bucket_bytes: int = parcels.BUCKET_BYTES,
) -> DataFrame:
    """Link documents whose shingle sets have a Jaccard similarity of at least ``threshold``.

    Adds ``n_shingles``, ``n_links`` (the number of other documents linked directly) and
    ``component_id`` (the minimum ``doc_id`` in the connected component). Words are split on ASCII
    whitespace, and A-Z is lowercased. A text shorter than ``shingle_words`` words is one shingle.

    Null or blank texts have no shingles or links. Rows with the same id and text count as one
    document, but all of them are returned. Null ids sort last, and a component with only null ids
    has a null ``component_id``. Texts are not truncated, and empty input returns no rows. Other
    columns are preserved unless their names collide with an output column.
    """
    linked = _with_similarity_links(
        documents,
        threshold,
        shingle_words,
        group_size,
        bucket_bytes,
        _GroupSearch.all_links,
    )
    return unpack_rows(linked, n_shingles=col("size"), **clusters.component_columns())


def drop_near_duplicates(
    documents: DataFrame,
    threshold: float = THRESHOLD,
    shingle_words: int = SHINGLE_WORDS,
    group_size: int = GROUP_SIZE,
    bucket_bytes: int = parcels.BUCKET_BYTES,
) -> DataFrame:
    """Keep one row per component of ``find_similar_documents``, with its original columns.

    The row with the smallest id is kept. Ties are broken by a hash of the text.
    """
    linked = _with_similarity_links(
        documents,
        threshold,
        shingle_words,
        group_size,
        bucket_bytes,
        _GroupSearch.connecting_links,
    )
    return unpack_rows(
        linked.where(clusters.is_root())
        .select("row", *KEY_COLUMNS)
        .dropDuplicates(KEY_COLUMNS)
    )


def _with_similarity_links(
    documents: DataFrame,
    threshold: float,
    shingle_words: int,
    group_size: int,
    bucket_bytes: int,
    find_links: Callable[["_GroupSearch", DataFrame], DataFrame],
) -> DataFrame:
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1")
    use_small_batches(documents.sparkSession)
    min_similarity = Fraction(threshold).limit_denominator(10_000)
    rows, texts = assign_row_keys(documents, "doc_id", col("text").cast("binary"))
    with staging(documents.sparkSession) as stage:
        token_sets = stage(
            _build_token_sets(texts, shingle_words, min_similarity, bucket_bytes)
        )
        candidate_sets = token_sets.where(col("n_tokens") > 0)
        classes = stage(
            candidate_sets.groupBy("twin", "anchor", "n_tokens").agg(
                F.min(struct(*KEY_COLUMNS)).alias("node"), count("*").alias("copies")
            )
        )
        search = _GroupSearch(candidate_sets, min_similarity, group_size, stage)
        links = find_links(search, classes.withColumn("family", lit(None).cast("long")))
        linked = clusters.assign_components(candidate_sets, classes, links)
        results = materialize(
            token_sets.select(*KEY_COLUMNS, "size").join(linked, KEY_COLUMNS, "left")
        )
    return rows.join(results, KEY_COLUMNS)


def _build_token_sets(
    texts: DataFrame, words: int, share: Fraction, bucket_bytes: int
) -> DataFrame:
    """Return each document's set ``size`` and the ``tokens`` it shares with others, rarest first.

    ``tokens`` is empty if the document shares too few to meet the threshold.
    """
    text_bytes, hot_tokens = parcels.profile_size_and_hot_keys(
        texts,
        lambda batch: (tokens for _, tokens, _ in _shingle_batches([batch], words)),
        bucket_bytes / _POSTING_BYTES / 16,
    )
    estimated_postings = text_bytes / _TEXT_BYTES_PER_WORD
    num_buckets = parcels.compute_bucket_count(
        texts, estimated_postings * _POSTING_BYTES, bucket_bytes
    )
    counter = _DocumentFrequencyCounter(words, share, num_buckets, hot_tokens)
    by_token = parcels.shuffle_records(
        ensure_min_partitions(texts), counter.postings, num_buckets
    )
    by_document = parcels.shuffle_records(
        by_token, counter.shared_postings, num_buckets
    )
    token_sets = by_document.mapInArrow(
        counter.sets, f"{KEY_SCHEMA}, size long, tokens array<long>"
    )
    # Sets with the same size and shared tokens are equally similar to every other set. They form
    # one equivalence class (``twin``) if those tokens are also enough to link them to each other.
    num_shared = F.size("tokens").cast("long")
    size = col("size")
    singleton_key = when(
        ~_meets_threshold(num_shared, 2 * size - num_shared, share),
        struct(*KEY_COLUMNS),
    )
    # Pick the anchor from the most frequent tokens. Anchoring a near duplicate on its rare edits
    # would isolate it in a group that must then be compared with the rest of its cluster.
    min_overlap = greatest(_min_overlap(size, share), lit(1))
    return token_sets.withColumns(
        {
            "n_tokens": num_shared,
            "anchor": array_max(F.slice("tokens", -min_overlap, min_overlap)),
            "twin": clusters.content_digest(col("tokens"), size, singleton_key),
        }
    )


@dataclass(frozen=True)
class _DocumentFrequencyCounter:
    """Executor-side steps that compute the document frequency of each token."""

    words: int
    share: Fraction
    buckets: int
    hot_tokens: np.ndarray

    def postings(self, batches: Batches) -> Iterator[pa.Table]:
        """Bucket postings by token. Hot tokens need no count and are bucketed by document."""
        for keys, tokens, sizes in _shingle_batches(batches, self.words):
            doc_indices = np.arange(len(keys))
            row_indices = np.concatenate([doc_indices, np.repeat(doc_indices, sizes)])
            frequencies = np.ones(len(tokens), np.int32)
            frequencies[arrays.find_in_sorted(tokens, self.hot_tokens)[0]] = _HOT
            frequencies = np.concatenate(
                [np.full(len(keys), _SIZE, np.int32), frequencies]
            )
            tokens = np.concatenate([sizes.view(np.uint64), tokens])
            columns = {name: keys[name].take(row_indices) for name in KEY_COLUMNS}
            columns |= {"token": tokens.view(np.int64), "frequency": frequencies}
            hashes = np.where(frequencies == 1, tokens, hash_keys(keys)[row_indices])
            yield parcels.assign_buckets(pa.table(columns), hashes, self.buckets)

    def shared_postings(self, batches: Batches) -> Iterator[pa.Table]:
        """Count tokens, drop those unique to one document, and rebucket the rest by document."""
        for records in parcels.received(batches):
            frequencies = records["frequency"].to_numpy().copy()
            needs_count = frequencies == 1
            tokens = records["token"].to_numpy()[needs_count]
            _, inverse, counts = np.unique(
                tokens, return_inverse=True, return_counts=True
            )
            frequencies[needs_count] = counts[inverse]
            records = records.select([*KEY_COLUMNS, "token"]).append_column(
                "frequency", [frequencies]
            )
            records = records.filter(frequencies != 1)
            yield parcels.assign_buckets(records, hash_keys(records), self.buckets)

    def sets(self, batches: Batches) -> Batches:
        sort_columns = [*KEY_COLUMNS, "frequency", "token"]
        for records in parcels.received(batches):
            records = records.sort_by([(name, "ascending") for name in sort_columns])
            ids, versions, frequencies, tokens = (
                records[name].to_numpy() for name in sort_columns
            )
            doc_starts = np.flatnonzero(frequencies == _SIZE)
            sizes = tokens[doc_starts]
            num_shared = np.diff(doc_starts, append=len(ids)) - 1
            num_shared[~_meets_threshold(num_shared, sizes, self.share)] = 0
            token_lists = pa.ListArray.from_arrays(
                arrays.lengths_to_offsets(num_shared).astype(np.int32),
                tokens[arrays.concat_ranges(doc_starts + 1, num_shared)],
            )
            yield pa.record_batch(
                [ids[doc_starts], versions[doc_starts], sizes, token_lists],
                [*KEY_COLUMNS, "size", "tokens"],
            )


def _shingle_batches(
    batches: Iterable[pa.RecordBatch], words: int
) -> Iterator[tuple[pa.Table, np.ndarray, np.ndarray]]:
    """Yield the keys, distinct tokens and per-document token counts for each chunk of documents."""
    for batch in batches:
        for chunk in arrays.chunk_texts(batch["content"], _TEXT_BYTES_AT_ONCE):
            data, offsets = arrays.flatten_bytes(batch["content"][chunk])
            starts, lengths, counts = arrays.find_words(_IN_WORD[data], offsets)
            # Pad each text with empty words so that a short text still produces one shingle.
            padded_offsets = arrays.lengths_to_offsets(counts + words)
            hashes = np.zeros(padded_offsets[-1], np.uint64)
            hashes[arrays.concat_ranges(padded_offsets[:-1], counts)] = (
                arrays.hash_bytes(arrays.ASCII_LOWER[data], starts, lengths)
            )
            tokens = arrays.mix64(hashes)
            for step in range(1, words):
                tokens = arrays.mix64(tokens[:-1] + hashes[step:])
            counts = np.maximum(counts - words + 1, counts > 0)
            tokens = tokens[arrays.concat_ranges(padded_offsets[:-1], counts)]
            for doc_tokens in np.split(tokens, np.cumsum(counts)[:-1]):
                doc_tokens.sort()
            doc_indices = np.repeat(np.arange(len(counts)), counts)
            is_distinct = arrays.mark_run_starts(doc_indices, tokens)
            sizes = np.bincount(doc_indices[is_distinct], minlength=len(counts))
            yield pa.table(batch.select(KEY_COLUMNS)[chunk]), tokens[is_distinct], sizes


@dataclass(frozen=True)
class _GroupSearch:
    """Finds similarity links between equivalence classes of ``sets``.

    Classes with the same ``family`` are already known to be connected.
    """

    sets: DataFrame
    share: Fraction
    group_size: int
    stage: Callable[[DataFrame], DataFrame]

    def all_links(self, classes: DataFrame) -> DataFrame:
        """Return all links except those between two groups of the same ``family``."""
        matrix = self.stage(self._matrix(classes))
        return self._links(matrix, _find_candidate_group_pairs(matrix))

    def connecting_links(self, classes: DataFrame) -> DataFrame:
        """Return a subset of the links that yields the same connected components.

        Each hot anchor's groups are first compared along the edges of a binary tree, and the tree
        roots are compared with each other. Each large component this finds is regrouped as a
        ``family``, and the remaining classes are compared against it.
        """
        hot_anchors = self.stage(
            self._split_anchors(classes).where(col("parts") > _CROWD_GROUPS)
        )
        if hot_anchors.isEmpty():
            return self.all_links(classes)
        hot_classes = salted_join(
            classes, hot_anchors.select("anchor"), ["anchor"], spread_by="node"
        )
        matrix = self.stage(self._matrix(hot_classes))
        part = col("part")
        tree_edges = matrix.where(part > 0).select(
            "group", _group_key(shiftright(part, 1))
        )
        initial_links = self._links(
            matrix,
            _find_candidate_group_pairs(matrix.where(part == 0)).union(tree_edges),
        )

        roots = find_component_roots(clusters.links_to_edges(initial_links))
        large_components = (
            roots.groupBy("root").count().where(col("count") > self.group_size)
        )
        members = salted_join(
            roots, large_components.select("root"), ["root"], spread_by="node"
        )
        family_id = when(col("root").isNotNull(), xxhash64("root"))
        regrouped = classes.join(members, "node", "left").withColumns(
            {"family": family_id, "anchor": coalesce(family_id, "anchor")}
        )
        return initial_links.union(self.all_links(self.stage(regrouped)))

    def _split_anchors(self, classes: DataFrame) -> DataFrame:
        load_factor = greatest(
            count("*") / self.group_size, F.sum("n_tokens") / _GROUP_TOKENS
        )
        return (
            classes.groupBy("anchor")
            .agg(ceil(load_factor).alias("parts"))
            .where(col("parts") > 1)
        )

    def _matrix(self, classes: DataFrame) -> DataFrame:
        """Build one row per group with its ``members``, token ``union`` and prefix tokens.

        Sets are grouped by ``anchor``, the largest hash among a set's most frequent tokens, which
        similar sets usually share. Large groups are split to bound the number of sets and tokens
        per row.
        """
        part = pmod(xxhash64("node"), coalesce("parts", lit(1)))
        assignments = salted_join(
            classes,
            self._split_anchors(classes),
            ["anchor"],
            spread_by="node",
            how="left",
        ).select("node.*", "copies", "anchor", "family", part.alias("part"))
        return (
            self.sets.select(*KEY_COLUMNS, "size", "n_tokens", "tokens")
            .join(assignments, KEY_COLUMNS)
            .groupBy("anchor", "part", "family")
            .agg(
                collect_list(struct(*KEY_COLUMNS, "size", "copies", "tokens")).alias(
                    "members"
                ),
                F.sum("n_tokens").alias("weight"),
            )
            .withColumns(
                {
                    "group": _group_key(col("part")),
                    "union": sort_array(_token_union(col("members.tokens"))),
                    "as_larger": _prefix_tokens(self.share),
                    "as_smaller": _prefix_tokens(2 * self.share / (1 + self.share)),
                }
            )
        )

    def _links(self, matrix: DataFrame, candidate_pairs: DataFrame) -> DataFrame:
        """Compare each group with itself and with the ``queries`` of the groups that probe it."""
        probe_groups = matrix.select(
            col("group").alias("guest"), col("members").alias("queries")
        )
        joined_pairs = candidate_pairs.join(probe_groups, "guest").join(matrix, "group")
        blocks = joined_pairs.select("members", "union", "queries").unionByName(
            matrix.select("members", "union"), allowMissingColumns=True
        )
        verify_batches = partial(
            map, partial(_verify_candidate_groups, share=self.share)
        )
        return self.stage(blocks.mapInArrow(verify_batches, clusters.LINK_SCHEMA))


def _group_key(part: Column) -> Column:
    return xxhash64("anchor", part)


def _token_union(tokens: Column) -> Column:
    return array_distinct(flatten(tokens))


def _min_overlap(size: Column, share: Fraction) -> Column:
    return ceil(size * share.numerator / share.denominator).cast("int")


def _prefix_tokens(min_overlap_ratio: Fraction) -> Column:
    """Return the union of the members' prefix-filter tokens.

    Any set that overlaps a member by at least ``min_overlap_ratio`` must contain one of them.
    """

    def get_prefix(member: Column) -> Column:
        prefix_length = (
            F.size(member["tokens"])
            - _min_overlap(member["size"], min_overlap_ratio)
            + 1
        )
        return F.slice(member["tokens"], 1, greatest(prefix_length, lit(0)))

    return _token_union(transform("members", get_prefix))


def _find_candidate_group_pairs(matrix: DataFrame) -> DataFrame:
    """Return pairs of groups that share a prefix token and are not in the same ``family``.

    The group with the lower ``weight`` is the probe side, returned as ``guest``.
    """

    def build_postings(prefix_column: str, family_alias: str) -> DataFrame:
        group = struct("weight", "group").alias(prefix_column)
        return matrix.select(
            explode(prefix_column).alias("token"),
            group,
            col("family").alias(family_alias),
        )

    larger = build_postings("as_larger", "family")
    smaller = build_postings("as_smaller", "other")
    other_family = col("other")
    sides = ("as_larger", "as_smaller")
    # Join to distinct families before expanding to groups, so same-family pairs are never built.
    family_tokens = (
        smaller.where(other_family.isNotNull()).select("token", other_family).distinct()
    )
    cross_family = larger.join(family_tokens, "token").where(
        ~other_family.eqNullSafe(col("family"))
    )
    return (
        larger.join(smaller.where(other_family.isNull()), "token")
        .unionByName(cross_family.join(smaller, ["token", "other"]))
        .where(col("as_larger") != col("as_smaller"))
        .select(
            least(*sides)["group"].alias("guest"),
            greatest(*sides)["group"].alias("group"),
        )
        .distinct()
    )


class _TokenSets(NamedTuple):
    """Token sets as flat arrays. ``owners`` holds the row index of each entry in ``tokens``."""

    keys: np.ndarray
    sizes: np.ndarray
    copies: np.ndarray
    owners: np.ndarray
    tokens: np.ndarray


def _iter_token_sets(member_lists: pa.Array) -> Iterator[_TokenSets]:
    members, group_offsets = arrays.flatten_lists(member_lists)
    tokens, token_offsets = arrays.flatten_lists(members.field("tokens"))
    tokens = tokens.to_numpy()
    counts = np.diff(token_offsets)
    keys = np.column_stack([members.field(name).to_numpy() for name in KEY_COLUMNS])
    sizes, copies = (members.field(name).to_numpy() for name in ("size", "copies"))
    for start, stop in zip(group_offsets, group_offsets[1:]):
        row_indices = np.repeat(np.arange(stop - start), counts[start:stop])
        group_tokens = tokens[token_offsets[start] : token_offsets[stop]]
        yield _TokenSets(
            keys[start:stop],
            sizes[start:stop],
            copies[start:stop],
            row_indices,
            group_tokens,
        )


def _verify_candidate_groups(blocks: pa.RecordBatch, share: Fraction) -> pa.RecordBatch:
    unions, offsets = arrays.flatten_lists(blocks["union"])
    unions = np.split(unions.to_numpy(), offsets[1:-1])
    summaries = []
    for members, queries, union in zip(
        _iter_token_sets(blocks["members"]), _iter_token_sets(blocks["queries"]), unions
    ):
        if len(queries.keys):
            left, right = _find_similar_pairs(queries, members, union, share)
            left = left + len(members.keys)
        else:
            left, right = _find_similar_pairs(members, members, union, share)
            left, right = left[left < right], right[left < right]
        if len(left):
            keys = np.concatenate([members.keys, queries.keys])
            copies = np.concatenate([members.copies, queries.copies])
            summaries.append(clusters.summarize_links(keys, copies, left, right))
    return clusters.to_link_batch(summaries)


def _find_similar_pairs(
    queries: _TokenSets, members: _TokenSets, union: np.ndarray, share: Fraction
) -> tuple[np.ndarray, np.ndarray]:
    """Prune queries by their overlap with the group's union, then compare the rest exactly."""
    in_union, query_columns = arrays.find_in_sorted(queries.tokens, union)
    query_indices = queries.owners[in_union]
    upper_bounds = np.bincount(query_indices, minlength=len(queries.keys))
    is_candidate = _meets_threshold(
        upper_bounds, np.maximum(queries.sizes, members.sizes.min()), share
    )
    candidates = np.flatnonzero(is_candidate)
    if not len(candidates):
        return candidates, candidates
    query_rows = np.searchsorted(candidates, query_indices[is_candidate[query_indices]])
    query_columns = query_columns[is_candidate[query_indices]]
    member_columns = np.searchsorted(union, members.tokens)
    overlaps = np.zeros((len(candidates), len(members.keys)), np.int64)
    chunk_width = _CELLS_AT_ONCE // max(overlaps.shape) + 1
    for start in range(0, len(union), chunk_width):
        columns = range(start, min(start + chunk_width, len(union)))
        query_matrix = _build_incidence_matrix(
            len(candidates), query_rows, query_columns, columns
        )
        member_matrix = _build_incidence_matrix(
            len(members.keys), members.owners, member_columns, columns
        )
        overlaps += (query_matrix @ member_matrix.T).astype(np.int64)
    union_sizes = queries.sizes[candidates, None] + members.sizes - overlaps
    left, right = np.nonzero(_meets_threshold(overlaps, union_sizes, share))
    return candidates[left], right


def _build_incidence_matrix(
    num_rows: int, rows: np.ndarray, columns: np.ndarray, column_range: range
) -> np.ndarray:
    in_range = (columns >= column_range.start) & (columns < column_range.stop)
    matrix = np.zeros((num_rows, len(column_range)), np.float32)
    matrix[rows[in_range], columns[in_range] - column_range.start] = 1
    return matrix


def _meets_threshold(overlap: _Counts, whole: _Counts, share: Fraction) -> _Counts:
    return overlap * share.denominator >= whole * share.numerator
