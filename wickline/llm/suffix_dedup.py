"""Exact substring deduplication against earlier documents, using a depth-limited suffix sort.

Suffixes are sorted only on their first ``length`` bytes (their window) with an MSD radix sort.
Singleton groups are dropped after each pass, so the groups left at full depth are exactly the
duplicate windows. Matches are determined by comparing bytes, never hashes.

The leading radix digit, used as the shuffle key, is the window's minimizer: the minimum hash of its
16-byte substrings. Equal windows have equal minimizers, as do most adjacent windows, so a run of
suffixes can be shuffled as one text segment instead of ``length`` bytes per suffix.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, arrow_udf, coalesce, col

from wickline.llm import arrays, parcels
from wickline.llm.parcels import Batches
from wickline.llm.rows import (
    KEY_COLUMNS,
    KEY_SCHEMA,
    MAX_ID,
    hash_keys,
    assign_row_keys,
    unpack_rows,
    use_small_batches,
)
from wickline.session import materialize, staging
from wickline.sources.files import ensure_min_partitions

_SEED_BYTES = 16
_SUFFIX_BATCH_SIZE = 1 << 16
# Uncompressed bytes per byte of input text, for segments and (worst case) for spans.
_STRETCH_BYTES = 6
_SPAN_BYTES = 2
_SPAN_COLUMNS = [*KEY_COLUMNS, "start", "suffixes"]
_SPANS_TYPE = "array<struct<start: int, stop: int>>"


def find_duplicate_spans(
    documents: DataFrame,
    length: int = 50,
    num_passes: int = 2,
    bucket_bytes: int = parcels.BUCKET_BYTES,
) -> DataFrame:
    """Add ``spans``: byte ranges of ``text`` duplicated from documents with a smaller ``doc_id``.

    A byte is in a span if it lies in a window of ``length`` UTF-8 bytes that also occurs in such a
    document. Spans are ``[start, stop)``, maximal and sorted. Duplicates within a single document
    are not marked.

    The shuffle keys are split across ``num_passes`` sequential passes, which together shuffle about
    twice the text size. More passes reduce peak disk usage, but each one rescans the input.

    Null, empty and short texts have no spans. Null ids sort last. Rows that share an id are not
    deduplicated against each other, and every row is returned. Other columns are preserved, except
    an existing ``spans`` column. Texts are never truncated, and empty input gives empty output.
    """
    if length < 1 or num_passes < 1:
        raise ValueError("length and waves must be positive")
    use_small_batches(documents.sparkSession)
    rows, texts = assign_row_keys(documents, "doc_id", col("text").cast("binary"))

    def iter_minimizers(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        return (
            digits
            for _, _, digits in _iter_suffixes(
                *arrays.flatten_bytes(batch["content"]), length
            )
        )

    total_bytes, hot_digits = parcels.profile_size_and_hot_keys(
        texts, iter_minimizers, bucket_bytes / _STRETCH_BYTES / 8
    )
    sorter = _SuffixSort(
        length,
        num_passes,
        parcels.compute_bucket_count(
            texts, total_bytes * _STRETCH_BYTES / num_passes, bucket_bytes
        ),
        parcels.compute_bucket_count(texts, total_bytes * _SPAN_BYTES, bucket_bytes),
        hot_digits,
    )
    texts = ensure_min_partitions(texts).sortWithinPartitions(KEY_COLUMNS)
    with staging(documents.sparkSession) as stage:
        pass_results = []
        for pass_index in range(num_passes):
            split_texts = partial(sorter.stretches, pass_index)
            segments = parcels.shuffle_records(
                texts, split_texts, sorter.buckets, sorter.settle_copies
            )
            pass_results.append(
                stage(
                    parcels.shuffle_records(
                        segments, sorter.repeats, sorter.span_buckets
                    )
                )
            )
        duplicates = parcels.repartition_by_bucket(
            reduce(DataFrame.union, pass_results)
        )
        spans = materialize(
            duplicates.mapInArrow(sorter.spans, f"{KEY_SCHEMA}, spans {_SPANS_TYPE}")
        )
    spans_or_empty = coalesce("spans", array().cast(_SPANS_TYPE))
    return unpack_rows(rows.join(spans, KEY_COLUMNS, "left"), spans=spans_or_empty)


def remove_byte_spans(text: Column, spans: Column) -> Column:
    """Return the UTF-8 bytes outside the spans, which may split characters. Null becomes empty."""

    @arrow_udf("binary")
    def remove_spans(texts: pa.Array, span_lists: pa.Array) -> pa.Array:
        return pa.array(
            map(b"".join, _iter_retained_segments(texts, span_lists)), pa.binary()
        )

    return remove_spans(text.cast("binary"), spans)


def remove_text_spans(text: Column, spans: Column) -> Column:
    """Return the text outside the spans, dropping any partial characters. Nulls are preserved."""

    @arrow_udf("string")
    def remove_spans(texts: pa.Array, span_lists: pa.Array) -> pa.Array:
        retained_texts = [
            "".join(segment.decode(errors="ignore") for segment in segments)
            for segments in _iter_retained_segments(texts, span_lists)
        ]
        return pc.if_else(texts.is_valid(), pa.array(retained_texts, pa.string()), None)

    # Mark as nondeterministic so a filter on the result does not evaluate the UDF twice.
    return remove_spans.asNondeterministic()(text.cast("binary"), spans)


def _iter_retained_segments(
    texts: pa.Array, span_lists: pa.Array
) -> Iterator[list[bytes]]:
    for text, spans in zip(texts.fill_null(b""), span_lists):
        data, spans = text.as_py(), spans.as_py()
        starts = [0, *(span["stop"] for span in spans)]
        stops = [*(span["start"] for span in spans), len(data)]
        yield [data[start:stop] for start, stop in zip(starts, stops)]


@dataclass(frozen=True)
class _SuffixSort:
    """Executor-side steps of the suffix sort.

    Each record represents ``suffixes`` consecutive suffixes of a document, from byte ``start``. Its
    ``text`` holds their windows, or is empty once they are known to be duplicates.
    """

    length: int
    waves: int
    buckets: int
    span_buckets: int
    hot_digits: np.ndarray

    def stretches(self, pass_index: int, batches: Batches) -> Iterator[pa.Table]:
        """Yield this pass's segments: runs of consecutive suffixes that share a leading digit."""
        for batch in batches:
            keys = pa.table(batch.select(KEY_COLUMNS))
            data, offsets = arrays.flatten_bytes(batch["content"])
            for text_indices, positions, digits in _iter_suffixes(
                data, offsets, self.length
            ):
                self._split_hot_digits(data, positions, digits)
                run_starts = np.flatnonzero(
                    arrays.mark_run_starts(text_indices, digits)
                )
                in_pass = digits[run_starts] % self.waves == pass_index
                run_starts, counts = (
                    run_starts[in_pass],
                    np.diff(run_starts, append=len(digits))[in_pass],
                )
                text_indices, starts = text_indices[run_starts], positions[run_starts]
                hashes = arrays.mix64(digits[run_starts])
                sizes = counts + self.length - 1
                text = data[arrays.concat_ranges(starts, sizes)]
                columns = {
                    **{name: keys[name].take(text_indices) for name in KEY_COLUMNS},
                    "start": (starts - offsets[text_indices]).astype(np.int32),
                    "suffixes": counts.astype(np.int32),
                    "digit": (hashes >> 40).astype(np.int32),
                    "text": arrays.to_binary_array(
                        text, arrays.lengths_to_offsets(sizes)
                    ),
                }
                yield parcels.assign_buckets(pa.table(columns), hashes, self.buckets)

    def _split_hot_digits(
        self, data: np.ndarray, positions: np.ndarray, digits: np.ndarray
    ):
        """Replace hot minimizers in place with a hash of the full window to reduce skew."""
        hot_indices, _ = arrays.find_in_sorted(digits, self.hot_digits)
        digits[hot_indices] = arrays.hash_bytes(
            data, positions[hot_indices], np.full(len(hot_indices), self.length)
        )

    def settle_copies(self, records: pa.Table) -> pa.Table:
        """Keep identical segments' text only for the smallest id; mark the rest as duplicates."""
        ids = records["id"].to_numpy()
        texts = records["text"].combine_chunks()
        codes = texts.dictionary_encode().indices.to_numpy()
        min_ids = np.full(len(codes), MAX_ID)
        np.minimum.at(min_ids, codes, ids)
        is_duplicate = (ids > min_ids[codes]) & (pc.binary_length(texts).to_numpy() > 0)
        if not is_duplicate.any():
            return records
        duplicates = records.filter(is_duplicate)
        empty_texts = pa.repeat(pa.scalar(b"", texts.type), len(duplicates))
        duplicates = duplicates.set_column(
            records.column_names.index("text"), "text", empty_texts
        )
        duplicates = parcels.assign_buckets(
            duplicates, hash_keys(duplicates), self.buckets
        )
        return pa.concat_tables([records.filter(~is_duplicate), duplicates])

    def repeats(self, batches: Batches) -> Iterator[pa.Table]:
        """Sort each bucket to find runs of duplicate suffixes, and bucket them by document key."""
        for records in map(self.settle_copies, parcels.received(batches)):
            is_duplicate = pc.binary_length(records["text"]).to_numpy() == 0
            duplicates = [records.select(_SPAN_COLUMNS).filter(is_duplicate)]
            digits = records["digit"].to_numpy()
            order = np.flatnonzero(~is_duplicate)
            order = order[np.argsort(digits[order])]
            order = order[
                _mark_cross_document_digits(
                    digits[order], records["id"].to_numpy()[order]
                )
            ]
            bounds = np.append(
                np.flatnonzero(arrays.mark_run_starts(digits[order])), len(order)
            )
            weights = np.diff(
                arrays.lengths_to_offsets(records["suffixes"].to_numpy()[order])[bounds]
            )
            for chunk in arrays.chunk_by_weight(weights, _SUFFIX_BATCH_SIZE):
                chunk_indices = order[bounds[chunk.start] : bounds[chunk.stop]]
                duplicates.append(self._later_suffixes(records.take(chunk_indices)))
            runs = pa.concat_tables(duplicates)
            yield parcels.assign_buckets(runs, hash_keys(runs), self.span_buckets)

    def _later_suffixes(self, records: pa.Table) -> pa.Table:
        """Find suffixes whose window also occurs under a smaller id, in records sorted by digit."""
        data, offsets = arrays.flatten_bytes(records["text"].combine_chunks())
        counts = records["suffixes"].to_numpy()
        groups = np.cumsum(arrays.mark_run_starts(records["digit"].to_numpy()))
        positions, groups = _group_equal_windows(
            data,
            arrays.concat_ranges(offsets[:-1], counts),
            np.repeat(groups, counts),
            self.length,
        )
        byte_to_segment = np.repeat(
            np.arange(len(records), dtype=np.int32), np.diff(offsets)
        )
        ids = records["id"].to_numpy()[byte_to_segment[positions]]
        min_ids = np.full(len(ids) + 1, MAX_ID)
        np.minimum.at(min_ids, groups, ids)
        duplicates = np.sort(positions[ids > min_ids[groups]])
        run_starts = np.flatnonzero(
            arrays.mark_run_starts(
                duplicates - np.arange(len(duplicates)), byte_to_segment[duplicates]
            )
        )
        segments = byte_to_segment[duplicates[run_starts]]
        starts = (
            records["start"].to_numpy()[segments]
            + duplicates[run_starts]
            - offsets[segments]
        )
        return (
            records.select(KEY_COLUMNS)
            .take(segments)
            .append_column("start", pa.array(starts, pa.int32()))
            .append_column(
                "suffixes",
                pa.array(np.diff(run_starts, append=len(duplicates)), pa.int32()),
            )
        )

    def spans(self, batches: Batches) -> Batches:
        """Merge the windows of each document's duplicate suffixes into maximal spans."""
        for records in parcels.received(batches):
            records = records.sort_by(
                [(name, "ascending") for name in (*KEY_COLUMNS, "start")]
            )
            ids, versions, starts, counts = (
                records[name].to_numpy() for name in _SPAN_COLUMNS
            )
            stops = starts + counts + (self.length - 1)
            is_doc_start = arrays.mark_run_starts(ids, versions)
            is_span_start = is_doc_start | (starts > np.roll(stops, 1))
            spans = pa.StructArray.from_arrays(
                [starts[is_span_start], stops[arrays.mark_run_ends(is_span_start)]],
                ["start", "stop"],
            )
            offsets = np.append(
                np.flatnonzero(is_doc_start[is_span_start]), len(spans)
            ).astype(np.int32)
            columns = [ids[is_doc_start], versions[is_doc_start]]
            yield pa.record_batch(
                [*columns, pa.ListArray.from_arrays(offsets, spans)],
                [*KEY_COLUMNS, "spans"],
            )


def _iter_suffixes(
    data: np.ndarray, offsets: np.ndarray, length: int
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield the text index, position and minimizer of every full-window suffix, in batches."""
    for low in range(0, offsets[-1] - length + 1, _SUFFIX_BATCH_SIZE):
        high = min(low + _SUFFIX_BATCH_SIZE, offsets[-1] - length + 1)
        text_indices = np.arange(
            offsets.searchsorted(low, "right") - 1, offsets.searchsorted(high)
        )
        starts = np.maximum(offsets[text_indices], low)
        counts = np.maximum(
            np.minimum(offsets[text_indices + 1] - length + 1, high) - starts, 0
        )
        positions = arrays.concat_ranges(starts, counts)
        minimizers = _compute_minimizers(data[low : high + length + 7], length)
        yield np.repeat(text_indices, counts), positions, minimizers[positions - low]


def _compute_minimizers(data: np.ndarray, length: int) -> np.ndarray:
    seed_bytes = min(length, _SEED_BYTES)
    words64 = np.ascontiguousarray(arrays.sliding_uint64_view(data))
    if seed_bytes > 8:
        hashes = arrays.mix64(
            words64[: 8 - seed_bytes] * arrays.GOLDEN_RATIO_64
            + words64[seed_bytes - 8 :]
        )
    else:
        hashes = arrays.mix64(words64 << (64 - 8 * seed_bytes))
    seeds_covered = 1
    seeds_per_window = length - seed_bytes + 1
    while seeds_covered < seeds_per_window:
        step = min(seeds_covered, seeds_per_window - seeds_covered)
        hashes = np.minimum(hashes[:-step], hashes[step:])
        seeds_covered += step
    return hashes


def _mark_cross_document_digits(digits: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """Return a mask of the sorted digits that occur with more than one document id."""
    is_run_start = arrays.mark_run_starts(digits)
    groups = np.cumsum(is_run_start) - 1
    return np.bincount(groups, ids != ids[is_run_start][groups])[groups] > 0


def _group_equal_windows(
    data: np.ndarray, positions: np.ndarray, groups: np.ndarray, length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Refine ascending suffix groups by MSD radix sort, dropping singleton groups.

    Each digit is as many bytes as fit alongside the group id in one 64-bit sort key.
    """
    words64 = arrays.sliding_uint64_view(data).byteswap()
    depth = 0
    while depth < length and len(positions):
        width = min(length - depth, (64 - int(groups[-1]).bit_length()) // 8)
        keys = (
            groups.view(np.uint64) << 8 * width
            | words64[depth:][positions] >> 64 - 8 * width
        )
        order = np.argsort(keys, kind="stable")
        is_run_start = arrays.mark_run_starts(keys[order])
        has_match = ~(is_run_start & arrays.mark_run_ends(is_run_start))
        positions = positions[order[has_match]]
        groups = np.cumsum(is_run_start[has_match])
        depth += width
    return positions, groups
