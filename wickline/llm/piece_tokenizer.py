"""Linear-time SentencePiece BPE encoding and decoding, using dynamic programming over prefixes.

A token sequence is the BPE encoding of its text if and only if every adjacent pair is compatible,
i.e. is the encoding of its own text (Berglund and van der Merwe, "Formalizing BPE Tokenization",
2023). Each prefix therefore has exactly one possible last token: among the pieces that an automaton
matches at that end position, the one compatible with the last token of the preceding prefix. The
token ids are recovered by backtracking through the DP table.

Texts are split into segments at every byte boundary that no piece can span. The DP tables for all
distinct segments in a batch are filled together, one byte per vectorized step.
"""

from collections.abc import Callable, Iterator
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, make_valid_utf8

from wickline.llm import arrays
from wickline.llm.piece_model import (
    NO_MERGE,
    NO_TOKEN,
    SPACE_MARKER,
    PieceTables,
    build_tables,
)
from wickline.llm.rows import use_small_batches

_TEXT_BATCH_BYTES = 1 << 21
_CACHE_BITS = 21
# Below this many remaining segments, a vectorized step is slower than a scalar loop.
_SMALL_PART_COUNT = 16
_INVALID_BYTE_REPLACEMENTS = dict.fromkeys(
    range(0xDC80, 0xDD00), "\N{REPLACEMENT CHARACTER}"
)


class PieceTokenizer:
    """Column functions that match the sentencepiece library's output for a model file.

    The model is read on the driver and its lookup tables, whose size depends only on the
    vocabulary, are broadcast. Rows are processed independently, so there is no shuffle, duplicate
    rows get identical results, empty input gives empty output, and other columns are ignored.
    """

    def __init__(self, spark: SparkSession, model_path: str):
        use_small_batches(spark)
        tables = build_tables(Path(model_path).read_bytes())
        self._tables = spark.sparkContext.broadcast(tuple(tables))

    def encode(self, text: Column, add_marks: bool = True) -> Column:
        """Encode the full text as token ids, adding BOS and EOS tokens if ``add_marks`` is true.

        Null text is treated as empty and yields no other tokens. Merge ties resolve left to right.
        """
        encode = partial(PieceCodec.encode, add_marks=add_marks)
        return self.apply(encode, "array<int>", make_valid_utf8(text))

    def decode(self, ids: Column) -> Column:
        """Decode token ids to text, skipping BOS/EOS and replacing invalid bytes with U+FFFD.

        A null list decodes to an empty string. An out-of-vocabulary id fails the query.
        """
        tables = self._tables

        # Use a different UDF type from the encoder, or Spark would chain the two and encode again.
        @arrow_udf("string")
        def decode_ids(id_lists: pa.Array) -> pa.Array:
            return PieceCodec(PieceTables(*tables.value)).decode(id_lists)

        return decode_ids(ids)

    def encode_checked(self, text: Column) -> Column:
        """Return a struct of the encoded ``ids`` and an ``is_lossless`` round-trip flag."""

        def check_round_trip(codec: PieceCodec, texts: pa.Array) -> pa.Array:
            ids = codec.encode(texts)
            is_lossless = pc.equal(codec.decode(ids), texts.fill_null(""))
            return pa.StructArray.from_arrays(
                [ids, is_lossless], ["ids", "is_lossless"]
            )

        result_type = "ids array<int>, is_lossless boolean"
        return self.apply(check_round_trip, result_type, make_valid_utf8(text))

    def apply(
        self,
        func: Callable[["PieceCodec", pa.Array], pa.Array],
        result_type: str,
        values: Column,
    ) -> Column:
        """Compute a column by calling ``func`` with a per-task codec and each batch of values."""
        tables = self._tables

        @arrow_udf(result_type)
        def apply_codec(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            codec = PieceCodec(PieceTables(*tables.value))
            for batch in batches:
                yield func(codec, batch)
                arrays.release_memory()

        # Mark as nondeterministic so the optimizer does not re-evaluate the UDF for each reference.
        return apply_codec.asNondeterministic()(values)


class PieceCodec:
    """Encodes and decodes Arrow arrays within one task."""

    def __init__(self, tables: PieceTables):
        self.tables = tables
        self.surfaces = pa.array(tables.surfaces, pa.binary())
        # Direct-mapped cache of token pairs. Each entry is 2 * pair_key + is_compatible.
        self.memo = np.full(1 << _CACHE_BITS, -1)

    def encode(self, texts: pa.Array, add_marks: bool = True) -> pa.Array:
        chunks = arrays.chunk_texts(texts, _TEXT_BATCH_BYTES)
        return pa.concat_arrays(
            [self._encode_texts(texts[chunk], add_marks) for chunk in chunks]
        )

    def decode(self, id_lists: pa.Array) -> pa.Array:
        lengths = pc.list_value_length(id_lists).fill_null(0).to_numpy()
        chunks = arrays.chunk_by_weight(lengths, _TEXT_BATCH_BYTES // 4)
        return pa.concat_arrays(
            [self._decode_lists(id_lists[chunk]) for chunk in chunks]
        )

    def _decode_lists(self, id_lists: pa.Array) -> pa.Array:
        ids, offsets = arrays.flatten_lists(id_lists)
        data, byte_offsets = arrays.flatten_bytes(self.surfaces.take(ids))
        starts = byte_offsets[offsets[:-1]]
        stops = byte_offsets[offsets[1:]]
        if self.tables.dummy_prefix:
            non_empty = np.flatnonzero(stops > starts)
            first_ids = ids.take(
                np.searchsorted(byte_offsets, starts[non_empty], "right") - 1
            )
            starts[non_empty] += self.tables.leading_space[first_ids.to_numpy()]
        texts = [
            _decode_utf8_lossy(data[start:stop].tobytes())
            for start, stop in zip(starts, stops)
        ]
        return pa.array(texts, pa.string())

    def _encode_texts(self, texts: pa.Array, add_marks: bool) -> pa.Array:
        data, offsets = arrays.flatten_bytes(
            pc.replace_substring(texts, SPACE_MARKER, " ")
        )
        if self.tables.dummy_prefix:
            has_text = np.diff(offsets) > 0
            data = np.insert(data, offsets[:-1][has_text], ord(" "))
            offsets = offsets + arrays.lengths_to_offsets(has_text)
        splits = np.ones(offsets[-1] + 1, bool)
        splits[1:] = ~self.tables.joinable[
            np.ndarray((offsets[-1],), "<u2", data, strides=(1,))
        ]
        splits[offsets] = True
        splits = np.flatnonzero(splits)
        segments = arrays.to_binary_array(data, splits).dictionary_encode()
        ids, id_offsets = arrays.flatten_lists(
            self._encode_parts(segments.dictionary).take(segments.indices)
        )
        ids = ids.to_numpy()
        id_offsets = id_offsets[np.searchsorted(splits, offsets)]
        if add_marks:
            special_ids = np.tile(
                [self.tables.begin_id, self.tables.end_id], len(texts)
            )
            ids = np.insert(ids, np.repeat(id_offsets, 2)[1:-1], special_ids)
            id_offsets = id_offsets + 2 * np.arange(len(id_offsets))
        return pa.ListArray.from_arrays(id_offsets.astype(np.int32), ids)

    def _encode_parts(self, segments: pa.Array) -> pa.Array:
        data, offsets = arrays.flatten_bytes(segments)
        last_tokens = self._last_tokens(data, offsets)
        is_token_end = np.zeros(len(data), bool)
        starts, positions = offsets[:-1], offsets[1:] - 1
        while len(positions):
            is_token_end[positions] = True
            positions = positions - self.tables.lengths[last_tokens[positions]]
            starts, positions = (
                starts[positions >= starts],
                positions[positions >= starts],
            )
        id_offsets = np.searchsorted(np.flatnonzero(is_token_end), offsets).astype(
            np.int32
        )
        return pa.ListArray.from_arrays(
            id_offsets, last_tokens[is_token_end].astype(np.int32)
        )

    def _last_tokens(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Build the DP table: the last token of the segment prefix that ends at each byte."""
        tables = self.tables
        last_tokens = tables.byte_tokens[data]
        positions, stops = offsets[:-1], offsets[1:]
        states = np.zeros(len(positions), np.int64)
        depth = 0
        while len(positions) >= _SMALL_PART_COUNT:
            depth += 1
            states = tables.transitions[states, data[positions]].astype(np.int64)
            ends, tokens = positions, tables.longest[states]
            while (matched := tokens != NO_TOKEN).any():
                ends, tokens = ends[matched], tokens[matched]
                lengths = tables.lengths[tokens]
                is_valid = lengths == depth
                to_check = np.flatnonzero(~is_valid)
                is_valid[to_check] = self._compatible(
                    last_tokens[ends[to_check] - lengths[to_check]], tokens[to_check]
                )
                last_tokens[ends[is_valid]] = tokens[is_valid]
                tokens = np.where(is_valid, NO_TOKEN, tables.shorter[tokens])
            active = positions + 1 < stops
            positions = positions[active] + 1
            stops = stops[active]
            states = states[active]
        for position, stop, state in zip(
            positions.tolist(), stops.tolist(), states.tolist()
        ):
            start = position - depth
            self._finish_part(data[start:stop], last_tokens[start:stop], depth, state)
        return last_tokens

    def _finish_part(
        self, data: np.ndarray, last_tokens: np.ndarray, depth: int, state: int
    ) -> None:
        """Fill the rest of one long segment's DP table in place with a scalar loop."""
        tables, pair_cache = self.tables, {}
        for end, byte in enumerate(data[depth:].tobytes(), depth):
            state = tables.transitions.item(state, byte)
            token = tables.longest.item(state)
            while (
                token != NO_TOKEN
                and (prev_end := end - tables.lengths.item(token)) >= 0
            ):
                pair = (last_tokens.item(prev_end), token)
                if pair not in pair_cache:
                    pair_cache[pair] = self._compatible(*np.array(pair)[:, None])[0]
                if pair_cache[pair]:
                    break
                token = tables.shorter.item(token)
            if token != NO_TOKEN:
                last_tokens[end] = token

    def _compatible(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pair_keys = left * len(self.tables.lengths) + right
        slots = (
            pair_keys.view(np.uint64) * arrays.GOLDEN_RATIO_64 >> 64 - _CACHE_BITS
        ).view(np.int64)
        entries = self.memo[slots]
        if len(misses := np.flatnonzero(entries >> 1 != pair_keys)):
            entries[misses] = 2 * pair_keys[misses] + self._stay_apart(
                left[misses], right[misses]
            )
            self.memo[slots[misses]] = entries[misses]
        return entries & 1 == 1

    def _stay_apart(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Replay each pair's merges by rank and check that no cross-boundary merge applies first.

        Rank ties go to the leftmost merge. Byte-fallback tokens never merge.
        """
        tables = self.tables
        is_compatible = np.ones(len(left), bool)
        rows = np.flatnonzero(~np.isin(left, tables.byte_tokens))
        left_steps, right_steps = np.zeros((2, len(rows)), np.int64)
        while len(rows):
            left_index = (left[rows], left_steps)
            right_index = (right[rows], right_steps)
            left_ranks = tables.step_ranks[left_index]
            right_ranks = tables.step_ranks[right_index]
            base_keys = tables.right_edges[left_index].astype(np.int64) * len(
                tables.lengths
            )
            found, pair_indices = arrays.find_in_sorted(
                base_keys + tables.left_edges[right_index], tables.pairs
            )
            cross_ranks = tables.pair_ranks[pair_indices]
            is_compatible[rows[found]] = (cross_ranks >= left_ranks[found]) | (
                cross_ranks > right_ranks[found]
            )
            active = is_compatible[rows] & (
                np.minimum(left_ranks, right_ranks) != NO_MERGE
            )
            left_steps = (left_steps + (left_ranks <= right_ranks))[active]
            right_steps = (right_steps + (left_ranks > right_ranks))[active]
            rows = rows[active]
        return is_compatible


def _decode_utf8_lossy(data: bytes) -> str:
    try:
        return data.decode()
    except UnicodeDecodeError:
        return data.decode(errors="surrogateescape").translate(
            _INVALID_BYTE_REPLACEMENTS
        )
