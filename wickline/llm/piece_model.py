"""Parse a SentencePiece BPE model file into lookup tables for encoding and decoding."""

import itertools
import struct
from collections import defaultdict, deque
from typing import NamedTuple

import numpy as np

SPACE_MARKER = "▁"
NO_TOKEN = -1
NO_MERGE = 2**31 - 1

# Field numbers and enum values from the model file's protobuf schema.
_PIECES, _TRAINER, _NORMALIZER = 1, 2, 3
_TEXT, _SCORE, _KIND = 1, 2, 3
_NORMAL, _UNKNOWN, _CONTROL, _BYTE = 1, 2, 3, 6
_MODEL_TYPE = 3
_SPACE_AS_SUFFIX = 24
_BYTE_FALLBACK = 35
_BEGIN_ID, _END_ID, _UNKNOWN_TEXT = 41, 42, 44
_CHARACTER_MAP = 2
_DUMMY_PREFIX = 3
_SQUEEZE_SPACES = 4
_ESCAPE_SPACES = 5
_BPE_MODEL_TYPE = 2


class PieceTables(NamedTuple):
    """Vocabulary lookup tables. Pieces are bytes, with the space marker replaced by a space."""

    begin_id: int
    end_id: int
    dummy_prefix: bool
    # Indexed by token id: decoded bytes, whether it can be the dummy prefix, and length in bytes.
    surfaces: list[bytes]
    leading_space: np.ndarray
    lengths: np.ndarray
    # The fallback token for each byte, and whether each byte pair (little-endian index) occurs in
    # any piece.
    byte_tokens: np.ndarray
    joinable: np.ndarray
    # Aho-Corasick automaton: the next state by state and byte, the longest piece ending at each
    # state, and each piece's longest proper suffix that is also a piece.
    transitions: np.ndarray
    longest: np.ndarray
    shorter: np.ndarray
    # Indexed by token id and step in its merge history: the rank of that merge, and the leftmost
    # and rightmost tokens just before it.
    step_ranks: np.ndarray
    left_edges: np.ndarray
    right_edges: np.ndarray
    # All mergeable token pairs as sorted ``left * vocab_size + right`` keys, and their merge ranks.
    pairs: np.ndarray
    pair_ranks: np.ndarray


def build_tables(model: bytes) -> PieceTables:
    """Build lookup tables from a BPE model with byte fallback and identity normalization.

    Raises ``ValueError`` for any other kind of model.
    """
    message = _parse_protobuf_fields(model)
    trainer, normalizer = (
        _parse_singular_fields(message[field][0]) for field in (_TRAINER, _NORMALIZER)
    )
    entries = [_parse_singular_fields(entry) for entry in message[_PIECES]]
    piece_types = np.array([entry.get(_KIND, _NORMAL) for entry in entries])
    _check_supported(trainer, normalizer, piece_types)

    def decode_piece(text: bytes, piece_type: int) -> bytes:
        if piece_type == _BYTE:
            return bytes([int(text[1:-1], 16)])
        if piece_type == _UNKNOWN:
            return trainer.get(_UNKNOWN_TEXT, " ⁇ ".encode())
        return (
            b"" if piece_type == _CONTROL else text.replace(SPACE_MARKER.encode(), b" ")
        )

    surfaces = [
        decode_piece(entry[_TEXT], piece_type)
        for entry, piece_type in zip(entries, piece_types)
    ]
    normal_ids = np.flatnonzero(piece_types == _NORMAL).tolist()
    vocab = {surfaces[token].decode(): token for token in normal_ids}
    scores = np.array(
        [struct.unpack("<f", entry.get(_SCORE, bytes(4)))[0] for entry in entries]
    )
    ranks = np.unique(-scores, return_inverse=True)[1].tolist()
    histories = {piece: _trace_merges(piece, vocab, ranks) for piece in vocab}
    # A piece that cannot be built by merging its own characters never appears in an encoding.
    reachable = {
        piece.encode(): vocab[piece] for piece, history in histories.items() if history
    }
    merge_steps = np.zeros(
        (3, len(entries), max(map(len, histories.values()))), np.int32
    )
    for piece, history in histories.items():
        merge_steps[:, vocab[piece], : len(history)] = np.transpose(history)
    merges = sorted(
        (vocab[piece[:split]] * len(entries) + vocab[piece[split:]], ranks[token])
        for piece, token in vocab.items()
        for split in range(1, len(piece))
        if piece[:split] in vocab and piece[split:] in vocab
    )
    joinable = np.zeros(1 << 16, bool)
    joinable[
        [a | b << 8 for piece in reachable for a, b in itertools.pairwise(piece)]
    ] = True
    return PieceTables(
        trainer.get(_BEGIN_ID, 1),
        trainer.get(_END_ID, 2),
        bool(normalizer.get(_DUMMY_PREFIX, True)),
        surfaces,
        (piece_types == _NORMAL) & [text.startswith(b" ") for text in surfaces],
        np.array([len(text) for text in surfaces]),
        np.array(
            sorted(np.flatnonzero(piece_types == _BYTE), key=surfaces.__getitem__)
        ),
        joinable,
        *_build_automaton(reachable, len(entries)),
        *merge_steps,
        *np.array(merges, np.int64).reshape(-1, 2).T.copy(),
    )


def _check_supported(trainer: dict, normalizer: dict, piece_types: np.ndarray) -> None:
    requirements = {
        "be of type BPE": trainer.get(_MODEL_TYPE) == _BPE_MODEL_TYPE,
        "fall back to bytes": trainer.get(_BYTE_FALLBACK),
        "put spaces before words": not trainer.get(_SPACE_AS_SUFFIX),
        "leave characters as they are": not normalizer.get(_CHARACTER_MAP),
        "keep runs of spaces": not normalizer.get(_SQUEEZE_SPACES, True),
        "mark spaces": normalizer.get(_ESCAPE_SPACES, True),
        "have no user-defined or unused pieces": set(piece_types)
        <= {_NORMAL, _UNKNOWN, _CONTROL, _BYTE},
    }
    if unmet := [
        requirement for requirement, is_met in requirements.items() if not is_met
    ]:
        raise ValueError(f"The model must {' and '.join(unmet)}")


def _trace_merges(piece: str, vocab: dict[str, int], ranks: list[int]) -> list[tuple]:
    """Return (rank, leftmost token, rightmost token) for each merge that builds ``piece``.

    The last entry describes the fully merged piece. The list is empty if it is unreachable.
    """
    symbols, history = list(piece), []
    while len(symbols) > 1:
        merged_pairs = map("".join, itertools.pairwise(symbols))
        candidates = [
            (ranks[vocab[text]], index)
            for index, text in enumerate(merged_pairs)
            if text in vocab
        ]
        if not candidates:
            return []
        rank, index = min(candidates)
        history.append((rank, vocab[symbols[0]], vocab[symbols[-1]]))
        symbols[index : index + 2] = [symbols[index] + symbols[index + 1]]
    return [*history, (NO_MERGE, vocab[piece], vocab[piece])]


def _build_automaton(
    pieces: dict[bytes, int], vocab_size: int
) -> tuple[np.ndarray, ...]:
    children, terminal_tokens = [{}], {}
    for piece, token in pieces.items():
        state = 0
        for byte in piece:
            state = children[state].setdefault(byte, len(children))
            if state == len(children):
                children.append({})
        terminal_tokens[state] = token
    transitions = np.zeros((len(children), 256), np.min_scalar_type(len(children)))
    longest_match = np.full(len(children), NO_TOKEN)
    suffix_links = np.full(vocab_size, NO_TOKEN)
    queue = deque([(0, 0)])
    while queue:
        state, failure_state = queue.popleft()
        if state in terminal_tokens:
            suffix_links[terminal_tokens[state]] = longest_match[failure_state]
        longest_match[state] = terminal_tokens.get(state, longest_match[failure_state])
        transitions[state] = transitions[failure_state]
        for byte, child in children[state].items():
            queue.append((child, int(transitions[state, byte])))
            transitions[state, byte] = child
    return transitions, longest_match, suffix_links


def _parse_protobuf_fields(message: bytes) -> dict[int, list]:
    """Map each protobuf field number to its values: integers for varints, otherwise bytes."""
    stream = iter(message)

    def read_varint(byte: int) -> int:
        return byte if byte < 128 else byte - 128 + (read_varint(next(stream)) << 7)

    fields = defaultdict(list)
    for first_byte in stream:
        field_number, wire_type = divmod(read_varint(first_byte), 8)
        value = {1: 8, 5: 4}.get(wire_type) or read_varint(next(stream))
        fields[field_number].append(
            bytes(itertools.islice(stream, value)) if wire_type else value
        )
    return fields


def _parse_singular_fields(message: bytes) -> dict:
    return {
        field_number: values[-1]
        for field_number, values in _parse_protobuf_fields(message).items()
    }
