"""Document fingerprinting by winnowing, using only built-in DataFrame functions.

The method is from Schleimer, Wilkerson and Aiken, "Winnowing: Local Algorithms for Document
Fingerprinting" (2003). The minimum of every ``window`` consecutive k-gram hashes is selected along
with its position, taking the rightmost on a tie. Two texts that share a sequence of
``window + k - 1`` words are guaranteed to share a fingerprint within it, and shared sequences of
fewer than ``k`` words are ignored.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    array_join,
    array_repeat,
    array_union,
    coalesce,
    col,
    concat,
    concat_ws,
    greatest,
    inline,
    least,
    lit,
    lower,
    regexp_extract_all,
    shiftleft,
    size,
    struct,
    transform,
    try_divide,
    xxhash64,
    zip_with,
)

from wickline.plans.joins import balanced_join
from wickline.session import materialize

# CJK text may not be separated by spaces, so each CJK character is tokenized as its own word.
_WORD_PATTERN = r"[^\s\x{2E80}-\x{D7AF}]+|\S"
_LOW_32_BITS_MASK = 2**32 - 1


def compute_fingerprints(text: Column, k: int = 5, window: int = 8) -> Column:
    """Return ordered fingerprints as structs of ``position`` (zero-based word index) and ``hash``.

    Differences in case and whitespace are ignored. Null or blank text has no fingerprints; any
    other text has at least one, however short it is. Runtime is linear in the text length. The
    result depends only on the text, so identical texts have identical fingerprints.
    """
    if k < 1 or window < 1:
        raise ValueError("k and window must be positive")
    words = regexp_extract_all(lower(coalesce(text, lit(""))), lit(_WORD_PATTERN), 0)
    # Pad with zeros so a text shorter than k words still produces one k-gram.
    padding = array_repeat(lit(0).cast("long"), k - 1)
    word_hashes = concat(transform(words, lambda word: xxhash64(word)), padding)
    kgram_hashes = _bind(word_hashes, lambda hashes: _rolling_hashes(hashes, k))
    return _bind(kgram_hashes, lambda hashes: _winnow(hashes, window))


def jaccard_similarity(left: Column, right: Column) -> Column:
    """Return the Jaccard similarity of two fingerprint arrays' hashes, or 1 if both are empty."""
    intersection_size = size(array_intersect(left["hash"], right["hash"]))
    union_size = size(array_union(left["hash"], right["hash"]))
    return coalesce(try_divide(intersection_size, union_size), lit(1.0))


def format_fingerprints(fingerprints: Column) -> Column:
    """Format fingerprints as space-separated ``position:HASH`` entries."""
    entries = transform(
        fingerprints, lambda fp: concat_ws(":", fp["position"], F.hex(fp["hash"]))
    )
    return array_join(entries, " ")


def find_passage_sources(
    documents: DataFrame, k: int = 5, window: int = 8
) -> DataFrame:
    """Find each fingerprint's first occurrence, if it is in a document with a smaller ID.

    Returns ``doc_id``, ``position``, ``first_doc_id`` and ``first_position``, with one row per
    repeated fingerprint rather than per document pair. Rows without an ID or text are skipped,
    duplicate input rows produce duplicate output rows, and other columns are ignored.
    """
    valid_docs = documents.where(col("doc_id").isNotNull())
    fingerprints = materialize(
        valid_docs.select(
            "doc_id", inline(compute_fingerprints(col("text"), k, window))
        )
    )
    first_occurrences = (
        fingerprints.groupBy("hash")
        .agg(
            F.min(struct("doc_id", "position")).alias("first"),
            F.max("doc_id").alias("last_id"),
        )
        .where(col("first.doc_id") < col("last_id"))
    )
    return (
        balanced_join(fingerprints, first_occurrences, ["hash"], spread_by="doc_id")
        .where(col("first.doc_id") < col("doc_id"))
        .select(
            "doc_id",
            "position",
            col("first.doc_id").alias("first_doc_id"),
            col("first.position").alias("first_position"),
        )
    )


def _bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``func``.

    An expression referenced directly inside a lambda would be re-evaluated for every element.
    """
    return transform(array(value), func)[0]


def _count_windows(num_items: Column, window_size: Column) -> Column:
    """Count the sliding windows over ``num_items`` items. Non-empty input has at least one."""
    return greatest(num_items - window_size + 1, least(num_items, lit(1)))


def _rolling_hashes(word_hashes: Column, k: int) -> Column:
    """Compute the Karp-Rabin rolling hash over GF(2) of every k-gram.

    Each step shifts left by one bit and XORs in the next word hash. The steps are vectorized across
    all positions, which gives the same values as rolling the hash along the text.
    """
    num_kgrams = _count_windows(size(word_hashes) - (k - 1), k)
    kgram_hashes = F.slice(word_hashes, 1, num_kgrams)
    for start in range(2, k + 1):
        next_hashes = F.slice(word_hashes, start, num_kgrams)
        kgram_hashes = zip_with(
            kgram_hashes, next_hashes, lambda acc, x: shiftleft(acc, 1).bitwiseXOR(x)
        )
    return kgram_hashes


def _winnow(hashes: Column, window: int) -> Column:
    """Select the minimum hash in each window, comparing only the upper 32 bits.

    The lower 32 bits of a sort key decrease with position, so ties resolve to the rightmost hash.
    The sliding window minima are computed by doubling the span covered in each pass.
    """

    def extend_span(keys: Column, step: int) -> Column:
        shifted_keys = F.slice(keys, step + 1, size(keys))
        return zip_with(keys, shifted_keys, lambda left, right: least(left, right))

    def to_fingerprint(key: Column) -> Column:
        position = (_LOW_32_BITS_MASK - key.bitwiseAND(_LOW_32_BITS_MASK)).cast("int")
        return struct(position.alias("position"), hashes[position].alias("hash"))

    minima = transform(
        hashes, lambda value, position: value.bitwiseOR(_LOW_32_BITS_MASK) - position
    )
    span = 1
    while span < window:
        step = min(span, window - span)
        minima = _bind(minima, lambda keys: extend_span(keys, step))
        span += step
    return transform(
        array_distinct(F.slice(minima, 1, _count_windows(size(hashes), window))),
        to_fingerprint,
    )
