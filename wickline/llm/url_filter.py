"""URL allowlist and blocklist filtering using only built-in DataFrame functions.

Normalized rules are added to a blocked Bloom filter (Putze, Sanders and Singler, 2007), which is
small enough to broadcast regardless of the number of rules. Only candidates that pass the filter
reach the exact hash join with the rules, which removes the false positives.
"""

import math
import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    bit_or,
    bool_or,
    broadcast,
    call_function,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    explode,
    left,
    lit,
    max_by,
    octet_length,
    pmod,
    regexp_extract,
    regexp_replace,
    shiftleft,
    shiftright,
    size,
    split,
    struct,
    transform,
    translate,
    when,
    xxhash64,
)

from wickline.llm.rows import pack_rows, unpack_rows
from wickline.plans.joins import salted_join
from wickline.session import materialize

ALLOW, BLOCK = "allow", "block"

# A block is one cache line, and a key sets one bit in each of its words.
_BLOCK_WORDS = 8
# Cap the filter at 64 MiB. More rules raise the false positive rate but do not change the result.
_MOST_BLOCKS = 1 << 20
_BROADCAST_BYTES = 32 << 20
_ROW_OVERHEAD_BYTES = 64
_URL_PATTERN = r"://([^/?#]*)([^?#]*)"


def classify_urls(
    pages: DataFrame, rules: DataFrame, default: str = ALLOW, bits_per_rule: float = 16
) -> DataFrame:
    """Add ``host``, ``path``, the ``rule`` matching ``url`` (or null), and its ``verdict``.

    ``rules`` has ``host``, ``path`` and ``verdict`` columns. A rule matches its host and all
    subdomains if its path is a prefix of the URL's path. The longest rule takes precedence, with
    ties broken by the longer host. A rule listed as both allowed and blocked is treated as
    blocked. If no rule matches, the verdict is ``default``.

    A URL that is null or has no ``://`` gets an empty host and path. A rule with a null path covers
    its whole host, and one without a host or a valid verdict is ignored. Every row of ``pages``
    is returned, even with a null or duplicate ``page_id``, and URLs are never truncated. Either
    input may be empty. Other columns are preserved unless they share a name with an output column.
    """
    normalized_rules = materialize(_normalize_rules(rules))
    stats = normalized_rules.agg(
        count("*").alias("rules"),
        F.sum(octet_length("rule") + _ROW_OVERHEAD_BYTES).alias("bytes"),
        collect_set("host_labels").alias("host_labels"),
        collect_set("path_length").alias("path_lengths"),
    ).first()
    blocks = math.ceil(stats.rules * bits_per_rule / (64 * _BLOCK_WORDS))

    url = coalesce("url", lit(""))
    packed_pages = pack_rows(
        pages,
        # Included in every key as a salt, so a very common URL does not skew a single task.
        page=xxhash64("page_id"),
        host=_ascii_lower(regexp_extract(url, _URL_PATTERN, 1)),
        path=regexp_extract(url, _URL_PATTERN, 2),
    )
    join_keys = ["page", "host", "path"]
    candidates = _generate_candidate_rules(
        packed_pages.select(join_keys), stats.host_labels, stats.path_lengths
    )
    bloom_hits = _apply_bloom_filter(
        candidates, normalized_rules, min(max(blocks, 1), _MOST_BLOCKS)
    )
    if (stats.bytes or 0) <= _BROADCAST_BYTES:
        matches = bloom_hits.join(broadcast(normalized_rules), "rule")
    else:
        matches = salted_join(
            bloom_hits,
            normalized_rules,
            ["rule"],
            spread_by="page",
            strategy="shuffle_hash",
        )
    priority = shiftleft(F.length("rule").cast("long"), 32) - col("path_length")
    best_matches = matches.groupBy(join_keys).agg(
        max_by(struct("rule", "verdict"), priority).alias("best")
    )
    return unpack_rows(
        packed_pages.join(best_matches, join_keys, "left"),
        host=col("host"),
        path=col("path"),
        rule=col("best.rule"),
        verdict=coalesce("best.verdict", lit(default)),
    )


def _ascii_lower(text: Column) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _normalize_rules(rules: DataFrame) -> DataFrame:
    host = _ascii_lower(col("host"))
    path = regexp_replace(coalesce("path", lit("")), "^(?=[^/])", "/")
    return (
        rules.where((host != "") & col("verdict").isin(ALLOW, BLOCK))
        .groupBy(
            concat(host, path).alias("rule"),
            size(split(host, r"\.")).alias("host_labels"),
            F.length(path).alias("path_length"),
        )
        .agg(
            when(bool_or(col("verdict") == BLOCK), BLOCK)
            .otherwise(ALLOW)
            .alias("verdict")
        )
    )


def _generate_candidate_rules(
    urls: DataFrame, host_label_counts: list[int], path_lengths: list[int]
) -> DataFrame:
    """Explode URLs into candidate ``rule`` values for the given label counts and path lengths."""
    domains = transform(
        lit(host_label_counts).cast("array<int>"),
        lambda num_labels: call_function(
            "substring_index", col("host"), lit("."), -num_labels
        ),
    )
    prefixes = transform(
        lit(path_lengths).cast("array<int>"), lambda length: left("path", length)
    )
    return (
        urls.withColumn("domain", explode(array_distinct(domains)))
        .withColumn("prefix", explode(array_distinct(prefixes)))
        .select(*urls.columns, concat("domain", "prefix").alias("rule"))
    )


def _apply_bloom_filter(
    candidates: DataFrame, rules: DataFrame, blocks: int
) -> DataFrame:
    """Return the candidates that pass a Bloom filter built from ``rules``."""
    block = pmod(xxhash64("rule"), lit(blocks)).alias("block")
    masks = {f"word_{word}": _bloom_bit_mask(word) for word in range(_BLOCK_WORDS)}
    bloom = rules.groupBy(block).agg(
        *(bit_or(mask).alias(word) for word, mask in masks.items())
    )
    probed = candidates.select("*", block).join(broadcast(bloom), "block")
    for word, mask in masks.items():
        probed = probed.where(col(word).bitwiseAND(mask) != 0)
    return probed.select(candidates.columns)


def _bloom_bit_mask(word_index: int) -> Column:
    """Return the single-bit mask for ``rule`` in one word of its block, chosen by six hash bits."""
    bit_index = shiftright(xxhash64(lit("bits"), "rule"), 6 * word_index).bitwiseAND(63)
    return call_function("shiftleft", lit(1).cast("long"), bit_index.cast("int"))
