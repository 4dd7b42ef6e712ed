"""Extract the main text of web pages using a site style tree.

The method is from Yi, Liu and Li, "Eliminating Noisy Information in Web Pages for Data Mining"
(2003). All pages of a host are merged into one tree. A node whose layout and text vary across pages
has high entropy and is treated as content; one that never varies is site boilerplate.

Ads and a theme's stock text can differ on every page of one site and still recur on many sites.
The distribution of each text across sites therefore gives a second entropy that lowers importance.

The tree is built by aggregation as a table with one row per node, so no task holds an entire host.
"""

import hashlib
import math
from collections import Counter
from collections.abc import Callable, Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    collect_list,
    count_if,
    inline,
    least,
    lit,
    log,
    lower,
    make_valid_utf8,
    regexp_extract,
    struct,
    when,
    xxhash64,
)

from wickline.llm import arrays
from wickline.llm.html_tree import Node, parse, normalize_numbers
from wickline.llm.rows import pack_rows, unpack_rows, use_small_batches
from wickline.plans.joins import balanced_join, salted_join
from wickline.session import materialize, staging
from wickline.sources.files import ensure_min_partitions

# Trees with up to this many nodes (40 bytes each) are broadcast. Larger trees are joined.
BROADCAST_NODES = 1_000_000

# Weight of a node's contents in its importance, compounded once per distinct style.
_ATTENUATION = 0.9
# Text on this many pages of a site gets the same boilerplate score as text on all of them.
_TEMPLATE_PAGES = 5
# Minimum originality, reached when all of a node's texts appear on many sites.
_LEAST_ORIGINALITY = 0.05
_MEASURES = ["styles", "presentation", "content", "originality"]
_UNKNOWN_NODE = (1, 0.0, 1.0, 1.0)
_NODE = pa.field("node", pa.int64())
_VALUE = pa.field("value", pa.int64())
_SIGHTINGS = pa.list_(pa.struct([_NODE, pa.field("is_text", pa.bool_()), _VALUE]))


def extract_text(
    pages: DataFrame,
    threshold: float = 0.5,
    min_pages: int = 3,
    use_markup: bool = True,
) -> DataFrame:
    """Add a ``text`` column with the blocks of each page's ``html`` left after pruning, one per line.

    A subtree is pruned if its importance (0 to 1) is below ``threshold``, unless it contains the
    page's highest-weighted text or the surrounding prose. The style tree only scores nodes seen on
    at least ``min_pages`` distinct pages. Text that also appears on other sites loses importance,
    unless the page's highest-weighted text is equally widespread, as on a mirror site.

    Entropy cannot distinguish an article from comments, or from ads that appear on few pages. With
    ``use_markup``, elements marked up as boilerplate and anything outside a page's ``<article>`` or
    ``<main>`` are dropped, and plain prose inside those elements is always kept.

    Null or empty HTML produces empty text, and pages without a host count as one site. Duplicate
    pages count once, but every row is returned. Pages are parsed in full, whatever their size or
    depth. Empty input returns no rows. Other columns are preserved, except an existing ``text``.
    """
    use_small_batches(pages.sparkSession)
    host = lower(regexp_extract(_to_valid_utf8(col("row.url")), "://([^/?#]*)", 1))
    html = _to_valid_utf8(col("row.html"))
    rows = pack_rows(ensure_min_partitions(pages)).withColumn(
        "page", xxhash64(host, html)
    )
    occurrences_udf = arrow_udf(
        _extract_node_occurrences,
        "array<struct<node: long, is_text: boolean, value: long>>",
    )
    with staging(pages.sparkSession) as stage:
        parsed_pages = stage(
            rows.select("page", occurrences_udf(host, html).alias("sightings"))
        )
        occurrences = parsed_pages.dropDuplicates(["page"]).select(
            "page", inline("sightings")
        )
        counts = stage(occurrences.groupBy("node", "is_text", "value").count())
        tree = stage(_build_style_tree(counts, min_pages))
        if tree.count() <= BROADCAST_NODES:
            broadcast_df, rows = tree, rows.withColumn(
                "own_nodes", lit(None).cast(_nodes_type(tree))
            )
        else:
            nodes_by_page, broadcast_df = materialize(
                _group_nodes_by_page(occurrences, tree)
            ), tree.limit(0)
            rows = balanced_join(
                rows, nodes_by_page, ["page"], spread_by="row.page_id", how="left"
            )
        broadcast_tree = pages.sparkSession.sparkContext.broadcast(
            _tree_to_arrays(broadcast_df.toArrow())
        )

    @arrow_udf("string")
    def remove_boilerplate(
        hosts: pa.Array, documents: pa.Array, page_nodes: pa.Array
    ) -> pa.Array:
        joined_nodes = pa.Table.from_struct_array(page_nodes.flatten())
        tree_keys, measures = (
            _tree_to_arrays(joined_nodes) if len(joined_nodes) else broadcast_tree.value
        )
        texts = []
        for nodes, keys in _parse_pages(hosts, documents):
            found, positions = arrays.find_in_sorted(
                np.array([keys[node] for node in nodes]), tree_keys
            )
            node_measures = dict(
                zip((nodes[index] for index in found), measures[positions].tolist())
            )
            texts.append(
                "\n".join(
                    _select_content_blocks(
                        nodes, keys, node_measures, threshold, use_markup
                    )
                )
            )
        return pa.array(texts, pa.string())

    return unpack_rows(rows, text=remove_boilerplate(host, html, "own_nodes"))


def _to_valid_utf8(text: Column) -> Column:
    return make_valid_utf8(coalesce(text, lit("")))


def _hash(text: str) -> int:
    return int.from_bytes(
        hashlib.blake2b(text.encode(), digest_size=8).digest(), signed=True
    )


def _parse_pages(
    hosts: pa.Array, documents: pa.Array
) -> Iterator[tuple[list[Node], dict[Node, int]]]:
    """Yield each page's nodes and a mapping from each node to its key in the host's style tree.

    Siblings with the same label are keyed by position, except prose nodes, whose count varies.
    """
    for host, document in zip(hosts, documents):
        nodes = parse(document.as_py())
        keys = {nodes[0]: _hash(host.as_py())}
        sibling_counts = Counter()
        for node in nodes[1:]:
            sibling_counts[node.parent, node.label] += not node.is_prose
            keys[node] = _hash(
                f"{keys[node.parent]} {sibling_counts[node.parent, node.label]} {node.label}"
            )
        yield nodes, keys


def _text_hash(node: Node, host: str) -> int:
    """Hash a node's text and parent label, ignoring the host and numbers to match across sites."""
    return _hash(
        f"{node.parent.label}>{normalize_numbers(node.text.replace(host, ''))}"
    )


def _extract_node_occurrences(hosts: pa.Array, documents: pa.Array) -> pa.Array:
    """For each page, return one style hash and the distinct text hashes of each node."""
    pages = []
    for host, (nodes, keys) in zip(hosts.to_pylist(), _parse_pages(hosts, documents)):
        styles = {keys[node]: node.style for node in reversed(nodes)}
        text_nodes = (node for node in nodes if node.text)
        occurrences = {
            (keys[node], True, _text_hash(node, host)) for node in text_nodes
        }
        occurrences.update(
            (key, False, _hash(">".join(style))) for key, style in styles.items()
        )
        pages.append(pa.array([list(occurrences)], _SIGHTINGS))
    return pa.concat_arrays(pages)


def _build_style_tree(counts: DataFrame, min_pages: int) -> DataFrame:
    """Compute each node's number of ``styles`` and three importance scores between 0 and 1.

    ``presentation`` is the entropy of its styles. ``content`` is one minus the mean entropy of its
    texts' distribution across pages. That entropy saturates early, so a slot that rotates through a
    fixed set of texts also counts as boilerplate. ``originality`` is the equivalent score for the
    distribution of its texts across the nodes of all sites.
    """
    count = col("count")
    is_text = col("is_text")
    pages = col("pages")

    def weighted_mean_log(value: Column, condition: Column) -> Column:
        return F.sum(when(condition, count * log(value))) / F.sum(
            when(condition, count)
        )

    def cap_frequency(frequency: Column) -> Column:
        return least(frequency, lit(_TEMPLATE_PAGES))

    def mean_text_entropy(frequency: Column) -> Column:
        return coalesce(weighted_mean_log(cap_frequency(frequency), is_text), lit(0.0))

    sites = col("sites")
    site_counts = (
        counts.where(is_text).groupBy("value").agg(F.count("*").alias("sites"))
    )
    cross_site_entropy = col("site_sharing") / math.log(_TEMPLATE_PAGES)
    return (
        salted_join(
            counts,
            site_counts.where(sites > 1),
            ["value"],
            spread_by="node",
            how="left",
        )
        .groupBy("node")
        .agg(
            F.sum(when(~is_text, count)).alias("pages"),
            count_if(~is_text).cast("double").alias("styles"),
            weighted_mean_log(count, ~is_text).alias("style_sharing"),
            mean_text_entropy(count).alias("text_sharing"),
            mean_text_entropy(coalesce(sites, lit(1))).alias("site_sharing"),
        )
        .where(pages >= max(min_pages, 2))
        .select(
            "node",
            "styles",
            (1 - col("style_sharing") / log(pages)).alias("presentation"),
            (1 - col("text_sharing") / log(cap_frequency(pages))).alias("content"),
            (1 - (1 - _LEAST_ORIGINALITY) * cross_site_entropy).alias("originality"),
        )
    )


def _nodes_type(tree: DataFrame) -> str:
    return f"array<{tree.schema.simpleString()}>"


def _group_nodes_by_page(occurrences: DataFrame, tree: DataFrame) -> DataFrame:
    nodes = balanced_join(
        occurrences.where(~col("is_text")), tree, ["node"], spread_by="page"
    )
    return nodes.groupBy("page").agg(
        collect_list(struct(tree.columns)).alias("own_nodes")
    )


def _tree_to_arrays(tree: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    tree = tree.sort_by("node")
    return tree["node"].to_numpy(), np.column_stack(
        [tree[name].to_numpy() for name in _MEASURES]
    )


def _select_content_blocks(
    nodes: list[Node],
    keys: Mapping[Node, int],
    measures: Mapping[Node, list[float]],
    threshold: float,
    use_markup: bool,
) -> list[str]:
    excluded, protected = _classify_by_markup(nodes) if use_markup else (set(), set())
    nodes = [node for node in nodes[1:] if node not in excluded]
    weights, originality_by_key = Counter(), {}
    for node in nodes:
        if node.text:
            *_, content, originality = measures.get(node, _UNKNOWN_NODE)
            weights[keys[node]] += (
                len(node.text) * (1 - node.linked_share) * content * originality
            )
            originality_by_key[keys[node]] = originality
    top_keys = [
        key
        for key, weight in weights.most_common(1)
        if weight >= originality_by_key[key]
    ]
    baseline_originality = originality_by_key[top_keys[0]] if top_keys else 1

    importance = {}
    char_counts = Counter()
    weighted_sums = Counter()
    for node in reversed(nodes):
        n_styles, presentation, content, originality = measures.get(node, _UNKNOWN_NODE)
        content *= min(originality / baseline_originality, 1)
        n_chars = len(node.text) or char_counts[node]
        inner_score = (
            content * (1 - node.linked_share)
            if node.text
            else weighted_sums[node] / max(n_chars, 1)
        )
        inner_weight = _ATTENUATION**n_styles
        importance[node] = max(
            inner_score, (1 - inner_weight) * presentation + inner_weight * inner_score
        )
        char_counts[node.parent] += n_chars
        weighted_sums[node.parent] += n_chars * importance[node]

    required = protected | _expand_to_surrounding_prose(
        nodes, lambda node: keys[node] in top_keys
    )
    for node in reversed(nodes):
        if node in required:
            required.add(node.parent)
    pruned = set()
    for node in nodes:
        if node.parent in pruned or (
            importance[node] < threshold and node not in required
        ):
            pruned.add(node)
    return [node.text for node in nodes if node.text and node not in pruned]


def _expand_to_surrounding_prose(
    nodes: list[Node], is_selected: Callable[[Node], bool]
) -> set[Node]:
    """Return the selected nodes and all plain prose in the same containers, such as a headline."""
    containers = {}
    for node in nodes:
        containers[node] = (
            containers.get(node.parent, node.parent) if node.is_prose else node
        )
    selected_containers = {containers[node] for node in filter(is_selected, nodes)}
    return {node for node in nodes if containers[node] in selected_containers}


def _classify_by_markup(nodes: list[Node]) -> tuple[set[Node], set[Node]]:
    """Return the nodes excluded by markup, and the plain prose in ``<article>`` or ``<main>``."""
    headline_ancestors = _find_headline_ancestors(nodes)
    boilerplate = set()
    for node in nodes:
        if node.parent in boilerplate or (
            node.furniture and node not in headline_ancestors
        ):
            boilerplate.add(node)
    candidates = [node for node in nodes if node not in boilerplate]
    tags = {node.tag for node in candidates}
    content_tag = next((tag for tag in ("article", "main") if tag in tags), None)
    if not content_tag:
        return boilerplate, set()
    content, prose = set(), set()
    for node in candidates:
        if node.tag == content_tag or node.parent in content:
            content.add(node)
        if node.tag == content_tag or (node.parent in prose and node.is_prose):
            prose.add(node)
    for node in reversed(candidates):
        if node in content:
            content.add(node.parent)
    return set(nodes) - content, prose


def _find_headline_ancestors(nodes: list[Node]) -> set[Node]:
    """Return the first ``<article>`` or ``<main>`` that holds an ``<h1>``, plus its ancestors.

    These wrap the main content, even if their tags or class names suggest boilerplate.
    """
    containers = {None: None}
    for node in nodes:
        containers[node] = (
            node if node.tag in ("article", "main") else containers[node.parent]
        )
        if node.tag == "h1" and (container := containers[node]):
            ancestors = {container}
            while container := container.parent:
                ancestors.add(container)
            return ancestors
    return set()
