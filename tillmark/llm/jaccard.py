"""Exact Jaccard similarity join on word shingles using vertical partitioning.

Based on Rong et al., "Fast and Scalable Distributed Set Similarity Joins for Big Data Analytics"
(2017). Shingles are ordered globally, rarest first, and the ordering is partitioned into fragments.
Each document's set is split into one segment per fragment. The overlap of two documents is computed
per fragment and then summed per pair.

Candidate pairs are pruned by filters that produce no false negatives:

1. Deduplicate identical texts into nodes, and exclude texts with too many unshared shingles.
2. Linked sets must share a shingle in their prefixes (their rarest shingles). Compare each set
   first with the most central set containing such a shingle, which connects a cluster of near
   duplicates in linear work.
3. In a linked pair, the first common shingle occurs early enough in the smaller set that it could
   link to a set of its own size from that position (Xiao et al., "Efficient Similarity Joins for
   Near Duplicate Detection", 2008). That set is an *anchor* of the shingle. Texts that only share a
   template have no anchor.
4. Generate, in tiles of bounded size, every pair that shares a prefix shingle, includes an anchor
   and is not yet connected. Length, positional and bitmap filters leave few pairs to verify.
"""

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_intersect,
    bit_count,
    bitwise_not,
    call_function,
    col,
    collect_list,
    count,
    explode,
    first,
    floor,
    least,
    lit,
    log2,
    max_by,
    min_by,
    posexplode,
    shiftleft,
    shiftright,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from tillmark.llm.batches import column, map_texts, text_bytes
from tillmark.llm.groups import (
    join_by_size,
    scale_shuffle_partitions,
    stored,
    tile_groups,
    with_component_ids,
    with_roots,
)
from tillmark.llm.loners import find_low_overlap_texts
from tillmark.llm.words import shingle_sets
from tillmark.operators.components import find_connected_components
from tillmark.operators.skew import salted_join, with_group_aggregates

# A token is a shingle's global sort key: 5 bits of log2(frequency), then 58 bits of its hash.
_HASH_BITS = 58
_BITMAPS = [f"bitmap_{word}" for word in range(4)]


def cluster_similar_documents(
    docs: DataFrame,
    *,
    id_column: str = "doc_id",
    text: str = "text",
    width: int = 5,
    threshold: float = 0.8,
    fragments_per_band: int = 2,
    tile: int = 2_000,
) -> DataFrame:
    """Cluster documents by linking pairs whose Jaccard similarity is at least ``threshold``.

    Text is tokenized on ASCII whitespace, with A-Z lowercased. A document's set holds its distinct
    shingles of ``width`` words, or its whole word sequence if that is shorter. Shingles and texts
    are identified by hashes of about 64 bits. Each log2 frequency band of the ordering is split
    into ``fragments_per_band`` fragments. Neither that setting nor ``tile`` affects the result.

    Returns one row per input row: ``id_column``, ``n_shingles`` and ``component_id``, the smallest
    id in the connected component. The threshold is inclusive. Null, empty or blank texts have no
    shingles and no links. Texts are never truncated. Duplicate rows are treated like any other
    identical texts. Rows with a null id can link but never supply a component id, so a component of
    only such rows has a null ``component_id``. Empty input returns no rows, and other columns are
    ignored.
    """
    if width < 1 or not 0 < threshold <= 1:
        raise ValueError("width must be positive, and threshold above 0 and at most 1")
    min_jaccard = Fraction(str(threshold)).limit_denominator(10_000)
    texts = docs.select(column(id_column).alias("id"), text_bytes(text).alias("text"))
    texts = texts.withColumn("node", xxhash64("text"))

    def count_shingles(batch: pa.BinaryArray) -> list:
        return [np.diff(shingle_sets(batch, width)[1])]

    members = map_texts(
        texts, "text", ["id", "node"], "n_shingles long", count_shingles
    )
    members = stored(
        members.withColumn("node", when(col("n_shingles") > 0, col("node")))
    )
    total_shingles = members.agg(F.sum("n_shingles")).first()[0] or 0
    low_overlap_nodes = find_low_overlap_texts(
        texts, width, min_jaccard, total_shingles
    )
    nodes = members.select("node", "n_shingles").dropna().distinct()
    candidates = stored(nodes.join(low_overlap_nodes, "node", "anti"))
    candidate_texts = join_by_size(
        texts, candidates.select("node"), "node", "semi", counted=members
    )
    with scale_shuffle_partitions(
        docs.sparkSession, candidates.agg(F.sum("n_shingles")).first()[0] or 0
    ):
        token_sets = _build_ordered_token_sets(candidate_texts, width, min_jaccard)
        segments = _split_into_segments(token_sets, fragments_per_band)
        prefixes = _build_prefix_index(token_sets, min_jaccard)
        roots = find_connected_components(
            _verify_pairs(
                _generate_hub_pairs(prefixes, min_jaccard), segments, min_jaccard
            )
        )
        cross_links = _verify_pairs(
            _generate_cross_component_pairs(prefixes, roots, min_jaccard, tile),
            segments,
            min_jaccard,
        )
    if not cross_links.isEmpty():
        roots = find_connected_components(roots.union(cross_links))
    labelled = with_component_ids(members, roots)
    return labelled.select(col("id").alias(id_column), "n_shingles", "component_id")


def _build_ordered_token_sets(
    texts: DataFrame, width: int, min_jaccard: Fraction
) -> DataFrame:
    """Return the ``size`` and sorted shared ``tokens`` of each ``node`` that could have a link."""

    def hash_shingles(batch: pa.BinaryArray) -> Iterator[pa.Array]:
        hashes, offsets = shingle_sets(batch, width)
        truncated_hashes = (hashes >> np.uint64(64 - _HASH_BITS)).view(np.int64)
        yield pa.ListArray.from_arrays(offsets.astype(np.int32), truncated_hashes)

    distinct_texts = texts.groupBy("node").agg(first("text").alias("text"))
    shingled = stored(
        map_texts(
            distinct_texts, "text", ["node"], "shingles array<long>", hash_shingles
        )
    )
    postings = shingled.select(
        "node", F.size("shingles").alias("size"), explode("shingles")
    )
    with_frequency = with_group_aggregates(postings, ["col"], {"frequency": count("*")})
    band = least(floor(log2("frequency")), lit(31))
    token = shiftleft(band, _HASH_BITS).bitwiseOR(col("col"))
    shared = with_frequency.filter(col("frequency") > 1).groupBy("node", "size")
    token_sets = shared.agg(sort_array(collect_list(token)).alias("tokens"))
    return stored(
        token_sets.filter(F.size("tokens") >= _min_overlap(col("size"), min_jaccard))
    )


def _split_into_segments(token_sets: DataFrame, fragments_per_band: int) -> DataFrame:
    """Split each token set into segments at fragment boundaries."""
    span = lit(-(-(1 << _HASH_BITS) // fragments_per_band))
    fragments = array_distinct(transform("tokens", lambda token: _div(token, span)))
    exploded = token_sets.withColumn("fragment", explode(fragments))
    segment = F.filter("tokens", lambda token: _div(token, span) == col("fragment"))
    return stored(exploded.select("node", "size", "fragment", segment.alias("segment")))


def _verify_pairs(
    pairs: DataFrame, segments: DataFrame, min_jaccard: Fraction
) -> DataFrame:
    """Return the ``pairs`` whose overlap, summed across fragments, meets the Jaccard threshold.

    One set may be paired with an entire cluster, so salted joins replicate its segments over tasks.
    """
    pairs = stored(pairs)
    if pairs.isEmpty():
        return pairs
    right = segments.toDF("other", "other_size", "fragment", "other_segment")
    left = salted_join(pairs, segments, ["node"])
    joined = salted_join(
        left, right, ["other", "fragment"], counted=pairs.select("other")
    )
    partial_overlap = F.size(array_intersect("segment", "other_segment"))
    overlaps = joined.groupBy("node", "other", "size", "other_size").agg(
        F.sum(partial_overlap).alias("overlap")
    )
    return stored(
        overlaps.filter(_meets_threshold(col("overlap"), min_jaccard)).select(
            "node", "other"
        )
    )


def _build_prefix_index(token_sets: DataFrame, min_jaccard: Fraction) -> DataFrame:
    """Return one row per set and prefix token, with the token's ``hub``.

    The hub is the set in which the token occurs earliest, relative to set size. ``rest`` counts the
    tokens from this one onwards, an upper bound on any overlap starting here. A row is dropped if
    that bound is too low for the token's smallest anchor, or if the token has no anchor.
    """

    def build_bitmap(word_index: int) -> Column:
        def toggle_bit(acc: Column, token: Column) -> Column:
            bit = call_function(
                "shiftleft", lit(1).cast("long"), (token % 64).cast("int")
            )
            return acc.bitwiseXOR(bit)

        bitmap_tokens = F.filter(
            "tokens", lambda token: shiftright(token, 6) % len(_BITMAPS) == word_index
        )
        return aggregate(bitmap_tokens, lit(0).cast("long"), toggle_bit)

    n_shared = F.size("tokens")
    prefix = F.slice(
        "tokens", 1, (n_shared - _min_overlap(col("size"), min_jaccard) + 1).cast("int")
    )
    summaries = token_sets.select(
        "node",
        "size",
        n_shared.alias("shared"),
        prefix.alias("prefix"),
        *(
            build_bitmap(word_index).alias(name)
            for word_index, name in enumerate(_BITMAPS)
        ),
    )
    rows = stored(summaries).select("*", posexplode("prefix").alias("place", "token"))
    rows = rows.withColumn("rest", col("shared") - col("place")).drop("prefix", "place")
    hub = F.max(struct((col("rest") / col("size")).alias("centrality"), "node", "size"))
    rows = rows.withColumn(
        "anchors", _meets_threshold(col("rest"), min_jaccard, other_size="size")
    )
    token_aggs = {"hub": hub, "smallest": F.min(when(col("anchors"), col("size")))}
    can_link = (col("size") >= col("smallest")) & _meets_threshold(
        col("rest"), min_jaccard, "smallest"
    )
    return stored(
        with_group_aggregates(rows, ["token"], token_aggs)
        .filter(can_link)
        .drop("smallest")
    )


def _generate_hub_pairs(prefixes: DataFrame, min_jaccard: Fraction) -> DataFrame:
    """Pair each set with the hubs of its rarest and most frequent prefix tokens."""
    hub_pairs = prefixes.withColumns(
        {"other": col("hub.node"), "other_size": col("hub.size")}
    )
    can_link = (col("node") != col("other")) & _meets_threshold(
        least("rest", "other_size"), min_jaccard
    )
    hubs = array(min_by("other", "token"), max_by("other", "token"))
    hubs_by_node = (
        hub_pairs.filter(can_link)
        .groupBy("node")
        .agg(array_distinct(hubs).alias("hubs"))
    )
    return hubs_by_node.select("node", explode("hubs").alias("other"))


def _generate_cross_component_pairs(
    prefixes: DataFrame, roots: DataFrame, min_jaccard: Fraction, tile: int
) -> DataFrame:
    """Return all candidate pairs that share a prefix token and belong to different components."""
    joined = _meetings(prefixes, roots, tile)
    # Each differing bit implies a shared token that appears in only one of these two sets.
    bitmap_diffs = (col(name).bitwiseXOR(col(f"other_{name}")) for name in _BITMAPS)
    hamming_distance = sum(map(bit_count, bitmap_diffs))
    overlap_bound = shiftright(
        col("shared") + col("other_shared") - hamming_distance, 1
    )
    candidates = joined.filter(
        (col("root") != col("other_root"))
        & ~(
            col("other_strays")
            & col("other_anchors")
            & (col("node") > col("other_node"))
        )
        & _meets_threshold(least("rest", "other_rest", overlap_bound), min_jaccard)
    )
    return candidates.select("node", col("other_node").alias("other")).distinct()


def _meetings(prefixes: DataFrame, roots: DataFrame, tile: int) -> DataFrame:
    """Self-join on token, for pairs that include an anchor and a set outside the hub's component.

    Sets from different components cannot both be in the hub's component, so only sets outside it
    (``strays``) are queries. Anchor queries are joined with all sets; other queries are joined only
    with anchors inside the hub's component.
    """
    rows = with_roots(
        prefixes.withColumn("hub", col("hub.node")), roots, "hub", "hub_root"
    )
    rows = with_roots(rows, roots, "node", "root", counted=prefixes)
    rows = rows.withColumn("strays", col("root") != col("hub_root")).drop(
        "hub", "hub_root"
    )
    # Tokens are non-negative, so the sign bit can distinguish anchor from non-anchor queries.
    join_key = explode(array("token", bitwise_not("token")))
    replicated = stored(rows).withColumn("turn", join_key).drop("token")
    is_external = col("strays")
    is_anchor = col("anchors")
    is_anchor_pass = col("turn") >= 0
    is_query = is_external & (is_anchor == is_anchor_pass)
    is_target = is_anchor_pass | is_anchor & ~is_external
    replicated = replicated.filter(is_query | is_target)
    queries, targets, tile_key = tile_groups(
        replicated, "turn", is_query, is_target, tile
    )
    rename_map = {
        name: f"other_{name}" for name in targets.columns if name not in tile_key
    }
    return queries.join(targets.withColumnsRenamed(rename_map), tile_key)


def _meets_threshold(
    overlap: Column, min_jaccard: Fraction, other_size: str = "other_size"
) -> Column:
    """Check the Jaccard threshold for sets of ``size`` and ``other_size`` in integer arithmetic."""
    overlap = overlap.cast("long")
    union_size = col("size").cast("long") + col(other_size) - overlap
    return overlap * min_jaccard.denominator >= union_size * min_jaccard.numerator


def _min_overlap(size: Column, min_jaccard: Fraction) -> Column:
    """Return the minimum overlap a set of ``size`` shingles needs to link with any other set."""
    scaled = size.cast("long") * min_jaccard.numerator + min_jaccard.denominator - 1
    return _div(scaled, lit(min_jaccard.denominator))


def _div(number: Column, divisor: Column) -> Column:
    return call_function("div", number, divisor)
