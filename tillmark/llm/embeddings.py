"""Near-duplicate detection for embeddings using NN-descent.

Based on Dong et al., "Efficient K-Nearest Neighbor Graph Construction for Generic Similarity
Measures" (2011): a neighbour of a neighbour is likely to be a neighbour.

1. Deduplicate identical vectors into nodes. Initialize neighbour lists from random projections.
2. In each round, run a local join over every node's forward and reverse neighbours. Lists retain
   the best candidates and grow to hold every link until they are saturated. Comparisons use vectors
   quantized to one byte per dimension; only uncertain pairs need an exact cosine similarity.
3. Compute connected components over the edges that meet the threshold. Only saturated lists drop
   links, so a component's saturated nodes are searched again as one bounding ball, and components
   they link to are merged. Their internal links are counted exactly, without materializing pairs.
4. Audit recall against brute force on a sample. If the sample has few links, plant synthetic
   neighbours just inside the threshold and check for those too. Retry with new projections if
   recall is too low.
"""

import logging
import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    acos,
    array,
    arrow_udf,
    avg,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    dense_rank,
    exists,
    explode,
    first,
    forall,
    greatest,
    isnotnull,
    least,
    lit,
    min_by,
    pmod,
    posexplode,
    row_number,
    struct,
    when,
    xxhash64,
)

from tillmark.llm.batches import column, map_batches
from tillmark.llm.groups import (
    join_by_size,
    stored,
    tile_groups,
    with_component_ids,
    with_roots,
)
from tillmark.llm.vectors import (
    CERTAIN_LINK_SCORE,
    split_by_length,
    quantize_vectors,
    iter_link_masks,
    local_joins,
    paired_cosines,
    simhash_signatures,
    touching_balls,
    rotate_vectors,
    normalize_vectors,
)
from tillmark.operators.components import find_connected_components
from tillmark.operators.skew import salted_join, with_group_aggregates
from tillmark.session import get_shuffle_partitions

_log = logging.getLogger(__name__)

_EDGE_SCHEMA = "node long, other long, closeness double"
_LEAF_SIZE = 96
_TILE_SIZE = 2_000
# Prevents rounding errors from placing a borderline vector in a component's core.
_MARGIN = 1e-9
# Prevents rounding errors from pruning a vector just within a bounding ball's range, in radians.
_SLACK = 1e-6
# NN-descent has converged when a round adds at most this fraction of linked nodes and of links.
_CONVERGENCE_THRESHOLD = 0.002
# Minimum audit sampling fraction, and the number of linked, unsaturated nodes the sample needs.
_AUDIT_SHARE = 1 / 20
_AUDIT_LINKED = 200
# Planted neighbours lie at this fraction of the threshold angle, among the hardest links to find.
_PLANTED_ANGLE = 0.98


@dataclass(frozen=True)
class NNDescentConfig:
    """Parameters for the NN-descent search and its recall audit.

    Neighbour lists start with ``neighbours`` entries and grow to ``max_neighbours`` as links are
    found. Each attempt adds ``projections`` random sort orders and runs up to ``rounds`` rounds.
    The audit samples 5% of the nodes, or about ``audit_size`` if that is more, and compares each
    with all others that share its label. If links are rare, it also plants a synthetic neighbour
    for about ``planted_pairs`` nodes.
    """

    neighbours: int = 8
    max_neighbours: int = 32
    projections: int = 8
    rounds: int = 8
    attempts: int = 8
    audit_size: int = 2_000
    planted_pairs: int = 1_000
    min_recall: float = 0.95
    seed: int = 0


class _RecallAudit(NamedTuple):
    """The exact ``degree`` of sampled nodes with links, and planted nodes with their ``partner``."""

    truth: DataFrame
    planted: DataFrame

    def without_planted(self, links: DataFrame) -> DataFrame:
        planted_ids = broadcast(self.planted.select("node"))
        return links.join(planted_ids, "node", "anti").join(
            planted_ids.toDF("other"), "other", "anti"
        )

    def recall(self, links: DataFrame, counts: DataFrame) -> float | None:
        """Return the mean per-node recall, or None if no audited node has a link.

        Saturated, unsaturated and planted nodes are averaged separately and the lowest mean is
        returned, so a dense cluster cannot mask missed pairs. A planted node counts as found if it
        has any link, since it may lie in a dense cluster.
        """
        node_recall = least(col("found") / col("degree"), lit(1.0))
        sample_recall = (
            self.truth.join(counts, "node")
            .groupBy("full")
            .agg(avg(node_recall))
            .drop("full")
        )
        planted_ids = self.planted.select("node")
        found = (
            links.join(broadcast(planted_ids), "node", "semi").groupBy("node").count()
        )
        planted_recall = planted_ids.join(found, "node", "left").agg(
            avg(isnotnull("count").cast("int"))
        )
        return (
            sample_recall.union(planted_recall)
            .toDF("recall")
            .agg(F.min("recall"))
            .first()[0]
        )


def find_near_duplicate_vectors(
    rows: DataFrame,
    *,
    id_column: str = "vec_id",
    vector: str = "embedding",
    label: str = "label",
    threshold: float = 0.93,
    descent: NNDescentConfig = NNDescentConfig(),
) -> DataFrame:
    """Link vectors of equal label and dimension whose cosine similarity is at least ``threshold``.

    Pairs whose double-precision cosine is below the threshold are never linked. The search is
    approximate: it retries until the audited recall reaches ``descent.min_recall``, and raises
    ``RuntimeError`` if it runs out of attempts. Saturated nodes, unsaturated nodes and planted
    pairs must each reach that recall. Recall is null only if the audit covers the entire table and
    finds no links.

    Returns one row per input row: ``id_column``, ``n_links`` (the number of directly linked rows),
    ``component_id`` (the smallest id in the connected component), ``kept`` (whether the row has
    that id) and the audited ``recall``. A row has no links if its label is null, or its vector is
    null, empty, zero or has a null or non-finite element. The threshold is inclusive. Duplicate
    rows link to each other. Rows with a null id can link, but never supply a component id and are
    not kept. Empty input returns no rows, and other columns are ignored.
    """
    if not -1 <= threshold <= 1:
        raise ValueError("threshold must lie from -1 to 1")
    vector_col = column(vector)
    label_col = column(label)
    is_finite = forall(
        vector_col, lambda value: coalesce(F.abs(value) < np.inf, lit(False))
    )
    is_valid = (
        label_col.isNotNull() & is_finite & exists(vector_col, lambda value: value != 0)
    )
    keyed = rows.select(
        column(id_column).alias("id"),
        when(is_valid, xxhash64(label_col, vector_col)).alias("node"),
        xxhash64(label_col, F.size(vector_col)).alias("group"),
        vector_col.alias("vector"),
    )
    if keyed.schema["vector"].dataType.simpleString() != "array<float>":
        keyed = keyed.withColumn("vector", col("vector").cast("array<double>"))
    nodes = keyed.filter(col("node").isNotNull()).groupBy("node", "group")
    nodes = stored(
        nodes.agg(first("vector").alias("vector"), count("*").alias("copies"))
    )

    roots, counts, recall = _search_neighbours(nodes, threshold, descent)
    members = stored(keyed.select("id", "node"))
    labelled = with_component_ids(members, roots)
    return join_by_size(labelled, counts, "node", "left", counted=members).select(
        col("id").alias(id_column),
        coalesce("n_links", lit(0)).alias("n_links"),
        "component_id",
        coalesce(col("id") == col("component_id"), lit(False)).alias("kept"),
        lit(recall).cast("double").alias("recall"),
    )


def _search_neighbours(
    nodes: DataFrame, threshold: float, config: NNDescentConfig
) -> tuple[DataFrame, DataFrame, float | None]:
    """Return each node's ``root`` and ``n_links``, along with the audited recall."""
    audit = _build_recall_audit(nodes, threshold, config)
    all_nodes = nodes.unionByName(audit.planted.drop("partner"))
    graph = nodes.sparkSession.createDataFrame([], _EDGE_SCHEMA).limit(0)
    roots = graph.select("node", "other")
    for attempt in range(config.attempts):
        graph = _run_nn_descent(all_nodes, graph, threshold, config, attempt)
        candidates = graph.filter(col("closeness") >= threshold).drop("rank")
        symmetric_edges = candidates.union(
            candidates.select("other", "node", "closeness")
        )
        pairs = stored(symmetric_edges.groupBy("node", "other").agg(_max_similarity()))
        links = _verify_pairs(pairs, all_nodes, threshold)
        # Planted nodes and uncertain pairs occupy list entries, so they count towards saturation.
        saturation = pairs.groupBy("node").agg(
            (count("*") >= config.max_neighbours).alias("full")
        )
        flagged_nodes = nodes.join(saturation, "node", "left").fillna({"full": False})
        real_links = audit.without_planted(links)
        roots, counts = _compute_components_and_degrees(
            flagged_nodes, real_links, roots, threshold, config, attempt
        )
        recall = audit.recall(links, counts)
        _log.info("attempt %d: recall %s", attempt + 1, recall)
        if recall is None or recall >= config.min_recall:
            n_links = (col("found") + col("copies") - 1).alias("n_links")
            return roots, counts.select("node", n_links), recall
    raise RuntimeError(
        f"recall is {recall:.3f} after {config.attempts} attempts; add projections"
    )


def _run_nn_descent(
    nodes: DataFrame,
    graph: DataFrame,
    threshold: float,
    config: NNDescentConfig,
    attempt: int,
) -> DataFrame:
    """Run one attempt and return the graph as ``node``, ``other``, ``closeness`` and ``rank``."""
    projected = _with_random_projections(
        nodes.select("node", "group", "vector"), config, attempt
    )
    local_join = partial(
        local_joins, threshold=threshold, n_links=config.max_neighbours
    )
    candidates = map_batches(
        _partition_by_projection(projected),
        _EDGE_SCHEMA,
        partial(local_join, size=_LEAF_SIZE, n_near=2),
    )
    prev_counts = 0, 0
    for round_no in range(config.rounds + 1):
        if round_no:
            neighbourhoods = _build_neighbourhoods(
                projected, graph, config.neighbours, round_no
            )
            size = 2 * config.neighbours + 1
            candidates = map_batches(
                neighbourhoods, _EDGE_SCHEMA, partial(local_join, size=size, n_near=1)
            )
        graph = _select_top_neighbours(
            graph, candidates, threshold, config.neighbours, config.max_neighbours
        )
        links = graph.filter(col("closeness") >= threshold)
        counts = links.agg(count_if(col("rank") == 1), count("*")).first()
        if round_no and all(
            curr - prev <= _CONVERGENCE_THRESHOLD * curr
            for curr, prev in zip(counts, prev_counts)
        ):
            break
        prev_counts = counts
    return graph


def _with_random_projections(
    nodes: DataFrame, config: NNDescentConfig, attempt: int, coded: str = "vector"
) -> DataFrame:
    """Replace ``vector`` with SimHash ``keys``, and column ``coded`` with a quantized ``code``."""
    seeds = (
        np.random.SeedSequence([config.seed, attempt])
        .generate_state(config.projections)
        .tolist()
    )
    passthrough = nodes.drop("vector", coded).schema

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for batch in batches:
            for rows in split_by_length(batch):
                vectors = normalize_vectors(rows["vector"])
                keys = np.column_stack(
                    [simhash_signatures(vectors, seed) for seed in seeds]
                )
                keys = pa.FixedSizeListArray.from_arrays(keys.ravel(), len(seeds))
                yield [
                    *rows.select(passthrough.names).columns,
                    quantize_vectors(rows[coded]),
                    keys,
                ]

    return stored(
        map_batches(
            nodes, f"{passthrough.toDDL()}, code binary, keys array<long>", project
        )
    )


def _partition_by_projection(projected: DataFrame) -> DataFrame:
    """Emit each node once per projection, sorted so that similar vectors in a group are close.

    Range partitioning, unlike bucketing, keeps tasks balanced even in dense regions.
    """
    exploded = projected.select("*", posexplode("keys").alias("order", "key"))
    rows = exploded.withColumn("meeting", xxhash64("group", "order")).drop(
        "group", "order", "keys"
    )
    sort_keys = "meeting", "key", xxhash64("node", "meeting")
    partitioned = rows.repartitionByRange(
        get_shuffle_partitions(rows.sparkSession), *sort_keys
    )
    return partitioned.sortWithinPartitions(*sort_keys)


def _build_neighbourhoods(
    nodes: DataFrame, graph: DataFrame, size: int, round_no: int
) -> DataFrame:
    """Group each node with up to ``size`` sampled neighbours per direction, keyed by ``meeting``."""
    edges = graph.select(
        explode(
            array(
                _neighbourhood_member("node", "other", 0),
                _neighbourhood_member("other", "node", 1),
            )
        )
    )
    sample_key = xxhash64("meeting", "node", lit(round_no))
    sample_rank = row_number().over(
        Window.partitionBy("meeting", "side").orderBy(sample_key)
    )
    sampled = (
        edges.select("col.*")
        .withColumn("turn", sample_rank)
        .filter(col("turn") <= size)
    )
    memberships = sampled.select("meeting", "node").union(nodes.select("node", "node"))
    members = memberships.join(nodes.select("node", "code"), "node")
    return members.repartition("meeting").sortWithinPartitions("meeting", "node")


def _neighbourhood_member(meeting: str, node: str, side: int) -> Column:
    return struct(
        col(meeting).alias("meeting"), col(node).alias("node"), lit(side).alias("side")
    )


def _select_top_neighbours(
    graph: DataFrame,
    candidates: DataFrame,
    threshold: float,
    n_neighbours: int,
    capacity: int,
) -> DataFrame:
    """Keep each node's ``n_neighbours`` nearest, plus other candidate links up to ``capacity``.

    Links known to meet the threshold share a score, so a hash breaks the tie. This keeps a dense
    cluster well connected instead of splitting it into its tightest subclusters. A list that drops
    a link stays saturated. Duplicate pairs share a rank, so one shuffle both ranks and deduplicates.
    """
    sort_keys = col("closeness").desc(), xxhash64("node", "other")
    rank = dense_rank().over(Window.partitionBy("node").orderBy(*sort_keys))
    ranked = (
        graph.drop("rank")
        .union(candidates)
        .withColumn("rank", rank)
        .filter(col("rank") <= capacity)
    )
    top_edges = ranked.filter(
        (col("rank") <= n_neighbours) | (col("closeness") >= threshold)
    )
    return stored(
        top_edges.groupBy("node", "other").agg(
            _max_similarity(), F.min("rank").alias("rank")
        )
    )


def _max_similarity() -> Column:
    return F.max("closeness").alias("closeness")


def _verify_pairs(pairs: DataFrame, nodes: DataFrame, threshold: float) -> DataFrame:
    """Filter symmetric ``pairs`` to links, computing exact cosines only for uncertain pairs."""
    node = col("node")
    other = col("other")
    is_certain = col("closeness") == CERTAIN_LINK_SCORE
    certain = pairs.filter(is_certain).select(node, other)
    uncertain = pairs.filter(~is_certain & (node < other)).select(node, other)
    if uncertain.isEmpty():
        return certain
    vectors = nodes.select("node", "vector")
    left = salted_join(uncertain, vectors, ["node"])
    right = vectors.toDF("other", "partner")
    joined = salted_join(left, right, ["other"], counted=uncertain.select(other))
    verified = stored(
        joined.filter(_cosine("vector", "partner") >= threshold).select(node, other)
    )
    return certain.union(verified).union(verified.select(other, node))


def _cosine(vector: str, other: str) -> Column:
    @arrow_udf("double")
    def cosine(vectors: pa.Array, other_vectors: pa.Array) -> pa.Array:
        return pa.array(paired_cosines(vectors, other_vectors))

    return cosine(vector, other)


def _build_recall_audit(
    nodes: DataFrame, threshold: float, config: NNDescentConfig
) -> _RecallAudit:
    """Compute ground truth for a sample, planting synthetic neighbours if it has too few links."""

    def count_links(queries: pa.Table, targets: pa.Table) -> list:
        link_mask = np.concatenate(list(iter_link_masks(queries, targets, threshold)))
        n_partners = link_mask.sum(axis=1)
        degree = np.einsum("ij,j->i", link_mask, targets["copies"])
        return [
            values[n_partners > 0]
            for values in (queries["node"].to_numpy(), n_partners, degree)
        ]

    n_nodes = max(1, nodes.count())
    sample_key = pmod(xxhash64("node", lit(config.seed)), lit(2**32)) / 2**32
    fraction = max(_AUDIT_SHARE, config.audit_size / n_nodes)
    partial_counts = _in_tiles(
        nodes,
        "group",
        sample_key < fraction,
        lit(True),
        count_links,
        "node",
        "partners",
        "degree",
    )
    truth = stored(
        partial_counts.groupBy("node").agg(
            *(F.sum(n).alias(n) for n in ("partners", "degree"))
        )
    )
    if (
        fraction >= 1
        or truth.filter(col("partners") < config.max_neighbours).count()
        >= _AUDIT_LINKED
    ):
        return _RecallAudit(truth, nodes.withColumn("partner", col("node")).limit(0))

    @arrow_udf("array<double>")
    def generate_neighbours(vectors: pa.Array, seeds: pa.Array) -> pa.Array:
        return rotate_vectors(
            vectors, seeds.to_numpy(), _PLANTED_ANGLE * math.acos(threshold)
        )

    planted = nodes.filter(
        1 - sample_key <= config.planted_pairs / n_nodes
    ).withColumns(
        {
            "node": xxhash64("node", lit("planted")),
            "vector": generate_neighbours("vector", "node").cast(
                dict(nodes.dtypes)["vector"]
            ),
            "partner": col("node"),
        }
    )
    return _RecallAudit(truth, stored(planted))


def _compute_components_and_degrees(
    nodes: DataFrame,
    links: DataFrame,
    known: DataFrame,
    threshold: float,
    config: NNDescentConfig,
    attempt: int,
) -> tuple[DataFrame, DataFrame]:
    """Return the component roots and each node's count of linked rows in other nodes (``found``).

    ``known`` holds the roots from the previous attempt. Links between unsaturated nodes come from
    the neighbour lists. Links of a saturated (``full``) node are counted exactly in its component.
    """
    roots = find_connected_components(links.union(known))
    labelled = stored(with_roots(nodes, roots, "node", "root", counted=roots))

    unsaturated = labelled.filter(~col("full"))
    weights = unsaturated.select(
        col("node").alias("other"), col("copies").alias("found")
    )
    unsaturated_links = links.join(unsaturated, "node", "semi")
    partial_counts = salted_join(
        unsaturated_links, weights, ["other"], counted=links.select("other")
    )
    partial_counts = partial_counts.select("node", "found")
    if not labelled.filter("full").isEmpty():
        saturated_components = _find_saturated_components(labelled)
        cross_links = _find_cross_component_links(
            labelled, saturated_components, threshold, config, attempt
        )
        if not cross_links.isEmpty():
            roots = find_connected_components(roots.union(cross_links))
            saturated_components = _find_saturated_components(
                stored(with_roots(labelled.drop("root"), roots, "node", "root"))
            )
        partial_counts = partial_counts.union(
            _count_saturated_links(saturated_components, threshold)
        )
    degrees = partial_counts.groupBy("node").agg(F.sum("found").alias("found"))
    counts = labelled.select("node", "copies", "full").join(degrees, "node", "left")
    return roots, stored(counts.fillna({"found": 0}))


def _find_saturated_components(nodes: DataFrame) -> DataFrame:
    """Return members of components with ``full`` nodes, and their ``cosine`` to the first one."""
    centre = min_by("vector", "node").alias("centre")
    centres = stored(nodes.filter("full").groupBy("root").agg(centre))
    members = join_by_size(
        nodes, centres, "root", "inner", row_bytes=16 + 8 * F.size("centre")
    )
    return stored(
        members.withColumn("cosine", _cosine("vector", "centre")).drop("centre")
    )


def _find_cross_component_links(
    nodes: DataFrame,
    saturated_components: DataFrame,
    threshold: float,
    config: NNDescentConfig,
    attempt: int,
) -> DataFrame:
    """Return pairs of roots whose components are linked through a saturated (``full``) node.

    Members of a dense cluster fill each other's leaves, so the projections are scanned again with
    each component's saturated nodes as one bounding ball and every other node as a point. A ball's
    candidates are limited to those sorted near its members. Candidates within range of its radius
    are compared exactly.
    """
    radius = acos(greatest(least(F.min("cosine"), lit(1.0)), lit(-1.0))) + _SLACK
    ball_aggs = {
        "ball": F.min("node"),
        "centre": min_by("vector", "node"),
        "radius": radius,
    }
    balls = (
        saturated_components.filter("full")
        .groupBy("root")
        .agg(*(v.alias(n) for n, v in ball_aggs.items()))
    )
    row_bytes = 32 + 8 * F.size("centre")
    saturated = join_by_size(
        nodes.filter("full"), stored(balls), "root", "inner", row_bytes=row_bytes
    )
    point_cols = {"ball": col("node"), "centre": col("vector"), "radius": lit(0.0)}
    members = saturated.unionByName(nodes.filter(~col("full")).withColumns(point_cols))
    projection_input = members.select("node", "group", "vector", "root", *ball_aggs)
    ordered = _partition_by_projection(
        _with_random_projections(projection_input, config, attempt, coded="centre")
    )
    find_candidates = partial(touching_balls, size=_LEAF_SIZE, gap=math.acos(threshold))
    candidates = stored(
        map_batches(ordered, "crowd long, ball long", find_candidates).distinct()
    )
    if candidates.isEmpty():
        return candidates

    def find_linked_roots(queries: pa.Table, targets: pa.Table) -> list:
        is_linked = np.concatenate(
            list(iter_link_masks(queries, targets, threshold))
        ).any(axis=0)
        roots = np.unique(targets["root"].to_numpy()[is_linked])
        return [np.full(len(roots), queries["root"][0].as_py()), roots]

    members = members.select("ball", "node", "root", "vector")
    ball_pairs = candidates.union(candidates.select("crowd", "crowd").distinct())
    joined = stored(salted_join(members, ball_pairs, ["ball"]))
    is_query = col("ball") == col("crowd")
    return stored(
        _in_tiles(
            joined, "crowd", is_query, ~is_query, find_linked_roots, "node", "root"
        ).distinct()
    )


def _count_saturated_links(
    saturated_components: DataFrame, threshold: float
) -> DataFrame:
    """Return partial counts that sum to each member's links with a saturated (``full``) endpoint.

    Vectors within half the threshold angle of the centre form a core in which all pairs link. Links
    within the core follow from row counts, so only the remaining pairs are compared, in tiles.
    """
    is_core = col("core")
    is_saturated = col("full")
    copies = col("copies")
    rows = saturated_components.withColumn(
        "core", col("cosine") >= math.sqrt((1 + threshold) / 2) + _MARGIN
    )
    rows = rows.select("node", "root", "vector", "copies", "full", "core")
    core_aggs = {
        "all": F.sum(copies),
        "saturated": F.sum(when(is_saturated, copies).otherwise(0)),
    }
    cores = with_group_aggregates(
        rows.filter(is_core).drop("vector"), ["root"], core_aggs
    )
    core_counts = cores.select(
        "node", when(is_saturated, col("all") - copies).otherwise(col("saturated"))
    )

    def count_links(queries: pa.Table, targets: pa.Table) -> list:
        link_mask = np.concatenate(list(iter_link_masks(queries, targets, threshold)))
        is_unsaturated = ~targets["full"].to_numpy()
        query_counts = np.einsum("ij,j->i", link_mask, targets["copies"].to_numpy())
        target_counts = np.einsum(
            "ij,i->j", link_mask[:, is_unsaturated], queries["copies"].to_numpy()
        )
        endpoints = (
            queries["node"].to_numpy(),
            targets["node"].to_numpy()[is_unsaturated],
        )
        return [
            np.concatenate(endpoints),
            np.concatenate([query_counts, target_counts]),
        ]

    # Two passes per component: core queries against non-core rows, and non-core queries against all.
    replicated = rows.withColumn("core_asks", explode(lit([True, False])))
    replicated = replicated.withColumn("turn", struct("root", "core_asks"))
    is_query = is_saturated & (is_core == col("core_asks"))
    is_target = ~(is_core & col("core_asks"))
    return core_counts.union(
        _in_tiles(replicated, "turn", is_query, is_target, count_links, "node", "found")
    )


def _in_tiles(
    rows: DataFrame,
    key: str,
    is_query: Column,
    is_target: Column,
    compare: Callable[[pa.Table, pa.Table], list],
    *names: str,
) -> DataFrame:
    """Apply ``compare`` to each tile's queries and targets, returning integer columns ``names``."""
    schema = pa.schema([(name, pa.int64()) for name in names])

    def compare_tile(query_table: pa.Table, target_table: pa.Table) -> pa.Table:
        if not len(query_table) or not len(target_table):
            return schema.empty_table()
        return pa.table(compare(query_table, target_table), schema=schema)

    queries, targets, tile_key = tile_groups(rows, key, is_query, is_target, _TILE_SIZE)
    tiles = queries.groupBy(*tile_key).cogroup(
        targets.alias("targets").groupBy(*tile_key)
    )
    return tiles.applyInArrow(compare_tile, ", ".join(f"{name} long" for name in names))
