"""Reachability, depth and cycle detection in a directed graph of any depth.

A graph is a table of distinct ``source``, ``target`` edges without nulls or self-loops. Each
algorithm uses iterative joins with path doubling, so a chain of a thousand edges takes about ten
iterations. Every iteration is checkpointed to the shared workspace, which truncates the lineage
and means that losing an executor recomputes at most part of one iteration.

Only :func:`reachable_pairs` builds the transitive closure, because that is its result. The others
keep about one row of state per edge, regardless of hubs and cycles. The trade-off is that paths do
not double across hubs: a chain of nodes with over ``MAX_BYPASS_EDGES`` outgoing edges takes one
iteration per node.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyworks.operators import joins
from tallyworks.operators.windows import top_n_per_group
from tallyworks.sinks.workspace import IterationCheckpoint, materialize

# A node with at most this many outgoing edges is bypassed by copying them to its predecessors.
# While the edge count exceeds MAX_GROWTH times the original, only single-edge nodes are bypassed.
MAX_BYPASS_EDGES = 8
MAX_GROWTH = 2
# Path lengths through a cycle double indefinitely, so cap them well above any real depth.
_INFINITE_LENGTH = 2**40


def get_nodes(edges: DataFrame) -> DataFrame:
    """Return each distinct ``node`` that is the source or target of an edge."""
    return edges.select(F.explode(F.array("source", "target")).alias("node")).distinct()


def reverse_edges(edges: DataFrame) -> DataFrame:
    """Swap the source and target of every edge."""
    return edges.select(
        F.col("target").alias("source"), F.col("source").alias("target")
    )


def reachable_pairs(edges: DataFrame) -> DataFrame:
    """Return the transitive closure as ``source``, ``target`` pairs with their minimum ``hops``.

    Self-pairs are excluded. Once all pairs up to k hops are known, a shortest path of up to 2k
    hops is a pair of exactly k hops followed by a known pair. Each iteration materializes only
    the new pairs.
    """
    hops, max_hops = F.col("hops"), 1
    pairs = new_pairs = materialize(
        edges.select("source", "target", F.lit(1).alias("hops")), "pairs"
    )
    while True:
        prefixes = new_pairs.filter(hops == max_hops).select(
            "source", F.col("target").alias("via")
        )
        if prefixes.isEmpty():
            return pairs
        suffixes = pairs.withColumnRenamed("source", "via")
        candidates = (
            joins.salted_join(
                prefixes, suffixes, "via", _find_hot_nodes(prefixes, suffixes)
            )
            .filter(F.col("source") != F.col("target"))
            .groupBy("source", "target")
            .agg((F.min(hops) + max_hops).alias("hops"))
        )
        known = pairs.withColumnRenamed("hops", "known")
        unseen = candidates.join(known, ["source", "target"], "left").filter(
            F.isnull("known")
        )
        new_pairs = materialize(unseen.drop("known"), "pairs")
        pairs = pairs.union(new_pairs)
        max_hops = 2 * max_hops


def min_reachable_labels(edges: DataFrame, labels: DataFrame) -> DataFrame:
    """Return the minimum label reachable from each node, including its own.

    ``labels`` and the result have one ``value`` per ``node``. Nodes that reach no label are
    omitted.
    """
    label_type = labels.schema["value"].dataType
    terms = _edges_to_terms(edges, F.lit(None).cast(label_type)).unionByName(
        labels.filter(F.isnotnull("value")), allowMissingColumns=True
    )
    converged = _propagate_to_fixpoint(
        terms,
        best=F.min,
        extend=lambda _, label: label,
        settled=lambda _, current: current["improved"] == 0,
    )
    return converged.filter(F.isnull("via")).select("node", "value")


def longest_path_lengths(edges: DataFrame) -> DataFrame:
    """Return the longest path ``length`` from each ``node``, or null if it reaches a cycle."""
    length = F.when(F.count("via") == 0, F.max("value"))
    return _longest_path_terms(edges).groupBy("node").agg(length.alias("length"))


def cycle_groups(edges: DataFrame) -> DataFrame:
    """Return each ``node`` on a cycle, with its strongly connected component as ``group``.

    Paths are followed until only those that reach a cycle remain. Every component then contains
    the endpoint of one, which serves as a pivot. Pivots get a pseudo-random priority, and each node
    is colored with its best downstream and upstream pivot. If the two match, the node is in that
    pivot's component. An edge between different colors is on no cycle, so the search is repeated
    without it.
    """
    checkpoint = IterationCheckpoint(edges.sparkSession, "cycle-groups")

    def checkpoint_edges(remaining: DataFrame) -> tuple[DataFrame, int]:
        stored, counts = checkpoint.advance(
            remaining.select("source", "target"), links=F.count("*")
        )
        return stored, counts["links"]

    members = edges.select(
        F.col("source").alias("node"), F.col("source").alias("group")
    ).limit(0)
    edges, edge_count = checkpoint_edges(edges)
    while edge_count:
        unresolved = _longest_path_terms(edges).filter(F.isnotnull("via"))
        unresolved_nodes = unresolved.select(F.col("node").alias("target")).distinct()
        edges, edge_count = checkpoint_edges(
            _join_node_values(edges, unresolved_nodes, "target", edge_count)
        )
        if not edge_count:
            break
        colors = materialize(
            _color_nodes(edges, unresolved.select("via").distinct()), "cycle-colours"
        )
        in_component = F.col("colour.downstream") == F.col("colour.upstream")
        assigned = colors.filter(in_component).select(
            "node", F.col("colour.upstream").alias("group")
        )
        members = members.union(assigned.filter(F.col("node") != F.col("group")))
        edges, edge_count = checkpoint_edges(
            _same_color_edges(edges, colors.filter(~in_component), edge_count)
        )
    pivots = members.select(F.col("group").alias("node"), "group").distinct()
    return members.union(pivots)


def _find_hot_nodes(prefixes: DataFrame, suffixes: DataFrame) -> joins.HotKeys:
    """Find nodes with too many incoming, outgoing or joined paths for a single task."""
    endpoints = prefixes.select("via", F.lit(True).alias("inward")).union(
        suffixes.select("via", F.lit(False))
    )
    is_incoming = F.col("inward")
    path_counts = endpoints.groupBy("via").agg(
        F.count_if(is_incoming).alias("ending"),
        F.count_if(~is_incoming).alias("starting"),
    )
    return joins.hot_keys_from_counts(
        path_counts, "via", F.col("ending"), F.col("starting")
    )


def _edges_to_terms(edges: DataFrame, value: Column) -> DataFrame:
    return edges.select(
        F.col("source").alias("node"),
        F.col("target").alias("via"),
        value.alias("value"),
    )


def _longest_path_terms(edges: DataFrame) -> DataFrame:
    """Compute each node's longest-path terms. Only nodes that reach a cycle keep a ``via``."""
    initial_lengths = get_nodes(edges).withColumn("value", F.lit(0).cast("bigint"))
    terms = _edges_to_terms(edges, F.lit(1)).unionByName(
        initial_lengths, allowMissingColumns=True
    )
    # Each iteration resolves at least one node, unless all unresolved nodes reach a cycle.
    return _propagate_to_fixpoint(
        terms,
        best=F.max,
        extend=lambda prefix, suffix: F.least(prefix + suffix, F.lit(_INFINITE_LENGTH)),
        settled=lambda previous, current: current["waiting"] == previous.get("waiting"),
    )


def _propagate_to_fixpoint(
    terms: DataFrame,
    best: Callable[[Column], Column],
    extend: Callable[[Column, Column], Column],
    settled: Callable[[dict, dict], bool],
) -> DataFrame:
    """Propagate values backwards along edges until they converge.

    A node's result is its terms aggregated with ``best``. A term without ``via`` is a value found
    so far; a term with one refers to that node's result, combined with the term's own value by
    ``extend``. Each iteration replaces such a term with the terms of its ``via``.

    ``settled`` tests convergence, given two counts before and after an iteration: the nodes whose
    value ``improved``, and the nodes that received a value but are still ``waiting`` on an edge.
    """
    checkpoint = IterationCheckpoint(terms.sparkSession, "graph-terms")
    terms, counts = checkpoint.advance(terms, links=F.count("via"))
    edge_budget = MAX_GROWTH * counts["links"]

    is_value = F.isnull("via")
    value = F.col("value")
    via_value = F.col("offer.value")
    extended = (
        F.when(via_value.isNull(), value)
        .otherwise(extend(value, via_value))
        .alias("value")
    )
    aggregates = [
        best(value).alias("value"),
        (is_value & ~best(value).eqNullSafe(F.max("earlier"))).alias("improved"),
        (is_value & F.max("leads_on")).alias("waiting"),
    ]
    metrics = {name: F.count_if(name) for name in ("improved", "waiting")}
    while counts["links"]:
        substitutions = _substitution_terms(
            terms, MAX_BYPASS_EDGES if counts["links"] <= edge_budget else 1
        )
        replaced = (
            _join_node_values(
                terms.filter(~is_value), substitutions, "via", counts["links"]
            )
            .withColumn("offer", F.explode("offers"))
            .select("node", "offer.via", extended, "leads_on")
        )
        known = terms.filter(is_value).select(
            "node", "via", value, value.alias("earlier")
        )
        grouped = replaced.unionByName(known, allowMissingColumns=True).groupBy(
            "node", "via"
        )
        previous_counts = counts
        terms, counts = checkpoint.advance(
            grouped.agg(*aggregates), links=F.count("via"), **metrics
        )
        if settled(previous_counts, counts):
            break
    return terms


def _substitution_terms(terms: DataFrame, max_edges: int) -> DataFrame:
    """Return the terms that replace an edge to each node.

    These are all of the node's terms or, for a hub, only its value and the edge itself.
    """
    via = F.col("via")
    top_terms = top_n_per_group(terms, ["node"], [F.isnotnull(via)], max_edges + 2)
    summary = top_terms.groupBy("node").agg(
        F.collect_list(F.struct("via", "value")).alias("terms"),
        F.count(via).alias("links"),
    )
    identity_term = F.struct(
        F.col("node").alias("via"),
        F.lit(None).cast(terms.schema["value"].dataType).alias("value"),
    )
    hub_terms = F.concat(
        F.filter("terms", lambda term: term["via"].isNull()), F.array(identity_term)
    )
    return summary.select(
        F.col("node").alias("via"),
        F.when(F.col("links") > max_edges, hub_terms)
        .otherwise(F.col("terms"))
        .alias("offers"),
        (F.col("links") > 0).alias("leads_on"),
    )


def _join_node_values(
    df: DataFrame, node_values: DataFrame, key: str, row_count: int
) -> DataFrame:
    hot_keys = joins.detect_hot_keys(df, key) if row_count > joins.HOT_KEY_ROWS else {}
    return joins.salted_join(df, node_values, key, hot_keys)


def _directed_node(node_col: str, forward: bool | Column) -> Column:
    return F.struct(F.lit(forward).alias("forward"), F.col(node_col).alias("name"))


def _union_with_reverse(edges: DataFrame) -> DataFrame:
    """Return the disjoint union of the graph and its reverse, to traverse both in one loop."""
    forward, backward = (
        graph.select(
            _directed_node("source", is_forward).alias("source"),
            _directed_node("target", is_forward).alias("target"),
        )
        for graph, is_forward in ((edges, True), (reverse_edges(edges), False))
    )
    return forward.union(backward)


def _color_nodes(edges: DataFrame, pivots: DataFrame) -> DataFrame:
    """Assign each node a ``colour``: its top-priority ``downstream`` and ``upstream`` pivots."""
    name = F.col("node.name")
    is_forward = F.col("node.forward")
    priorities = (
        pivots.withColumn("way", F.explode(F.lit([True, False])))
        .select(_directed_node("via", F.col("way")).alias("node"))
        .withColumn("value", F.struct(F.xxhash64(name).alias("lot"), name))
    )
    best_pivot = F.col("value.name")
    color = F.struct(
        F.max(F.when(is_forward, best_pivot)).alias("downstream"),
        F.max(F.when(~is_forward, best_pivot)).alias("upstream"),
    )
    labels = min_reachable_labels(_union_with_reverse(edges), priorities)
    return labels.groupBy(name.alias("node")).agg(color.alias("colour"))


def _same_color_edges(
    edges: DataFrame, colors: DataFrame, edge_count: int
) -> DataFrame:
    """Return the edges whose source and target have the same ``colour``."""
    colored = edges
    for endpoint in ("source", "target"):
        colored = _join_node_values(
            colored, colors.toDF(endpoint, f"{endpoint}_colour"), endpoint, edge_count
        )
    return colored.filter(F.col("source_colour") == F.col("target_colour"))
