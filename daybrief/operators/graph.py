"""Graph algorithms implemented as joins and aggregations over an edge list ``(src, dst)``.

Joins on a vertex are salted with :class:`SkewProfile`, so the edges of a high-degree vertex are spread over many
tasks. Reliable checkpoints truncate the lineage, so losing an executor recomputes only a few iterations.
"""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    explode,
    greatest,
    least,
    lit,
    min_by,
    struct,
    when,
    xxhash64,
)

from daybrief.operators.skew import SkewProfile
from daybrief.storage.scratch import cached, durable, durable_table

STEPS_PER_CHECKPOINT = 5


class _Contraction(NamedTuple):
    """One contraction step: the ``(vertex, label)`` mapping to representatives, and the edge count before the step."""

    leaders: DataFrame
    edge_count: int


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``(vertex, label)``, where the label identifies the connected component. Edge direction is ignored.

    Each step contracts every vertex into the neighbour that comes first in a random ordering. A new ordering
    removes a constant fraction of the vertices regardless of topology, so even a long path takes a
    logarithmic number of steps, each on a smaller graph (Bögeholz, Brand and Todor, "In-database
    connected component analysis", 2020). An ordering is reused as long as it halves the edge count, which
    lets the group around a high-degree vertex absorb all its neighbours at once.
    """
    edges = durable(_to_undirected_edges(edges))
    contractions: list[_Contraction] = []
    seed = 0
    while edge_count := edges.count():
        if (
            len(contractions) > seed + 1
            and edge_count > contractions[-1].edge_count / 2
        ):
            seed = len(contractions)
        contractions.append(
            _Contraction(durable(_select_representatives(edges, seed)), edge_count)
        )
        edges = durable_table(_contract_edges(edges, contractions[-1]))

    labels = (
        contractions.pop().leaders
        if contractions
        else _select_representatives(edges, seed)
    )
    for representatives, edge_count in reversed(contractions):
        joined = _join_labels(
            representatives,
            labels,
            SkewProfile.measure(representatives, "label", row_count=2 * edge_count),
            "final",
        )
        labels = joined.select("vertex", coalesce("final", "label").alias("label"))
    return labels


def with_label_group_stats(labels: DataFrame) -> DataFrame:
    """Add the vertex count (``size``) and minimum vertex id (``smallest``) of each vertex's ``label`` group."""
    labels = durable(labels)
    group_stats = labels.groupBy("label").agg(
        count("*").alias("size"), F.min("vertex").alias("smallest")
    )
    return SkewProfile.measure(labels, "label").join(labels, group_stats)


def page_rank(edges: DataFrame, iterations: int, damping: float) -> DataFrame:
    """Return ``(vertex, score)`` after ``iterations`` rounds of PageRank over distinct edges with a ``weight``.

    The uniformly distributed mass (teleportation, plus the scores of dangling vertices) is held by a virtual
    vertex, flagged by the ``*_is_pool`` columns. It links to every vertex and receives a damped copy of each
    contribution to a dangling vertex. An iteration is then one join and one sum, with no global aggregate to wait for.
    """
    edges = durable(edges)
    endpoints = edges.select("src", "weight").union(edges.select("dst", lit(0)))
    vertices = durable(endpoints.groupBy("src").agg(F.sum("weight").alias("sent")))
    vertex_count, dangling_count = vertices.agg(
        count("*"), count_if(col("sent") == 0)
    ).first()
    uniform_share = 1 / max(vertex_count, 1)

    virtual_vertex = _create_virtual_vertex(edges.sparkSession).withColumn(
        "score", lit(1 - damping + damping * dangling_count * uniform_share)
    )
    initial_scores = virtual_vertex.union(
        vertices.select("src", lit(False), lit(uniform_share))
    )
    teleport_mass = when(col("dst_is_pool"), 1 - damping).otherwise(0)

    def sum_contributions(contributions: DataFrame) -> DataFrame:
        return contributions.groupBy("dst", "dst_is_pool").agg(
            F.sum(col("score") * col("share")) + teleport_mass
        )

    links = _build_transition_links(edges, vertices, uniform_share, damping)
    scores = _propagate(
        links, initial_scores, ("src", "src_is_pool"), sum_contributions, iterations
    )
    return scores.filter(~col("src_is_pool")).select(
        col("src").alias("vertex"), "score"
    )


def propagate_labels(edges: DataFrame, iterations: int) -> DataFrame:
    """Return ``(vertex, label)`` after ``iterations`` rounds of synchronous label propagation.

    Edges must be given in both directions. Each neighbour votes for its label with the edge's ``weight``.
    Each vertex also votes for its own label with its maximum edge weight, which prevents labels from
    oscillating between two vertices. Ties go to the smallest label.
    """
    edges = durable(edges)
    self_loops = (
        edges.groupBy("src")
        .agg(F.max("weight").alias("weight"))
        .withColumn("dst", col("src"))
    )
    initial_labels = self_loops.select("src", col("src").alias("label"))
    top_label = min_by("label", struct(-col("votes"), "label"))

    def aggregate_votes(votes: DataFrame) -> DataFrame:
        return (
            votes.groupBy("dst", "label")
            .agg(F.sum("weight").alias("votes"))
            .groupBy("dst")
            .agg(top_label)
        )

    labels = _propagate(
        edges.unionByName(self_loops),
        initial_labels,
        ("src",),
        aggregate_votes,
        iterations,
    )
    return labels.withColumnRenamed("src", "vertex")


def find_roots(forest: DataFrame) -> DataFrame:
    """Return the ``root``, ``depth`` and ``root_value`` of each ``(vertex, parent, value)``. Roots have a null parent.

    Uses pointer jumping: each iteration replaces a vertex's farthest known ancestor with that ancestor's
    own, which doubles the distance covered.
    """
    is_root = col("parent").isNull()
    paths = forest.select(
        "vertex",
        "parent",
        coalesce("parent", "vertex").alias("root"),
        (~is_root).cast("int").alias("depth"),
        when(is_root, col("value")).alias("root_value"),
        is_root.alias("arrived"),
    )
    depth = col("depth") + col("onward.depth")
    while unresolved_count := (unresolved := paths.filter(~col("arrived"))).count():
        ancestors = paths.select(
            col("vertex").alias("root"), struct(*paths.columns[2:]).alias("onward")
        )
        joined = SkewProfile.measure(
            unresolved, "root", row_count=unresolved_count
        ).join(unresolved, ancestors)
        extended_paths = joined.select(
            "vertex",
            "parent",
            "onward.root",
            depth,
            "onward.root_value",
            "onward.arrived",
        )
        paths = durable_table(paths.filter("arrived").union(extended_paths))
    return paths.drop("arrived")


def _propagate(
    links: DataFrame,
    state: DataFrame,
    keys: tuple[str, ...],
    aggregate: Callable[[DataFrame], DataFrame],
    iterations: int,
) -> DataFrame:
    """Repeatedly join ``state`` to ``links`` on ``keys`` and ``aggregate`` the result into the next state.

    The links are partitioned and sorted once, so each join shuffles only the state.
    """
    links = durable(links)
    skew = SkewProfile.measure(links, *keys)
    partitioned_links = (
        skew.scatter(links)
        .repartition(*skew.join_keys)
        .sortWithinPartitions(*skew.join_keys)
    )
    columns = state.columns
    with cached(partitioned_links):
        for step in range(1, iterations + 1):
            state = aggregate(
                partitioned_links.join(skew.replicate(state), skew.join_keys)
            ).toDF(*columns)
            if step % STEPS_PER_CHECKPOINT == 0 or step == iterations:
                state = durable(state)
    return state


def _create_virtual_vertex(spark: SparkSession) -> DataFrame:
    """Create PageRank's virtual vertex. A flag identifies it, because any id could belong to a real vertex."""
    return spark.sql("SELECT 0L AS src, true AS src_is_pool")


def _build_transition_links(
    edges: DataFrame, vertices: DataFrame, uniform_share: float, damping: float
) -> DataFrame:
    """Return the ``share`` of its score that each vertex, real or virtual, passes along each link per iteration."""
    edges_with_totals = SkewProfile.measure(edges, "src").join(edges, vertices)
    links_to_real = (
        edges_with_totals.select(
            "src", lit(False), "dst", damping * col("weight") / col("sent")
        )
        .union(vertices.select(lit(0), lit(True), "src", lit(uniform_share)))
        .toDF("src", "src_is_pool", "dst", "share")
    )
    dangling_vertices = vertices.filter(col("sent") == 0).select(
        col("src").alias("dst")
    )
    links_to_virtual = (
        SkewProfile.measure(edges, "dst")
        .join(links_to_real, dangling_vertices)
        # A zero-weight self-loop keeps the virtual vertex in the state when there are no dangling vertices.
        .unionByName(
            _create_virtual_vertex(edges.sparkSession).withColumn("share", lit(0.0)),
            allowMissingColumns=True,
        )
        .groupBy("src", "src_is_pool")
        .agg(
            lit(0).alias("dst"),
            (damping * F.sum("share")).alias("share"),
            lit(True).alias("dst_is_pool"),
        )
    )
    return links_to_real.withColumn("dst_is_pool", lit(False)).unionByName(
        links_to_virtual
    )


def _to_undirected_edges(edges: DataFrame) -> DataFrame:
    return edges.select(
        least("src", "dst").alias("src"), greatest("src", "dst").alias("dst")
    ).distinct()


def _select_representatives(edges: DataFrame, seed: int) -> DataFrame:
    """Return ``(vertex, label)``, where the label is the vertex or neighbour with the lowest hash for ``seed``."""

    def hash_vertex(vertex_col: str) -> Column:
        return xxhash64(lit(seed), vertex_col)

    lower_hash_endpoint = when(
        hash_vertex("src") < hash_vertex("dst"), col("src")
    ).otherwise(col("dst"))
    candidates = edges.select(
        explode(array("src", "dst")).alias("vertex"), lower_hash_endpoint.alias("label")
    )
    return candidates.groupBy("vertex").agg(
        min_by("label", hash_vertex("label")).alias("label")
    )


def _contract_edges(edges: DataFrame, contraction: _Contraction) -> DataFrame:
    """Replace each endpoint with its representative, dropping self-loops and duplicate edges."""
    labelled = edges
    for endpoint in ("src", "dst"):
        labelled = _join_labels(
            labelled,
            contraction.leaders,
            SkewProfile.measure(edges, endpoint, row_count=contraction.edge_count),
            f"{endpoint}_label",
        )
    contracted = labelled.select("src_label", "dst_label").toDF("src", "dst")
    return _to_undirected_edges(contracted.filter(col("src") != col("dst")))


def _join_labels(
    df: DataFrame, labels: DataFrame, skew: SkewProfile, output_col: str
) -> DataFrame:
    """Left join ``labels`` on the vertex column that ``skew`` was measured on, adding the label as ``output_col``."""
    return skew.join(df, labels.toDF(*skew.keys, output_col), "left")
