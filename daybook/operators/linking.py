"""Edge construction and connected components for record linkage."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    explode,
    greatest,
    least,
    length,
    lit,
    overlay,
    posexplode,
    sequence,
    when,
)

from daybook.functions.text import short_key
from daybook.operators.cleaning import add_pushdown_barrier
from daybook.operators.joins import salted_join
from daybook.sources.workspace import freeze, staging


def build_shared_value_edges(
    df: DataFrame, node: str, match_keys: Sequence[str]
) -> DataFrame:
    """Build ``(node, target)`` edges connecting nodes with equal non-null ``match_keys`` values.

    Each node is linked to the smallest node with the same values. This gives the same components
    as linking every pair, with at most one edge per row. Input rows should be distinct, because
    exact duplicates cannot be distributed across tasks.
    """
    hubs = df.groupBy(*match_keys).agg(
        F.min(node).alias("target"), F.max(node).alias("_largest")
    )
    with staging(df.sparkSession) as stage:
        # Few values are shared. Materialise them so Spark knows their size when planning the join.
        hubs = stage(hubs.filter(col("target") != col("_largest")).drop("_largest"))
        joined = salted_join(df, hubs, match_keys, left_id=node)
        # Filter after the barrier to keep this an outer join, so only the hubs can be broadcast.
        edges = add_pushdown_barrier(
            joined.select(node, "target").toDF("node", "target"), "target"
        )
        return freeze(edges.filter("node != target"))


def build_one_edit_edges(names: DataFrame, name_column: str) -> DataFrame:
    """Build edges connecting names at edit distance 1 (one insertion, deletion or substitution).

    Such names share the prefix before the edit and the suffix after it. Each name gets blocking
    keys for every split position, with and without the character at that position. Names that
    share a key are exactly those one edit apart, so no pairwise comparison is needed.

    Node ids are the names' ``short_key``, so shuffle size grows only linearly with name length.
    """
    text = col(name_column)
    splits = (
        names.select(name_column)
        .distinct()
        .withColumn("_node", short_key(text))
        .withColumn("_cut", explode(sequence(lit(0), length(text))))
        .withColumn("_dropped", explode(array(lit(0), lit(1))))
        .filter(col("_cut") + col("_dropped") <= length(text))
    )
    variant = overlay(text, lit(""), col("_cut") + 1, col("_dropped"))
    blocking_keys = splits.select("_node", "_cut", short_key(variant).alias("_rest"))
    return build_shared_value_edges(blocking_keys, "_node", ["_cut", "_rest"])


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest node in its component.

    Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in
    MapReduce and Beyond" (2014). The edge count never grows, and a chain of n nodes converges in
    about log n steps.
    """
    with staging(edges.sparkSession) as stage:
        oriented_edges = edges.select(
            greatest("node", "target"), least("node", "target")
        )
        edges = stage(
            oriented_edges.toDF("node", "target").filter("node != target").distinct()
        )
        while any(violations := _count_star_violations(edges)):
            if violations.forks:
                edges = stage(_small_star(edges))
            edges = stage(_large_star(edges))
        return freeze(edges.toDF("node", "root"))


def with_component_id(
    df: DataFrame, node: str, edges: DataFrame, output_column: str, row_id: str
) -> DataFrame:
    """Add the smallest node in each row's component as its id. Isolated nodes map to themselves."""
    roots = connected_components(edges).toDF(node, output_column)
    return salted_join(df, roots, [node], left_id=row_id).withColumn(
        output_column, coalesce(output_column, node)
    )


def _min_targets(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("target").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Redirect each edge to its target's minimum target, if it has one."""
    next_hops = _min_targets(edges).withColumnRenamed("node", "target")
    joined = salted_join(edges, next_hops, ["target"], left_id="node")
    return joined.select("node", coalesce("lowest", "target").alias("target"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Keep each node's edge to its minimum target and connect its other targets to that minimum."""
    joined = salted_join(edges, _min_targets(edges), ["node"], left_id="target")
    source = when(col("target") == col("lowest"), col("node")).otherwise(col("target"))
    return joined.select(source, "lowest").toDF("node", "target").distinct()


def _count_star_violations(edges: DataFrame) -> Row:
    """Count nodes with multiple out-edges (``forks``) and with both in- and out-edges (``chains``).

    When both counts are zero, every component is a star centred on its smallest node.
    """
    endpoints = edges.select(
        posexplode(array("node", "target")).alias("is_target", "end")
    )
    degrees = endpoints.groupBy("end").agg(
        count_if(col("is_target") == 0).alias("leaving"),
        F.sum("is_target").alias("arriving"),
    )
    return degrees.agg(
        count_if(col("leaving") > 1).alias("forks"),
        count_if((col("leaving") > 0) & (col("arriving") > 0)).alias("chains"),
    ).first()
