"""Group portfolios that are linked, directly or transitively, by a shared id.

Groups are the connected components of the link graph. They are found by alternating
large-star and small-star steps (Kiveris et al., "Connected Components in MapReduce and
Beyond", 2014). The number of iterations is roughly logarithmic in the length of a chain,
and the number of edges never grows.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    least,
    lit,
    when,
)

from wealthloom.operators.skew import with_group_minimum
from wealthloom.scratch import materialize

LINKING_IDS = ("external_id", "account_id", "bank_account")


def linked_groups(
    portfolios: DataFrame, linking_ids: Sequence[str] = LINKING_IDS
) -> DataFrame:
    """Return each portfolio's ``group_id`` (the group's minimum portfolio id) and ``group_size``."""
    edges = connected_components(_build_links(portfolios, linking_ids))
    members = (
        portfolios.select("portfolio_id")
        .distinct()
        .join(edges, col("portfolio_id") == col("high"), "left")
        .select("portfolio_id", coalesce("low", "portfolio_id").alias("group_id"))
    )
    sizes = materialize(edges.groupBy(col("low").alias("group_id")).count())
    return members.join(sizes, "group_id", "left").select(
        "portfolio_id", "group_id", (coalesce("count", lit(0)) + 1).alias("group_size")
    )


def connected_components(links: DataFrame) -> DataFrame:
    """Reduce ``(high, low)`` links to one edge from each node to its component's minimum node.

    ``high`` must be greater than ``low``. The minimum node itself has no output row.
    """
    edges = materialize(links)
    while not _is_star_forest(edges):
        edges = materialize(_small_star(_large_star(edges)))
    return edges


def _build_links(portfolios: DataFrame, linking_ids: Sequence[str]) -> DataFrame:
    """Link portfolios that share an id to their minimum portfolio id, avoiding all-pairs edges."""
    link_keys = portfolios.unpivot(
        "portfolio_id", list(linking_ids), "kind", "id"
    ).dropna()
    link_keys = link_keys.select(
        "portfolio_id", concat_ws("=", "kind", "id").alias("link")
    )
    return _edges_to_minimum(
        with_group_minimum(link_keys.distinct(), "link", "portfolio_id"), "portfolio_id"
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    symmetric_edges = edges.toDF("node", "other").unionByName(
        edges.toDF("other", "node")
    )
    larger = with_group_minimum(symmetric_edges, "node", "other").filter(
        col("other") > col("node")
    )
    return _edges_to_minimum(
        larger.withColumn("minimum", least("minimum", "node")), "other"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    source = when(col("low") == col("minimum"), col("high")).otherwise(col("low"))
    return _edges_to_minimum(
        with_group_minimum(edges, "high", "low").withColumn("moved", source), "moved"
    )


def _edges_to_minimum(df: DataFrame, node_col: str) -> DataFrame:
    """Return distinct ``(high, low)`` edges from ``node_col`` to ``minimum``, without self-loops."""
    edges = df.select(col(node_col).alias("high"), col("minimum").alias("low"))
    return edges.filter(col("high") != col("low")).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Check for convergence: every node is a star centre or points to exactly one centre."""
    endpoints = edges.unpivot([], ["high", "low"], "end", "node")
    degrees = endpoints.groupBy("node").agg(
        count("*").alias("edges"), count_if(col("end") == "high").alias("outgoing")
    )
    return degrees.filter((col("outgoing") > 0) & (col("edges") > 1)).isEmpty()
