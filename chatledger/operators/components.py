"""Connected components using the alternating large-star and small-star algorithm.

See Kiveris et al., "Connected Components in MapReduce and Beyond", SoCC 2014. The edge count never
increases, the iteration count is logarithmic in practice, and high-degree nodes are salted.
"""

from itertools import cycle

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count_if, greatest, least, lit, stack

from chatledger.operators.timeline import group_aggregate, salted_timeline
from chatledger.runtime import Scratch


def connected_components(scratch: Scratch, links: DataFrame) -> DataFrame:
    """Map each `node` in an edge list to its component's minimum (`least`), omitting the minima."""
    node_cols = links.columns
    links = links.select(
        greatest(*node_cols).alias("high"), least(*node_cols).alias("low")
    )
    links = links.filter(col("high") != col("low"))
    steps = cycle([_small_star, _large_star])
    stable_steps = 0
    while stable_steps < 2:
        relinked = (
            next(steps)(links)
            .groupBy("high", "low")
            .agg(bool_or("moved").alias("moved"))
        )
        links, metrics = scratch.keep_and_measure(relinked, moved=count_if("moved"))
        stable_steps = 0 if metrics["moved"] else stable_steps + 1
    return links.select(col("high").alias("node"), col("low").alias("least"))


def _large_star(links: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    symmetric_edges = links.select(
        stack(lit(2), "high", "low", "low", "high").alias("node", "neighbour")
    )
    min_node = group_aggregate(F.min, least("node", "neighbour"))
    return (
        salted_timeline("node", "neighbour")
        .annotate(symmetric_edges, least=min_node)
        .filter(col("neighbour") > col("node"))
        .selectExpr("neighbour AS high", "least AS low", "least != node AS moved")
    )


def _small_star(links: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of those neighbours."""
    return (
        salted_timeline("high", "low")
        .annotate(links.select("high", "low"), least=group_aggregate(F.min, col("low")))
        .selectExpr(
            "if(low = least, high, low) AS high",
            "least AS low",
            "low != least AS moved",
        )
    )
