"""Connected components of an undirected graph by repeated contraction.

Each round, every node moves onto the neighbour (or itself) that comes first in a random order drawn
anew for that round, and edges follow their ends. A constant share of the nodes disappears per round
whatever the graph's shape, so a long chain needs no more rounds than a star. No step gathers a
component in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tremorflow.session import settle


def connected_components(edges: DataFrame) -> DataFrame:
    """``id`` and ``component`` (its smallest reachable id) for every id in ``edges`` (columns a, b).

    Repeated edges and edges from a node to itself are harmless; an edge with a null end is ignored,
    and an empty table gives an empty result."""
    edges = settle(edges.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
                   .filter("a is not null and b is not null").distinct(), "edges")
    moves = []
    while not moves or not edges.isEmpty():
        seed = F.lit(len(moves))
        ends = edges.select(F.explode(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))).alias("e"))
        first = F.min(F.struct(F.xxhash64(seed, "e.b").alias("h"), F.col("e.b").alias("to"))).alias("m")
        own = F.struct(F.xxhash64(seed, "id").alias("h"), F.col("id").alias("to"))
        moves.append(settle(ends.groupBy(F.col("e.a").alias("id")).agg(first)
                            .select("id", F.least("m", own)["to"].alias("to")), "moves"))
        edges = settle(edges.join(moves[-1].toDF("a", "to_a"), "a").join(moves[-1].toDF("b", "to_b"), "b")
                       .filter("to_a <> to_b")
                       .select(F.least("to_a", "to_b").alias("a"), F.greatest("to_a", "to_b").alias("b")).distinct(), "edges")
    roots = moves.pop()
    while moves:
        later = roots.toDF("to", "root")
        roots = moves.pop().join(later, "to", "left").select("id", F.coalesce("root", "to").alias("to"))
    roots = settle(roots, "roots")
    return roots.join(roots.groupBy("to").agg(F.min("id").alias("component")), "to").select("id", "component")
