"""Graph walks as iterated joins: place containment closure and reply-thread roots.

Each round is one join over the edge table; rounds stop when nothing new appears. Lineage is cut
every round with a reliable checkpoint in the session's checkpoint folder, so a lost executor
recomputes one round, not the whole walk.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tremorflow.operators.components import connected_components
from tremorflow.session import checkpoint_root


def _cut(df: DataFrame) -> DataFrame:
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def containment_closure(places: DataFrame) -> DataFrame:
    """Every (id, ancestor_id) reachable through one or more containment links, with the fewest
    links. Repeated parents count once; a cycle lists a place as its own ancestor once."""
    edges = _cut(places.select("id", F.explode(F.array_distinct("contained_within")).alias("parent"))
                 .filter(F.col("parent").isNotNull()).distinct())
    known = _cut(edges.select("id", F.col("parent").alias("ancestor_id"), F.lit(1).alias("steps")))
    pairs, before = known.count(), -1
    # Joining the known paths to each other doubles their reach every round.
    while pairs != before:
        onward = known.select(F.col("id").alias("ancestor_id"), F.col("ancestor_id").alias("next"), F.col("steps").alias("more"))
        longer = known.join(onward, "ancestor_id").select("id", F.col("next").alias("ancestor_id"), (F.col("steps") + F.col("more")).alias("steps"))
        known = _cut(known.unionByName(longer).groupBy("id", "ancestor_id").agg(F.min("steps").alias("steps")))
        pairs, before = known.count(), pairs
    return known


def country_of_places(places: DataFrame, closure: DataFrame) -> DataFrame:
    """place_id -> country_place_id: the place itself if a country, else its nearest country
    ancestor, ties to the smaller id."""
    types = places.select(F.col("id").alias("ancestor_id"), F.col("place_type").alias("a_type"))
    own = places.filter(F.col("place_type") == "country").select(
        F.col("id").alias("place_id"), F.col("id").alias("country_place_id"))
    anc = (closure.join(types, "ancestor_id").filter(F.col("a_type") == "country")
           .groupBy(F.col("id").alias("place_id"))
           .agg(F.min(F.struct("steps", "ancestor_id")).alias("m"))
           .select("place_id", F.col("m.ancestor_id").alias("anc_country")))
    return (places.select(F.col("id").alias("place_id")).join(own, "place_id", "left").join(anc, "place_id", "left")
            .select("place_id", F.coalesce("country_place_id", "anc_country").alias("country_place_id")))


def thread_roots(posts: DataFrame) -> DataFrame:
    """For each post id, the root reached by following parents inside the feed, and the depth.

    A parent is the first referenced post of type replied_to, else quoted, else retweeted. Pointer
    jumping doubles the walked distance every round, so a thread of depth d needs about log2(d)
    rounds. Posts caught in a reference cycle get the cycle's smallest id as root."""
    refs = F.col("env.data.referenced_tweets")

    def first_of(kind):
        return F.get(F.filter(refs, lambda r: r["type"] == kind), 0)["id"]

    parent = F.coalesce(first_of("replied_to"), first_of("quoted"), first_of("retweeted"))
    nodes = posts.select(F.col("post_id").alias("id"), parent.alias("parent"))
    ids = nodes.select(F.col("id").alias("parent"))
    # Keep only parents that are themselves posts of the feed.
    links = nodes.join(ids.withColumn("_in", F.lit(True)), "parent", "left").select(
        "id", F.when(F.col("_in"), F.col("parent")).alias("parent"))
    finished, walking = _walk(links)
    if not walking.isEmpty():
        finished = finished.unionByName(_cycle_walks(links, walking))
    return finished.select("id", F.col("hop").alias("root_id"), F.col("dist").cast("int").alias("depth"))


def _walk(links: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Follow parents as far as they go: finished walks (id, hop, dist) that end at ``hop`` after ``dist``
    links, and those still walking, which are caught in a cycle.

    Walks double their length every round, and finished ones are set aside."""
    state = _cut(links.select("id", F.coalesce("parent", "id").alias("hop"),
                              F.when(F.col("parent").isNotNull(), 1).otherwise(0).cast("bigint").alias("dist"),
                              F.col("parent").isNull().alias("done")))
    finished, walking = state.filter("done").drop("done"), state.filter("not done").drop("done")
    # After r rounds every walk of up to 2**r links that meets no cycle is finished.
    for _ in range(max(1, state.count()).bit_length() + 1):
        if walking.isEmpty():
            break
        ahead = finished.withColumn("done", F.lit(True)).unionByName(walking.withColumn("done", F.lit(False))).toDF("hop", "next", "more", "done")
        moved = _cut(walking.join(ahead, "hop").select("id", F.col("next").alias("hop"), (F.col("dist") + F.col("more")).alias("dist"), "done"))
        finished, walking = finished.unionByName(moved.filter("done").drop("done")), moved.filter("not done").drop("done")
    return finished, walking


def _cycle_walks(links: DataFrame, walking: DataFrame) -> DataFrame:
    """Walks that enter a reference cycle stop on returning to a visited post: after the tail
    and one turn of the cycle. Root (``hop``): the smallest id on the cycle.

    After enough doubling rounds every such walk has reached its cycle, and the posts reached are
    exactly the cycles' members; each cycle is a connected component of their links. With the members
    taken as ends, the tails are ordinary walks."""
    members = _cut(walking.select(F.col("hop").alias("id")).distinct())
    cycle = connected_components(members.join(links, "id").toDF("a", "b"))
    sizes = cycle.groupBy("component").agg(F.count("*").alias("turn"))
    ends = cycle.join(sizes, "component").select(F.col("id").alias("hop"), "component", "turn")
    open_links = (walking.select("id").join(links, "id").join(members.withColumn("member", F.lit(True)), "id", "left")
                  .select("id", F.when(F.col("member").isNull(), F.col("parent")).alias("parent")))
    tails, _ = _walk(open_links)
    return tails.join(ends, "hop").select("id", F.col("component").alias("hop"), (F.col("dist") + F.col("turn")).alias("dist"))
