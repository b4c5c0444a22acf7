"""Geocoding against a gazetteer table: a location string to one latitude and longitude.

The gazetteer is grouped by name into candidate lists once, broadcast after a size check, and
joined to the posts on the location's first part. The best candidate is chosen per row inside the
array, so choosing needs no shuffle and no window.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tremorflow.session import BROADCAST_ROW_LIMIT


def candidates_by_name(gazetteer: DataFrame) -> DataFrame:
    """One row per gazetteer name with both coordinates: ``cands`` array of candidate places."""
    usable = gazetteer.filter(F.col("lat").isNotNull() & F.col("lng").isNotNull())
    return usable.groupBy(F.col("name").alias("_first")).agg(F.collect_list(F.struct(
        "place_id", "region", "country", "population", "lat", "lng")).alias("cands"))


def _best(cands: Column, others: Column) -> Column:
    """The candidate with most of {region, country} among the other parts, then the larger
    population (NULL lowest), then the lower place_id."""
    scored = F.transform(cands, lambda c: F.struct(
        (F.coalesce(F.array_contains(others, c["region"]).cast("int"), F.lit(0))
         + F.coalesce(F.array_contains(others, c["country"]).cast("int"), F.lit(0))).alias("score"),
        F.coalesce(c["population"], F.lit(-1 << 62)).alias("pop"),
        (-c["place_id"]).alias("neg_id"),
        c.alias("c")))
    return F.array_max(scored)["c"]


def to_coordinate(text: Column) -> Column:
    """A coordinate string read as a decimal, rounded half away from zero to 5 places; a missing or
    unreadable one is NULL. Numbers beyond the column's range become its largest value, which no table
    accepts as a coordinate either."""
    most = F.lit(Decimal("9999999.99999"))
    number = F.round(text.try_cast("decimal(38,18)"), 5)
    return F.when(number.isNotNull(), F.greatest(F.least(number, most), -most)).cast("decimal(12,5)")


def geocode(df: DataFrame, location: str, gazetteer: DataFrame) -> DataFrame:
    """``df`` with ``place_id``, ``lat`` and ``lng`` for its ``location`` column; rows are never dropped.

    Candidates are gazetteer rows named exactly like the first ', '-separated part. An empty or
    unknown location gives NULLs.
    """
    parts = F.split(F.col(location), ", ")
    # The candidate lists have at most as many entries as the gazetteer has rows: bound on those.
    lookup = candidates_by_name(gazetteer)
    if gazetteer.limit(BROADCAST_ROW_LIMIT + 1).count() <= BROADCAST_ROW_LIMIT:
        lookup = F.broadcast(lookup)
    with_parts = df.withColumn("_first", F.when(F.col(location) != "", F.get(parts, 0)))
    joined = with_parts.join(lookup, "_first", "left")
    best = _best(F.col("cands"), F.slice(parts, 2, F.greatest(F.size(parts), F.lit(1))))
    return (joined.withColumn("_best", F.when(F.col("cands").isNotNull(), best))
            .withColumn("place_id", F.col("_best.place_id"))
            .withColumn("lat", to_coordinate(F.col("_best.lat")))
            .withColumn("lng", to_coordinate(F.col("_best.lng")))
            .drop("_first", "cands", "_best"))


def gazetteer_ambiguity(gazetteer: DataFrame) -> DataFrame:
    """Names held by two or more gazetteer rows, and the row a bare mention of the name resolves to."""
    w_coords = F.col("lat").isNotNull() & F.col("lng").isNotNull()
    ranked = F.struct(F.coalesce("population", F.lit(-1 << 62)).alias("pop"), (-F.col("place_id")).alias("neg_id"))
    return (gazetteer.groupBy("name").agg(
        F.count("*").alias("candidates"),
        F.count(F.when(w_coords, 1)).alias("with_coordinates"),
        F.max(F.when(w_coords, F.struct(ranked.alias("r"), F.col("place_id").alias("id")))).alias("_pick"))
        .filter(F.col("candidates") >= 2)
        .select("name", "candidates", "with_coordinates", F.col("_pick.id").alias("chosen_place_id")))
