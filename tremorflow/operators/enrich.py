"""Enrichment: from (id, text) to the processed record, its validation and its typed form."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tremorflow.functions import text as T
from tremorflow.operators.entities import location_of, with_lexicon_mentions
from tremorflow.operators.geocode import geocode
from tremorflow.schemas import PROCESSED_COLUMNS

LABEL_SEED = 42
REJECT_REASONS = ("null_id", "lat_overflow", "lng_overflow")


def is_blank(c) -> F.Column:
    """NULL or the empty string."""
    return c.isNull() | (c == "")


def archive_first_rows(archive: DataFrame) -> DataFrame:
    """Each distinct non-blank tweet_id on its lowest-row_index row (one shuffle by id)."""
    w = Window.partitionBy("tweet_id").orderBy("row_index")
    return (archive.filter(~is_blank(F.col("tweet_id")))
            .withColumn("_rn", F.row_number().over(w)).filter("_rn = 1").drop("_rn"))


def enrich(posts: DataFrame, id_col: str, text_col: str, lexicon: DataFrame, gazetteer: DataFrame,
           seed: int = LABEL_SEED, keep: tuple[str, ...] = ()) -> DataFrame:
    """One processed record per input row, none dropped, before validation.

    Columns: ml_tweet_id, ml_translated_text (the text unchanged), location, place_id,
    ml_geo_lat, ml_geo_lng (decimal(12,5)), ml_magnitude, ml_date, ml_time, ml_label, plus ``keep``.
    ``id_col`` must be unique per row. A NULL text gives NULL derived columns, location '' and a label.
    """
    named = with_lexicon_mentions(posts, id_col, text_col, lexicon)
    located = named.withColumn("location", location_of(F.col("mentions")))
    coded = geocode(located, "location", gazetteer)
    text = F.col(text_col)
    # The last date and time mentions are extracted once per row (a one-element generator keeps
    # the parsers below from re-running the extraction for every field they read).
    last = F.struct(F.try_element_at(T.date_mentions(text), F.lit(-1)).alias("_date_mention"),
                    F.try_element_at(T.time_mentions(text), F.lit(-1)).alias("_time_mention"),
                    T.magnitude(text).alias("_magnitude"))
    coded = coded.select("*", F.inline(F.array(last)))
    return coded.select(
        F.col(id_col).alias("ml_tweet_id"),
        text.alias("ml_translated_text"),
        "location",
        "place_id",
        F.col("lat").alias("ml_geo_lat"),
        F.col("lng").alias("ml_geo_lng"),
        F.col("_magnitude").alias("ml_magnitude"),
        T.parse_date_mention(F.col("_date_mention")).alias("ml_date"),
        T.parse_time_mention(F.col("_time_mention")).alias("ml_time"),
        T.placeholder_label(F.col(id_col), seed).alias("ml_label"),
        *keep,
    )


def reject_reason(enriched: DataFrame) -> F.Column:
    """Why the processed table would refuse the row (NULL key, decimal overflow), else NULL."""
    return (F.when(is_blank(F.col("ml_tweet_id")), F.lit("null_id"))
            .when(F.abs(F.round("ml_geo_lat", 5)) >= 100, F.lit("lat_overflow"))
            .when(F.abs(F.round("ml_geo_lng", 5)) >= 1000, F.lit("lng_overflow")))


def with_reject_reason(enriched: DataFrame) -> DataFrame:
    """Add ``reject_reason`` (NULL for rows the processed table accepts)."""
    return enriched.withColumn("reject_reason", reject_reason(enriched))


def to_processed(enriched: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """The processed row with the stored types: empty strings become NULL, coordinates round half
    away from zero to the column scale."""
    return enriched.select(
        F.nullif(F.col("ml_tweet_id"), F.lit("")).alias("ml_tweet_id"),
        F.nullif(F.col("ml_translated_text"), F.lit("")).alias("ml_translated_text"),
        F.round("ml_geo_lat", 5).cast("decimal(7,5)").alias("ml_geo_lat"),
        F.round("ml_geo_lng", 5).cast("decimal(8,5)").alias("ml_geo_lng"),
        F.col("ml_magnitude").cast("decimal(3,1)").alias("ml_magnitude"),
        F.col("ml_date").cast("date").alias("ml_date"),
        F.col("ml_time").cast("string").alias("ml_time"),
        F.col("ml_label").cast("smallint").alias("ml_label"),
        *keep,
    )


def accepted(enriched: DataFrame) -> DataFrame:
    """Rows the processed table accepts."""
    return with_reject_reason(enriched).filter(F.col("reject_reason").isNull()).drop("reject_reason")


def processed_rows(enriched: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Accepted rows, typed for the processed table."""
    return to_processed(accepted(enriched), keep)


def archive_rejects(archive: DataFrame, lexicon: DataFrame, gazetteer: DataFrame,
                    seed: int = LABEL_SEED) -> DataFrame:
    """Archive rows the processed table would refuse: row_index, tweet_id, reason.

    Blank-id rows are refused one by one; an id is judged on its lowest row_index only."""
    blank = archive.filter(is_blank(F.col("tweet_id"))).select(
        "row_index", "tweet_id", F.lit("null_id").alias("reason"))
    firsts = archive_first_rows(archive)
    judged = with_reject_reason(enrich(firsts, "tweet_id", "tweet_text", lexicon, gazetteer, seed,
                                       keep=("row_index", "tweet_id")))
    bad = judged.filter(F.col("reject_reason").isNotNull()).select(
        "row_index", "tweet_id", F.col("reject_reason").alias("reason"))
    return blank.unionByName(bad)


def fill_gaps(processed: DataFrame, lexicon: DataFrame, gazetteer: DataFrame, seed: int = LABEL_SEED) -> DataFrame:
    """The processed table with its NULL values filled from each row's own text, as far as that gives them.

    Values that are there stay. Coordinates are filled only as a pair, and only with one that the table
    accepts. Rows without a gap are not read again; running twice with the same tables changes nothing."""
    derived = [c for c in PROCESSED_COLUMNS if c not in ("ml_tweet_id", "ml_translated_text")]
    whole = F.lit(True)
    for c in derived:
        whole = whole & F.col(c).isNotNull()
    gaps = processed.filter(~whole).select(*PROCESSED_COLUMNS)
    found = enrich(gaps.select("ml_tweet_id", "ml_translated_text", F.struct(*PROCESSED_COLUMNS).alias("stored")), "ml_tweet_id", "ml_translated_text",
                   lexicon, gazetteer, seed, keep=("stored",))
    refused = reject_reason(found).isNotNull()
    for c in ("ml_geo_lat", "ml_geo_lng"):
        found = found.withColumn(f"_{c}", F.when(~refused & F.col("stored.ml_geo_lat").isNull() & F.col("stored.ml_geo_lng").isNull(), F.col(c)))
    found = found.withColumns({c: F.col(f"_{c}") for c in ("ml_geo_lat", "ml_geo_lng")})
    typed = to_processed(found, keep=("stored",))
    filled = typed.select("stored.ml_tweet_id", "stored.ml_translated_text", *[F.coalesce(F.col(f"stored.{c}"), F.col(c)).alias(c) for c in derived])
    return processed.filter(whole).select(*PROCESSED_COLUMNS).unionByName(filled)


__all__ = ["enrich", "fill_gaps", "enrich_from_entities", "to_processed", "processed_rows", "archive_rejects",
           "archive_first_rows", "with_reject_reason", "accepted"]


def enrich_from_entities(posts: DataFrame, id_col: str, text_col: str, entities: DataFrame, gazetteer: DataFrame,
                         seed: int = LABEL_SEED, keep: tuple[str, ...] = ()) -> DataFrame:
    """As :func:`enrich`, but with mentions taken from a ready entity table (``id``, ``label``,
    ``ord``, ``text``), for instance one a team's own tagging model wrote with ``mapInPandas``.

    The location joins the GPE mentions in ord order; date and time come from the DATE and TIME
    mentions with the highest ord. Mentions are grouped per id once (a shuffle of the entity
    table only) and joined to the posts; no post is dropped."""
    gpe = F.when(F.col("label") == "GPE", F.struct("ord", "text"))
    per_post = entities.groupBy(F.col("id").alias("_eid")).agg(
        F.array_sort(F.collect_list(gpe)).alias("_gpe"),
        F.max_by("text", F.when(F.col("label") == "DATE", F.col("ord"))).alias("_date_mention"),
        F.max_by("text", F.when(F.col("label") == "TIME", F.col("ord"))).alias("_time_mention"))
    joined = posts.join(per_post, posts[id_col] == per_post["_eid"], "left")
    located = joined.withColumn("location", F.coalesce(
        F.array_join(F.transform("_gpe", lambda m: m["text"]), ", "), F.lit("")))
    coded = geocode(located, "location", gazetteer)
    text = F.col(text_col)
    return coded.select(
        F.col(id_col).alias("ml_tweet_id"),
        text.alias("ml_translated_text"),
        "location",
        "place_id",
        F.col("lat").alias("ml_geo_lat"),
        F.col("lng").alias("ml_geo_lng"),
        T.magnitude(text).alias("ml_magnitude"),
        T.parse_date_mention(F.col("_date_mention")).alias("ml_date"),
        T.parse_time_mention(F.col("_time_mention")).alias("ml_time"),
        T.placeholder_label(F.col(id_col), seed).alias("ml_label"),
        *keep,
    )
