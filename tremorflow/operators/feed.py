"""From raw feed lines to parsed envelopes, rejects and flat posts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tremorflow.functions import envelope as E
from tremorflow.schemas import ALWAYS, FLAT_COLUMNS, PLACE, PLACE_FIELDS, POST, POST_FIELDS, USER, USER_FIELDS


def drop_blank_lines(lines: DataFrame) -> DataFrame:
    """Remove the empty keep-alive lines; a line of spaces is not blank and stays."""
    return lines.filter(F.col("value") != "")


def parse_lines(lines: DataFrame, keep_blank: bool = False) -> DataFrame:
    """Every non-blank line with its parsed envelope ``env``, ``post_id``, ``valid`` and ``reason``.

    Columns other than ``value`` (such as ``received_at``) are carried along; repeats stay. With
    ``keep_blank`` blank lines stay too, with no reason and ``valid`` false.
    """
    # The parse sits in a one-element generator so that filters on its result are not pushed
    # below it and the JSON is parsed once per line, not once per expression that reads it.
    others = [c for c in lines.columns if c != "value"]
    source = lines if keep_blank else drop_blank_lines(lines)
    parsed = source.select(
        *others, "value", F.explode(F.array(E.parse_envelope(F.col("value")))).alias("parsed"))
    blank = F.col("value") == ""
    reason = F.when(~blank, E.reject_reason(F.col("parsed")))
    return (parsed
            .withColumn("env", F.get("parsed.envs", 0))
            .withColumn("reason", reason)
            .withColumn("valid", F.col("reason").isNull() & ~blank)
            .withColumn("post_id", F.when(~blank, F.col("env.data.id")))
            .drop("parsed"))


def parse_envelopes(lines: DataFrame) -> DataFrame:
    """The public view of :func:`parse_lines`: received_at, value, post_id, valid, reason."""
    return parse_lines(lines).select("received_at", "value", "post_id", "valid", "reason")


def quarantine_rejects(lines: DataFrame) -> DataFrame:
    """Non-blank lines that cannot become posts, with the first reason that applies."""
    return parse_lines(lines).filter(~F.col("valid")).select("received_at", "value", "reason")


def valid_envelopes(lines: DataFrame) -> DataFrame:
    """Valid lines only: received_at, value, post_id and env."""
    return parse_lines(lines).filter(F.col("valid")).select("received_at", "value", "post_id", "env")


def earliest_per_post(valid: DataFrame) -> DataFrame:
    """One line per post id: the earliest received_at, ties to the smaller value.

    Shuffles once by post id; the row-number filter is planned as a group limit, so repeats are
    dropped on the map side before the exchange. The output stays hash-partitioned by post id,
    which later per-post aggregations and joins reuse.
    """
    w = Window.partitionBy("post_id").orderBy(F.col("received_at").asc_nulls_last(), F.col("value").asc())
    return valid.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).drop("_rn")


def feed_posts(lines: DataFrame) -> DataFrame:
    """Valid envelopes reduced to the earliest line of each post id."""
    return earliest_per_post(valid_envelopes(lines))


def flatten(valid: DataFrame) -> DataFrame:
    """The eleven-field flat post of each valid envelope, with received_at carried along."""
    return valid.select("received_at", *E.flat_columns(F.col("env")))


def with_documents(flat: DataFrame) -> DataFrame:
    """Add ``doc``: the flat post as a one-line JSON object that keeps null keys."""
    return flat.withColumn("doc", E.to_document(*FLAT_COLUMNS))


def document_round_trip(flat: DataFrame) -> DataFrame:
    """id, doc and round_trip_ok: whether parsing doc back gives every flat column unchanged."""
    docs = with_documents(flat)
    back = E.from_document(F.col("doc"))
    same = F.lit(True)
    for c in FLAT_COLUMNS:
        same = same & back[c].eqNullSafe(F.col(c))
    return docs.select("id", "doc", same.alias("round_trip_ok"))


def first_user_fields(valid: DataFrame) -> DataFrame:
    """post_id, user_id and user_username of the first included user."""
    user = E.first_user(F.col("env"))
    return valid.select("post_id", user["id"].alias("user_id"), user["username"].alias("user_username"))


def first_place_fields(valid: DataFrame) -> DataFrame:
    """post_id and the first included place's country, name and type."""
    place = E.first_place(F.col("env"))
    return valid.select("post_id", place["country"].alias("place_country"),
                        place["name"].alias("place_city"), place["place_type"].alias("place_place_type"))


def place_geometry_fields(valid: DataFrame) -> DataFrame:
    """post_id and the first included place's point or box."""
    return valid.select("post_id", E.place_geometry(E.first_place(F.col("env"))).alias("place_geo"))


def select_fields(valid: DataFrame, post_fields=POST_FIELDS, user_fields=USER_FIELDS,
                  place_fields=PLACE_FIELDS) -> DataFrame:
    """Carry only the chosen post, user and place fields, and those that always come: ``post`` struct,
    ``users`` and ``places`` arrays. A name that the feed does not know raises ValueError."""
    def chosen(kind: str, fields, known) -> list[str]:
        if unknown := set(fields) - set(known):
            raise ValueError(f"unknown {kind} fields: {', '.join(sorted(unknown))}")
        return list(dict.fromkeys([*ALWAYS[kind], *fields]))

    env = F.col("env")
    post = F.struct(*[env["data"][f].alias(f) for f in chosen("post", post_fields, POST.fieldNames())])
    ufs, pfs = chosen("user", user_fields, USER.fieldNames()), chosen("place", place_fields, PLACE.fieldNames())
    users = F.transform(env["includes"]["users"], lambda u: F.struct(*[u[f].alias(f) for f in ufs]))
    places = F.transform(env["includes"]["places"], lambda p: F.struct(*[p[f].alias(f) for f in pfs]))
    return valid.select("post_id", post.alias("post"), users.alias("users"), places.alias("places"))
