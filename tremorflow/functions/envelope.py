"""Column expressions over parsed feed envelopes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StructField, StructType

from tremorflow.schemas import ALWAYS, ENVELOPE, FLAT_POST, PLACE_FIELDS, POST_FIELDS, USER_FIELDS

# Strict JSON: single-quoted dict notation and NaN are not JSON.
STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false", "mode": "PERMISSIVE"}
MARKED_ENVELOPE = StructType([StructField("envs", ArrayType(ENVELOPE)), StructField("end", IntegerType())])


def is_strict_json(value: Column) -> Column:
    """Whether a text is one JSON value and nothing else. The parser stops behind the first value, so
    the text is put before a marker that is only read if nothing else follows the value."""
    marked = F.concat(F.lit('{"value":'), value, F.lit(',"end":1}'))
    return F.coalesce(F.from_json(marked, "end int", STRICT_JSON)["end"] == 1, F.lit(False))


REJECT_REASONS = ("corrupt", "no_data", "no_id")


def parse_envelope(value: Column) -> Column:
    """A line read once: ``envs``, a list of its envelope, and ``end``, which is read only if the line is JSON
    and nothing else. Text behind the envelope breaks the list or makes it longer. Unknown keys are ignored
    and missing ones are NULL."""
    return F.from_json(F.concat(F.lit('{"envs":['), value, F.lit('],"end":1}')), MARKED_ENVELOPE, STRICT_JSON)


def reject_reason(parsed: Column) -> Column:
    """Why a non-blank line, as :func:`parse_envelope` gives it, cannot become a post, or NULL when it can.

    'corrupt': not a JSON object (dict notation with single quotes or None included), or text behind it;
    'no_data': an object without an object-valued ``data``; 'no_id': ``data.id`` missing, null or empty."""
    env, whole = F.get(parsed["envs"], 0), F.coalesce((parsed["end"] == 1) & (F.size(parsed["envs"]) == 1), F.lit(False))
    return (F.when(~whole | env.isNull(), F.lit("corrupt"))
            .when(env["data"].isNull(), F.lit("no_data"))
            .when(F.coalesce(env["data"]["id"], F.lit("")) == "", F.lit("no_id")))


def created_at_ts(created_at: Column) -> Column:
    """An ISO-8601 instant as TIMESTAMP; NULL when missing, unreadable, or without a full date and time."""
    return F.when(created_at.rlike(r"^\s*\d{4}-\d{1,2}-\d{1,2}[T ]\d{1,2}:\d{1,2}"), created_at.try_cast("timestamp"))


def first_user(env: Column) -> Column:
    """Element 0 of includes.users, or NULL."""
    return F.get(env["includes"]["users"], 0)


def first_place(env: Column) -> Column:
    """Element 0 of includes.places, or NULL."""
    return F.get(env["includes"]["places"], 0)


def place_geometry(place: Column) -> Column:
    """Coordinates for a 'Point', the bounding box for a 'Feature', else NULL."""
    geo = place["geo"]
    return (F.when(geo["type"] == "Point", geo["coordinates"])
            .when(geo["type"] == "Feature", geo["bbox"]))


def author_user(env: Column) -> Column:
    """The included user whose id equals data.author_id, or NULL."""
    author = env["data"]["author_id"]
    return F.get(F.filter(env["includes"]["users"], lambda u: u["id"] == author), 0)


def is_retweet(env: Column) -> Column:
    """True when data.referenced_tweets holds an element of type exactly 'retweeted'."""
    refs = env["data"]["referenced_tweets"]
    return F.coalesce(F.exists(refs, lambda r: r["type"] == "retweeted"), F.lit(False))


def flat_columns(env: Column) -> list[Column]:
    """The eleven flat post fields of an envelope, named as the raw store names them."""
    data = env["data"]
    user = first_user(env)
    place = first_place(env)
    return [
        data["id"].alias("id"),
        data["text"].alias("tweet_text"),
        data["author_id"].alias("tweet_author_id"),
        created_at_ts(data["created_at"]).alias("tweet_created_at"),
        data["lang"].alias("tweet_lang"),
        user["id"].alias("user_id"),
        user["username"].alias("user_username"),
        place["country"].alias("place_country"),
        place["name"].alias("place_city"),
        place_geometry(place).alias("place_geo"),
        place["place_type"].alias("place_place_type"),
    ]


# JSON options for documents: nulls are written, instants as ISO-8601 UTC text.
DOC_JSON = {"ignoreNullFields": "false", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
            "timeZone": "UTC"}


def to_document(*cols: str) -> Column:
    """One-line JSON object of the given columns, keeping null keys."""
    return F.to_json(F.struct(*[F.col(c) for c in cols]), DOC_JSON)


def from_document(doc: Column) -> Column:
    """Parse a flat post document back into the eleven typed fields."""
    return F.from_json(doc, FLAT_POST, {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX", "timeZone": "UTC"})


def _texts(*names: str) -> str:
    return ", ".join(f"{n}: string" for n in dict.fromkeys(names))


# A feed line with every value as text; objects and arrays stay whole as JSON text.
FULL_LINE = (f"data struct<{_texts(*ALWAYS['post'], *POST_FIELDS)}>, includes struct<users: array<struct<{_texts(*ALWAYS['user'], *USER_FIELDS)}>>, "
             f"places: array<struct<{_texts(*ALWAYS['place'], *PLACE_FIELDS)}>>>")
FLAGS = ("possibly_sensitive", "protected", "verified")


def full_record(value: Column) -> Column:
    """All fields of a post, its first user and its first place as one struct: ``id``, ``text``,
    ``author_id`` and ``post_``, ``user_`` and ``place_`` fields. What is missing is NULL in its own field only."""

    def field(source: Column, prefix: str, name: str) -> Column:
        found = source[name]
        if name == "created_at":
            found = created_at_ts(found)
        elif name in FLAGS:
            found = F.when(found.isin("true", "false"), found == "true")
        elif name == "contained_within":
            found = F.from_json(found, "array<string>")
        return found.alias(f"{prefix}_{name}")

    def record(line: Column) -> Column:
        user, place = first_user(line), first_place(line)
        return F.struct(*[line["data"][n].alias(n) for n in ALWAYS["post"]], *[field(line["data"], "post", n) for n in POST_FIELDS],
                        *[field(user, "user", n) for n in ("id", "name", *USER_FIELDS)], *[field(place, "place", n) for n in PLACE_FIELDS])

    # As the element of a list, the line is parsed once and not again for every field read from it.
    return F.get(F.transform(F.array(F.from_json(value, FULL_LINE, STRICT_JSON)), record), 0)
