"""Column expressions for post text: tokens, hashtags, date, time and magnitude mentions, labels.

Every function maps Columns to a Column and stays inside Spark's generated code; none calls Python
per row. Regular expressions are Java patterns.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# A token is a maximal run of Unicode letters, digits and underscore.
TOKEN_PATTERN = r"[\p{L}\p{N}_]+"
# A hashtag is the token directly after '#'.
HASHTAG_PATTERN = r"#([\p{L}\p{N}_]+)"

# English month names and their three-letter abbreviations, full names first so the longest wins.
MONTH_NAMES = ("January February March April May June July August September October November "
               "December").split()
MONTH_ABBREVIATIONS = "Jan Feb Mar Apr May Jun Jul Aug Sep Oct Nov Dec".split()
_MONTH = "(?:" + "|".join(MONTH_NAMES + MONTH_ABBREVIATIONS) + ")"
# Relative day words that count as date mentions but never give a date.
RELATIVE_DAY_WORDS = ("today", "yesterday", "tomorrow", "tonight")
# Time-of-day words that count as time mentions but never give a time.
TIME_WORDS = ("this morning", "midnight", "noon")

_NOT_WORD_BEFORE = r"(?<![\p{L}\p{N}])"
_NOT_WORD_AFTER = r"(?![\p{L}\p{N}])"

# Date mentions: n/n/nn, n/n/nnnn, nnnn-nn-nn, a month with day and four-digit year, or a day word.
DATE_PATTERN = (
    "(?i)" + _NOT_WORD_BEFORE + "(?:"
    r"\d{4}-\d{2}-\d{2}"
    r"|\d{1,2}/\d{1,2}/(?:\d{4}|\d{2})"
    "|" + _MONTH + r" \d{1,2},? \d{4}"
    r"|\d{1,2} " + _MONTH + r" \d{4}"
    "|" + "|".join(RELATIVE_DAY_WORDS)
    + ")" + _NOT_WORD_AFTER
)

# Time mentions: h:mm or h:mm:ss, optionally AM/PM and one zone word; or a time-of-day word.
TIME_PATTERN = (
    r"(?<![\p{L}\p{N}:])(?:"
    r"\d{1,2}:\d{2}(?::\d{2})?(?!\p{N})"
    r"(?:\s?(?i:am|pm)(?![\p{L}\p{N}]))?"
    r"(?:\s(?:UTC|GMT|[+-]\d{4}|[A-Z]{3,4})(?![\p{L}\p{N}]))?"
    "|(?i:" + "|".join(TIME_WORDS) + r")(?![\p{L}\p{N}])"
    ")"
)

# Magnitude: m, mag, magnitud or magnitude starting a word, at most one space, then a number.
MAGNITUDE_PATTERN = r"(?i)(?<![\p{L}\p{N}])(?:magnitude|magnitud|mag|m) ?(\d+(?:\.\d+)?)"


def _lit(pattern: str) -> Column:
    return F.lit(pattern)


def tokens(text: Column) -> Column:
    """Lower-cased tokens of the text, in order, repeats kept; NULL text gives NULL."""
    return F.regexp_extract_all(F.lower(text), _lit(TOKEN_PATTERN), 0)


def case_tokens(text: Column) -> Column:
    """Tokens of the text with their case kept."""
    return F.regexp_extract_all(text, _lit(TOKEN_PATTERN), 0)


def hashtags(text: Column) -> Column:
    """Lower-cased hashtags of the text, in order, repeats kept."""
    return F.regexp_extract_all(F.lower(text), _lit(HASHTAG_PATTERN), 1)


def date_mentions(text: Column) -> Column:
    """Date mentions in text order."""
    return F.regexp_extract_all(text, _lit(DATE_PATTERN), 0)


def time_mentions(text: Column) -> Column:
    """Time mentions in text order."""
    return F.regexp_extract_all(text, _lit(TIME_PATTERN), 0)


def magnitude(text: Column) -> Column:
    """The first stated magnitude, rounded half away from zero to one decimal; NULL when absent or 100+."""
    number = F.regexp_extract(text, MAGNITUDE_PATTERN, 1)
    return F.when(number != "", number).try_cast("decimal(3,1)")


def _groups(text: Column, pattern: str, count: int, use: Callable[[list[Column]], Column]) -> Column:
    """``use`` of the first ``count`` groups of a match, of which empty ones are NULL; NULL without a match.

    As the element of a list, the groups are extracted once and not again wherever ``use`` reads one."""
    found = F.array(*[F.nullif(F.regexp_extract(text, pattern, i), F.lit("")) for i in range(1, count + 1)])
    return F.when(text.rlike(pattern), F.get(F.transform(F.array(found), lambda g: use([g[i] for i in range(count)])), 0))


def _two_digit_year(y: Column) -> Column:
    """Two-digit years 69 to 99 mean 19xx, 00 to 68 mean 20xx."""
    return F.when(y >= 69, y + 1900).otherwise(y + 2000)


def _ymd(y: Column, m: Column, d: Column) -> Column:
    """A real calendar date from year, month and day, else NULL."""
    text = F.format_string("%04d-%02d-%02d", y, m, d)
    return F.when(y.isNotNull() & m.isNotNull() & d.isNotNull() & (y > 0) & (y < 10000),
                  F.try_to_date(text, "yyyy-MM-dd"))


def _month_number(name: Column) -> Column:
    key = F.lower(F.substring(name, 1, 3))
    order = F.lit("".join(a.lower() for a in MONTH_ABBREVIATIONS))
    pos = F.instr(order, key)
    return F.when(pos > 0, ((pos - 1) / 3 + 1).cast("int"))


def parse_date_mention(mention: Column) -> Column:
    """A date mention as a DATE, trying in order yyyy-MM-dd, M/d/yyyy, M/d/yy, d/M/yyyy, d/M/yy,
    'MMM d, yyyy', 'MMMM d, yyyy', 'd MMM yyyy', 'd MMMM yyyy'; the first real date wins."""
    t = F.trim(mention)

    def slash_date(g: list[Column]) -> Column:
        a, b, y = (c.cast("int") for c in g)
        year = F.when(F.length(g[2]) == 2, _two_digit_year(y)).otherwise(y)
        return F.coalesce(_ymd(year, a, b), _ymd(year, b, a))

    return F.coalesce(
        _groups(t, r"^(\d{4})-(\d{1,2})-(\d{1,2})$", 3, lambda g: _ymd(*[c.cast("int") for c in g])),
        _groups(t, r"^(\d{1,2})/(\d{1,2})/(\d{4}|\d{2})$", 3, slash_date),
        _groups(t, "(?i)^(" + _MONTH + r") (\d{1,2}), (\d{4})$", 3, lambda g: _ymd(g[2].cast("int"), _month_number(g[0]), g[1].cast("int"))),
        _groups(t, r"(?i)^(\d{1,2}) (" + _MONTH + r") (\d{4})$", 3, lambda g: _ymd(g[2].cast("int"), _month_number(g[1]), g[0].cast("int"))))


def parse_time_mention(mention: Column) -> Column:
    """A time mention as ``HH:mm:ss``; a trailing zone word is dropped, never converted.

    With AM or PM the clock is 12-hour (hour 1 to 12), otherwise 24-hour (hour 0 to 23)."""
    pattern = r"^(\d{1,2}):(\d{2})(?::(\d{2}))?(?:\s?([AaPp][Mm]))?(?:\s.*)?$"

    def clock(g: list[Column]) -> Column:
        h, m, s = g[0].cast("int"), g[1].cast("int"), F.coalesce(g[2].cast("int"), F.lit(0))
        ampm = F.lower(g[3])
        hour = (F.when(ampm.isNull(), F.when((h >= 0) & (h <= 23), h))
                .otherwise(F.when((h >= 1) & (h <= 12), (h % 12) + F.when(ampm == "pm", 12).otherwise(0))))
        return F.when(hour.isNotNull() & (m <= 59) & (s <= 59), F.format_string("%02d:%02d:%02d", hour, m, s))

    return _groups(F.trim(mention), pattern, 4, clock)


def event_date(text: Column) -> Column:
    """The date named by the text's last date mention, even when that mention does not parse."""
    return parse_date_mention(F.try_element_at(date_mentions(text), F.lit(-1)))


def event_time(text: Column) -> Column:
    """The time named by the text's last time mention, even when that mention does not parse."""
    return parse_time_mention(F.try_element_at(time_mentions(text), F.lit(-1)))


def placeholder_label(post_id: Column, seed: int = 42) -> Column:
    """A stable, meaningless label 0 to 3: the first 8 hex digits of md5('<seed>:<id>') modulo 4."""
    digest = F.md5(F.concat(F.lit(f"{seed}:"), post_id))
    return (F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint") % 4).cast("smallint")


def normalize_text(text: Column) -> Column:
    """Text for exact-copy detection: no leading 'RT @name: ', no http(s) URLs, lower case,
    runs of white space collapsed to one space, trimmed."""
    t = F.regexp_replace(text, _lit(r"^RT @[\p{L}\p{N}_]+: "), "")
    t = F.regexp_replace(t, _lit(r"https?://\S+"), "")
    t = F.lower(t)
    t = F.regexp_replace(t, _lit(r"\s+"), " ")
    return F.trim(t)
