"""Straightforward single-machine versions of the text rules, used to check the Spark jobs.

They follow the rules as written, one row at a time, with no attempt at speed."""

from __future__ import annotations

import datetime as dt
import hashlib
from decimal import ROUND_HALF_UP, Decimal

import regex

TOKEN = regex.compile(r"[\p{L}\p{N}_]+")
MONTHS = ["january", "february", "march", "april", "may", "june", "july", "august", "september",
          "october", "november", "december"]


def tokens(text):
    return TOKEN.findall(text) if text is not None else []


def lexicon_mentions(text, lexicon):
    """Greedy: longest first, then earliest; lexicon is {term: set of labels}. The same span under
    two labels counts once per label."""
    toks = tokens(text)
    max_n = max(len(t.split(" ")) for t in lexicon)
    cands = []
    for i in range(len(toks)):
        for n in range(1, max_n + 1):
            if i + n <= len(toks):
                g = " ".join(toks[i:i + n])
                for lab in sorted(lexicon.get(g, ())):
                    cands.append((i, n, lab, g))
    cands.sort(key=lambda c: (-c[1], c[0], c[2]))
    kept = []
    for c in cands:
        if all(not (k[0] < c[0] + c[1] and c[0] < k[0] + k[1]) or k[:2] == c[:2] for k in kept):
            kept.append(c)
    return sorted(kept)


def location(text, lexicon):
    return ", ".join(m[3] for m in lexicon_mentions(text, lexicon) if m[2] == "GPE")


def _date(y, m, d):
    try:
        return dt.date(y, m, d)
    except ValueError:
        return None


def parse_date(s):
    if s is None:
        return None
    s = s.strip()
    m = regex.fullmatch(r"(\d{4})-(\d{1,2})-(\d{1,2})", s)
    if m:
        return _date(int(m[1]), int(m[2]), int(m[3]))
    m = regex.fullmatch(r"(\d{1,2})/(\d{1,2})/(\d{4}|\d{2})", s)
    if m:
        y = int(m[3])
        if len(m[3]) == 2:
            y += 1900 if y >= 69 else 2000
        return _date(y, int(m[1]), int(m[2])) or _date(y, int(m[2]), int(m[1]))
    words = {w: i + 1 for i, w in enumerate(MONTHS)}
    words.update({w[:3]: i + 1 for i, w in enumerate(MONTHS)})
    m = regex.fullmatch(r"([A-Za-z]+) (\d{1,2}), (\d{4})", s)
    if m and m[1].lower() in words:
        return _date(int(m[3]), words[m[1].lower()], int(m[2]))
    m = regex.fullmatch(r"(\d{1,2}) ([A-Za-z]+) (\d{4})", s)
    if m and m[2].lower() in words:
        return _date(int(m[3]), words[m[2].lower()], int(m[1]))
    return None


def parse_time(s):
    if s is None:
        return None
    m = regex.match(r"(\d{1,2}):(\d{2})(?::(\d{2}))?(?:\s?([AaPp][Mm]))?", s.strip())
    if not m:
        return None
    h, mi, se = int(m[1]), int(m[2]), int(m[3] or 0)
    if m[4]:
        if not 1 <= h <= 12:
            return None
        h = h % 12 + (12 if m[4].lower() == "pm" else 0)
    elif h > 23:
        return None
    if mi > 59 or se > 59:
        return None
    return f"{h:02d}:{mi:02d}:{se:02d}"


def magnitude(text):
    if text is None:
        return None
    m = regex.search(r"(?i)(?<![\p{L}\p{N}])(?:magnitude|magnitud|mag|m) ?(\d+(?:\.\d+)?)", text)
    if not m:
        return None
    v = Decimal(m[1]).quantize(Decimal("0.1"), rounding=ROUND_HALF_UP)
    return v if v < 100 else None


def label(post_id, seed=42):
    return int(hashlib.md5(f"{seed}:{post_id}".encode()).hexdigest()[:8], 16) % 4


def geocode(loc, gazetteer):
    """gazetteer: list of dicts. Returns (place_id, lat, lng) or (None, None, None)."""
    if not loc:
        return None, None, None
    parts = loc.split(", ")
    others = set(parts[1:])
    cands = [g for g in gazetteer if g["name"] == parts[0] and g["lat"] is not None and g["lng"] is not None]
    if not cands:
        return None, None, None

    def score(g):
        s = (g["region"] in others if g["region"] is not None else 0) + (g["country"] in others if g["country"] is not None else 0)
        pop = g["population"] if g["population"] is not None else -(1 << 62)
        return (s, pop, -g["place_id"])

    best = max(cands, key=score)
    q = Decimal("0.00001")
    return (best["place_id"], Decimal(best["lat"]).quantize(q, rounding=ROUND_HALF_UP),
            Decimal(best["lng"]).quantize(q, rounding=ROUND_HALF_UP))
