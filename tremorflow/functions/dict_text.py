"""A reader for dict notation: text that a program wrote by printing a dictionary instead of JSON.

It takes dictionaries and lists of strings, numbers, None, True and False, and nothing else. Text is read
as data; nothing in it is ever run.
"""

from __future__ import annotations

import ast
import re
import warnings

# Strings in single or double quotes with backslash escapes, numbers, the three names, and punctuation.
TOKEN = re.compile(r"""\s*(?:(?P<text>'(?:[^'\\\n]|\\.)*'|"(?:[^"\\\n]|\\.)*")|(?P<number>-?\d+(?:\.\d+)?(?:[eE][-+]?\d+)?)(?![\w.])"""
                   r"""|(?P<name>None|True|False)(?!\w)|(?P<sign>[][{}:,]))""", re.DOTALL)
NAMES = {"None": None, "True": True, "False": False}
DEEPEST = 50


class Unreadable(ValueError):
    """The text is not a dictionary in this notation."""


def read_string(literal: str) -> str:
    """The text of one quoted string. Emoji written as two halves are joined; a lone half becomes U+FFFD."""
    with warnings.catch_warnings():
        warnings.simplefilter("ignore")
        try:
            text = ast.literal_eval(literal)
        except (SyntaxError, ValueError) as error:
            raise Unreadable(str(error)) from error
    return text.encode("utf-16-le", "surrogatepass").decode("utf-16-le", "replace")


def tokens(text: str):
    at, end = 0, len(text.rstrip())
    while at < end:
        found = TOKEN.match(text, at)
        if not found:
            raise Unreadable(f"unexpected text at {at}")
        at = found.end()
        yield found.lastgroup, found[found.lastgroup]
    yield "end", ""


def read_value(kind: str, token: str, rest, depth: int = 0):
    """The value that starts with ``token``; ``rest`` gives the tokens behind it."""
    if kind == "text":
        return read_string(token)
    if kind == "number":
        return float(token) if re.search("[.eE]", token) else int(token) if len(token) < 400 else float(token)
    if kind == "name":
        return NAMES[token]
    if token not in ("[", "{") or depth > DEEPEST:
        raise Unreadable(f"unexpected {token or 'end'}")
    close, found = ("]", []) if token == "[" else ("}", {})
    kind, token = next(rest)
    while token != close or kind != "sign":
        value = read_value(kind, token, rest, depth + 1)
        if close == "}":
            if next(rest) != ("sign", ":"):
                raise Unreadable("a key without a value")
            if isinstance(value, (list, dict)):
                raise Unreadable("a key that is a list or a dictionary")
            found[value] = read_value(*next(rest), rest, depth + 1)
        else:
            found.append(value)
        kind, token = next(rest)
        if (kind, token) == ("sign", ","):
            kind, token = next(rest)
        elif (kind, token) != ("sign", close):
            raise Unreadable("a missing comma")
    return found


def read_dict(text: str) -> dict | None:
    """The dictionary that ``text`` is as a whole, or None if it is anything else or cut off."""
    try:
        rest = tokens(text)
        value = read_value(*next(rest), rest)
        return value if isinstance(value, dict) and next(rest)[0] == "end" else None
    except (Unreadable, OverflowError):
        return None
