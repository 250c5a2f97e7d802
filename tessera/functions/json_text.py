"""Column expressions over raw JSON text.

Spark's JSON functions re-print numbers (``1e2`` becomes ``100.0``), while field values
here must keep the text as written.  So the text is cut into tokens with one regular
expression, in the JVM: a string literal (escapes included), a run of other characters
without quotes or braces, a single brace, or a stray quote.  The tokens concatenate back
to the input exactly, and braces inside strings never count as structure.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Possessive quantifiers keep the matcher iterative, even for very long strings.
# A string literal, escapes included:
STRING_PATTERN = r'"[^"\\]*+(?:\\.[^"\\]*+)*+"'
TOKEN_PATTERN = STRING_PATTERN + r'|[^"{}]++|[{}]|"'
# A stretch of one line without structural braces; a string that isn't closed takes the rest of the line:
OUTSIDE_BRACES_PATTERN = r'(?:[^"{}\n]++|"[^"\\\n]*+(?:\\[^\n][^"\\\n]*+)*+(?:"|\\?(?=\n|\z)))++'

# ISO-8601 UTC instant: date, 'T', time, optional fraction, final 'Z'.
ISO_UTC_PATTERN = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?Z$"


def tokens(text: Column) -> Column:
    """The token array of a text column (see module docstring)."""
    return F.regexp_extract_all(text, F.lit(TOKEN_PATTERN), 0)


def top_level_text(value: Column) -> Column:
    """The object's text with every nested object removed.

    Tokens at nesting depth 0 or 1 are kept, except the braces of nested objects, so
    ``{"a": 1, "m": {"Flags": 2}}`` becomes ``{"a": 1, "m": }``: only keys of the
    top-level object remain visible to a text pattern.
    """
    init = F.struct(F.lit(0).alias("d"), F.lit("").alias("s"))

    def step(acc, t):
        keep = (acc["d"] == 0) | ((acc["d"] == 1) & (t != "{"))
        return F.struct(
            (acc["d"] + F.when(t == "{", 1).when(t == "}", -1).otherwise(0)).alias("d"),
            F.when(keep, F.concat(acc["s"], t)).otherwise(acc["s"]).alias("s"),
        )

    return F.aggregate(tokens(value), init, step, lambda acc: acc["s"])


def top_level(value: Column) -> Column:
    """``top_level_text`` with a shortcut: an object whose only ``{`` is its opening
    brace holds no nested object, so it is its own top-level text."""
    flat = value.startswith("{") & ~F.substring(value, 2, 1 << 30).contains("{")
    return F.when(flat, value).otherwise(top_level_text(value))


def _key_pattern(name: str) -> str:
    # A top-level key: after '{' or ',' (white space allowed), the quoted name, a colon,
    # then a scalar token: a string literal, a number, true or false.
    return (
        r'[{,]\s*"' + re.escape(name) + r'"\s*:\s*'
        r'("[^"\\]*+(?:\\.[^"\\]*+)*+"|-?[0-9][0-9.eE+\-]*|true|false)'
    )


def json_field(value: Column, name: str, top: Column | None = None) -> Column:
    """Text of the top-level key ``name`` of a JSON object, or NULL.

    NULL when the key is missing, its value is null, or the text is not valid JSON.
    Strings come unquoted with escapes decoded (case and spaces kept); numbers, true
    and false come exactly as written, so ``1.0`` stays ``1.0`` and ``1e2`` stays
    ``1e2``; nested objects and arrays come as Spark prints them.  ``top`` is a column that
    holds ``top_level(value)``, for callers that read several fields.
    """
    parsed = F.get_json_object(value, f"$['{name}']")
    raw = F.regexp_extract(top_level(value) if top is None else top, _key_pattern(name), 1)
    return (
        F.when(parsed.isNull(), F.lit(None).cast("string"))
        .when((raw != "") & ~raw.startswith('"'), raw)
        .otherwise(parsed)
    )


def json_field_is_string(value: Column, name: str, top: Column | None = None) -> Column:
    """True when the top-level key ``name`` holds a JSON string."""
    raw = F.regexp_extract(top_level(value) if top is None else top, _key_pattern(name), 1)
    return F.get_json_object(value, f"$['{name}']").isNotNull() & raw.startswith('"')


def lenient_pattern(name: str) -> str:
    """The pattern that finds ``name: token`` anywhere in text that need not be JSON."""
    return r'(?:^|[{,\s])"?' + re.escape(name) + r'"?\s*:\s*("[^"]*"|[^,}\s]+)'


def lenient_field(value: Column, name: str) -> Column:
    """First ``name: token`` found by text pattern at any depth; quotes stripped, escapes kept.

    NULL when there is no such place or the token is the bare word null.
    """
    pat = lenient_pattern(name)
    whole = F.regexp_extract(value, pat, 0)
    tok = F.regexp_extract(value, pat, 1)
    quoted = (F.length(tok) >= 2) & tok.startswith('"') & tok.endswith('"')
    text = F.when(quoted, F.substring(tok, F.lit(2), F.length(tok) - 2)).otherwise(tok)
    return F.when((whole == "") | (tok == "null"), F.lit(None).cast("string")).otherwise(text)


def is_json(value: Column) -> Column:
    """True when an object's text is valid JSON; keys may repeat."""
    outside_strings = F.regexp_replace(value, STRING_PATTERN, "")
    return F.get_json_object(value, "$").isNotNull() & ~outside_strings.contains("'")


def utc_instant(text: Column) -> Column:
    """A timestamp when ``text`` is ``YYYY-MM-DDTHH:MM:SS[.fraction]Z`` and a real instant, in any session time zone."""
    ok = text.rlike(ISO_UTC_PATTERN)
    return F.when(ok, F.try_to_timestamp(text, F.lit("yyyy-MM-dd'T'HH:mm:ss[.SSSSSSSSS]X")))


def utc_day(instant: Column) -> Column:
    """The UTC date of a timestamp, in any session time zone."""
    return F.date_add(F.lit("1970-01-01").cast("date"), F.floor(F.unix_micros(instant) / F.lit(86_400_000_000)).cast("int"))


def json_timestamp(value: Column, name: str = "ts", top: Column | None = None) -> Column:
    """The top-level ``name`` as a UTC timestamp, when it is a well-formed ISO string; else NULL."""
    return F.when(json_field_is_string(value, name, top), utc_instant(json_field(value, name, top)))
