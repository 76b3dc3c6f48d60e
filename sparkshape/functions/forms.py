"""Form-encoded request bodies (``application/x-www-form-urlencoded``) as Spark expressions.

A body is split at ``&``; empty pieces are skipped; each piece splits at its
first ``=`` into key and value (no ``=``: empty value). Keys are
case-sensitive, and when a key repeats the last occurrence wins. Decoding
turns ``+`` into a space and ``%XX`` into a byte, and the bytes must be UTF-8.
A bad escape or invalid UTF-8 gives NULL instead of failing the job.

Everything is a ``Column`` evaluated in the JVM; no body is sent to Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A percent sign not followed by two hexadecimal digits.
BAD_ESCAPE = r"%(?![0-9A-Fa-f]{2})"
# The tokens of an encoded value: one escape, or a run of other characters.
ENCODED_TOKEN = r"%[0-9A-Fa-f]{2}|[^%]+"


def _col(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def form_entries(body: Column | str) -> Column:
    """``array<struct<key, value>>`` of a body's pieces in order, values still encoded."""
    pieces = F.filter(F.split(_col(body), "&", -1), lambda p: p != "")
    return F.transform(
        pieces,
        lambda p: F.struct(
            F.substring_index(p, "=", 1).alias("key"),
            F.when(F.instr(p, "=") > 0, F.substring(p, F.instr(p, "=") + 1, F.length(p))).otherwise(F.lit("")).alias(
                "value"
            ),
        ),
    )


def last_per_key(entries: Column) -> Column:
    """Entries whose key does not occur again later: the last occurrence of each key, in order."""
    return F.filter(
        entries,
        lambda e, i: ~F.exists(F.slice(entries, i + 2, F.greatest(F.size(entries), F.lit(1))), lambda x: x["key"] == e["key"]),
    )


def form_fields(body: Column | str, prefix: str = "") -> Column:
    """``map<string,string>`` of the body's fields whose key starts with ``prefix``, values encoded.

    NULL body gives NULL.
    """
    entries = F.filter(form_entries(body), lambda e: e["key"].startswith(prefix)) if prefix else form_entries(body)
    return F.map_from_entries(last_per_key(entries))


def form_value(body: Column | str, key: str) -> Column:
    """The encoded value of the last field named ``key``, or NULL when absent."""
    matches = F.filter(form_entries(body), lambda e: e["key"] == F.lit(key))
    return F.try_element_at(matches, F.lit(-1))["value"]


def url_decode(encoded: Column) -> Column:
    """Decode a form value: ``+`` is a space, ``%XX`` a byte; NULL for a bad escape or invalid UTF-8.

    The value is rebuilt as raw bytes (escapes as given, other text as its
    UTF-8 bytes) and checked as UTF-8, so no malformed byte is silently
    replaced.
    """
    spaced = F.replace(encoded, F.lit("+"), F.lit(" "))
    tokens = F.regexp_extract_all(spaced, F.lit(ENCODED_TOKEN), 0)
    hexed = F.transform(
        tokens, lambda t: F.when(t.startswith("%"), F.upper(F.substring(t, 2, 2))).otherwise(F.hex(t))
    )
    raw = F.unhex(F.array_join(hexed, "")).cast("string")
    return F.when(encoded.isNotNull() & ~encoded.rlike(BAD_ESCAPE) & F.is_valid_utf8(raw), raw)


def field_decoded(body: Column | str, key: str) -> Column:
    """The decoded value of the last field named ``key``; NULL when absent or undecodable."""
    return url_decode(form_value(body, key))


def md5_hex(text: Column) -> Column:
    """Lowercase hexadecimal MD5 of the text's UTF-8 bytes."""
    return F.md5(text.cast("binary"))
