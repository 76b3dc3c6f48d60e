"""JSON document functions over string columns, evaluated in the JVM.

Documents are parsed once into Spark's VARIANT type. Everything here returns a
``Column``, so it composes with ``select``/``groupBy`` and stays inside Spark's
own expression engine: no document ever crosses into Python.

Conventions shared by every JSON job of the library:

* A document is the text with surrounding JSON white space (space, tab, CR,
  LF) removed. NULL, empty, blank and malformed texts are not documents.
* A document must be exactly one JSON value: text after the first complete
  value makes it malformed, although Spark's parser would ignore it.
* A repeated object key keeps its last value (see
  ``session.allow_repeated_json_keys``).
* Paths join object keys with ``.`` and mark each array level with ``[]``
  (or ``[i]`` for concrete positions). A key holding ``.``, ``[``, ``]`` or a
  backtick is written in backticks with inner backticks doubled.
* Leaf types: BIGINT for integers within 64 bits, DOUBLE for other numbers,
  BOOLEAN, STRING, VOID for null, ``STRUCT<>`` for an empty object.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

JSON_WHITESPACE = " \t\n\r"

# A complete JSON string literal, escapes included. Possessive, so Java's matcher
# neither goes back nor recurses, however many escapes there are.
STRING_LITERAL = r'"(?:[^"\\]++|\\.)*+"'

# Status names of ``document_status``, in the order they are tested.
STATUS_NULL = "null"
STATUS_BLANK = "blank"
STATUS_MALFORMED = "malformed"


def document_text(col: Column | str) -> Column:
    """The text with surrounding JSON white space removed."""
    return F.btrim(_col(col), F.lit(JSON_WHITESPACE))


def _col(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def parse_document(col: Column | str) -> Column:
    """The document as VARIANT, or NULL when the text is not one complete JSON value.

    Spark's parser ignores what follows the first value. Text that is a valid
    element of an array and also a valid member of an object can only be a
    single value, so the text is parsed inside both.
    """
    text = document_text(col)
    element = F.try_parse_json(F.concat(F.lit("["), text, F.lit("]")))
    member = F.try_parse_json(F.concat(F.lit('{"v":'), text, F.lit("}")))
    return F.when(element.isNotNull() & member.isNotNull(), F.try_parse_json(text))


def document_status(col: Column | str, parsed: Column | None = None) -> Column:
    """``null``, ``blank`` or ``malformed`` for texts that are not documents, else NULL."""
    raw = _col(col)
    text = document_text(raw)
    parsed = parse_document(raw) if parsed is None else parsed
    return (
        F.when(raw.isNull(), F.lit(STATUS_NULL))
        .when(text == "", F.lit(STATUS_BLANK))
        .when(parsed.isNull(), F.lit(STATUS_MALFORMED))
    )


def root_kind(col: Column | str, parsed: Column) -> Column:
    """``object``, ``array`` or ``scalar`` for a document; NULL when the text is no document.

    Read from the first character of the trimmed text, which a valid document
    fixes, rather than from the parsed value.
    """
    first = F.substring(document_text(col), 1, 1)
    return (
        F.when(parsed.isNull(), F.lit(None).cast("string"))
        .when(first == "{", F.lit("object"))
        .when(first == "[", F.lit("array"))
        .otherwise(F.lit("scalar"))
    )


# A backticked field name, a plain field name, a word, or one character.
_DDL_TOKENS = r"`(?:[^`]++|``)*+`: |\w+: |\w+|."


def storable_ddl(ddl: str) -> str:
    """The DDL with every empty ``STRUCT<>`` turned into STRING, which Parquet can store.

    Parsing with it keeps an empty object's JSON text. Field names are whole
    tokens that include their colon, so a field named ``STRUCT`` is untouched.
    """
    import re

    tokens = re.findall(_DDL_TOKENS, ddl)
    out, i = [], 0
    while i < len(tokens):
        if tokens[i : i + 3] == ["STRUCT", "<", ">"]:
            out.append("STRING")
            i += 3
        else:
            out.append(tokens[i])
            i += 1
    return "".join(out)
