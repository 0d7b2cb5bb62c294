"""Column expressions that read one JSON app log.

Logs are parsed once with a typed schema (``common`` and ``page`` as
structs of text members, ``start`` and ``ts`` as raw text).  The parser is
strict: single quotes and ``NaN``-style numbers make a record unparseable,
as they would in any JSON reader, and anything that is not an object
(arrays, ``null``, junk, truncated text, text after the object) is flagged through the
corrupt-record column.

A record is also flagged when ``common`` or ``page`` is present but not an
object.  Only flagged records are parsed a second time, with every
top-level member kept as raw text, which cannot fail on member types: that
parse tells invalid text from an object with an odd member, and supplies
the fields of the latter.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

CORRUPT = "_corrupt_record"

COMMON_FIELDS = ["ar", "ba", "ch", "md", "mid", "os", "uid", "vc"]

ENVELOPE_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType()) for c in ("common", "start", "page", "ts", CORRUPT)]
)
COMMON_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in COMMON_FIELDS])
PAGE_FIELDS = ["during_time", "item", "item_type", "last_page_id", "page_id"]
PAGE_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in PAGE_FIELDS])
TYPED_SCHEMA = T.StructType(
    [
        T.StructField("common", COMMON_SCHEMA),
        T.StructField("start", T.StringType()),
        T.StructField("page", PAGE_SCHEMA),
        T.StructField("ts", T.StringType()),
        T.StructField(CORRUPT, T.StringType()),
    ]
)

STRICT_JSON = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": CORRUPT,
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
}
_MEMBER_JSON = {"mode": "PERMISSIVE", "allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# Whole text is an optional minus sign and decimal digits; \A and \z anchor
# the match to the entire value (``$`` would also accept a trailing newline).
_INTEGER_TEXT = r"\A-?[0-9]+\z"


def single_value(text: Column) -> Column:
    """``text`` if it is one JSON value with nothing after it, else null.

    The JSON parser stops after the first object.  So the text is put in
    brackets, where it must be the only element, and the first of two when one
    more follows.  A text that closes the brackets itself gives the same number
    both times.
    """
    alone = F.json_array_length(F.concat(F.lit("["), text, F.lit("]"))) == 1
    followed = F.json_array_length(F.concat(F.lit("["), text, F.lit(",0]"))) == 2
    return F.when(alone & followed, text)


def typed(value: Column) -> Column:
    """The log with ``common`` and ``page`` as structs, plus the corrupt-record marker."""
    return F.from_json(single_value(value), TYPED_SCHEMA, STRICT_JSON)


def envelope(value: Column) -> Column:
    """Top-level members as raw JSON text, plus the corrupt-record marker."""
    return F.from_json(single_value(value), ENVELOPE_SCHEMA, STRICT_JSON)


def is_object(env: Column) -> Column:
    """True when the text was a JSON object (``{}`` included)."""
    return env.isNotNull() & env[CORRUPT].isNull()


def has_start(env: Column) -> Column:
    """A ``start`` member that is present and not JSON null marks a launch."""
    return env["start"].isNotNull()


def member_object(raw: Column, schema: T.StructType) -> Column:
    """Parse a nested member; one that is not an object yields null fields."""
    return F.from_json(raw, schema, _MEMBER_JSON)


def integer_or_null(text: Column) -> Column:
    """BIGINT for a JSON integer or a string holding only an integer, else null."""
    return F.when(text.rlike(_INTEGER_TEXT), text.try_cast("bigint"))
