"""Decoding message payloads and classifying them, as column expressions.

A payload is the message value read as UTF-8, each invalid byte sequence replaced by
U+FFFD. It is *kept* when it is exactly one JSON object (outer JSON white space
allowed) without a top-level key ``limit``; a *control* notice when it is such an
object with that key (any value, null included); otherwise it is *rejected*.

One strict parse does both the classification and the field extraction: the payload
is put into brackets, followed by a marker object that holds its length, and read with
``from_json`` as an array of a declared struct. The parser stops at the first complete
value, so only an array of two elements with the right length in the second shows that
the payload was one JSON value and nothing more. Fields with
the wrong JSON type come back NULL one by one; string fields are read as variants
so that a number or object in their place is recognised as mistyped instead of
being turned into text.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Top-level members read from every payload. ``limit`` and the three score members
# are variants so that their presence is visible even when their value is JSON null.
PAYLOAD_FIELDS = T.StructType([
    T.StructField("limit", T.VariantType()),
    T.StructField("id", T.LongType()),
    T.StructField("text", T.VariantType()),
    T.StructField("created_at", T.VariantType()),
    T.StructField("favorite_count", T.LongType()),
    T.StructField("lang", T.VariantType()),
    T.StructField("user", T.StructType([T.StructField("id", T.LongType())])),
    T.StructField("retweeted_status", T.StructType([
        T.StructField("id", T.LongType()),
        T.StructField("retweet_count", T.LongType()),
        T.StructField("favorite_count", T.LongType()),
    ])),
    T.StructField("positive_sentiment", T.VariantType()),
    T.StructField("negative_sentiment", T.VariantType()),
    T.StructField("neutral_sentiment", T.VariantType()),
])

# The members needed to tell kept messages and read their text.
TEXT_FIELDS = T.StructType([f for f in PAYLOAD_FIELDS.fields if f.name in ("limit", "text")])

# JSON as RFC 8259 defines it: no single quotes, no NaN or Infinity, no leading zeros,
# no raw control characters inside strings.
STRICT_JSON = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "allowNumericLeadingZeros": "false",
    "allowUnquotedControlChars": "false",
    "allowComments": "false",
    "allowUnquotedFieldNames": "false",
    "allowBackslashEscapingAnyCharacter": "false",
}

JSON_WHITESPACE = " \t\n\r"

KEPT = "kept"
CONTROL = "control"
REJECTED = "rejected"


def utf8_text(value: Column) -> Column:
    """Bytes as UTF-8 text, each invalid sequence replaced by U+FFFD; NULL stays NULL."""
    return F.make_valid_utf8(value.cast("string"))


# The member of the marker object that follows each payload.
END_MARKER = "~end"


def marked(text: Column) -> Column:
    """An array of the payload and an object with the payload's length."""
    return F.concat(F.lit("["), text, F.lit(f',{{"{END_MARKER}":'), F.length(text).cast("string"), F.lit("}]"))


def parse_single(text: Column, fields: T.StructType = PAYLOAD_FIELDS) -> Column:
    """An array of one element, the declared members of ``text``, if that is exactly one JSON value; else NULL.

    The element is NULL when the value is not an object.
    """
    with_marker = T.StructType([*fields.fields, T.StructField(END_MARKER, T.LongType())])
    parsed = F.from_json(marked(text), T.ArrayType(with_marker), STRICT_JSON)
    # The lambda names the parsed array, so that it is computed once however often it is used.
    alone = lambda p: F.when((F.size(p) == 2) & (F.get(p, 1)[END_MARKER] == F.length(text)), F.slice(p, 1, 1))
    return F.get(F.transform(F.array(parsed), alone), 0)


def parse_object(text: Column, fields: T.StructType = PAYLOAD_FIELDS) -> Column:
    """The declared members of ``text`` when it is exactly one JSON object, else NULL."""
    return F.get(parse_single(text, fields), 0)


def is_single_json_value(text: Column) -> Column:
    """True when ``text`` is one complete JSON value of any kind (outer white space allowed)."""
    return (F.coalesce(F.json_array_length(marked(text)) == 2, F.lit(False))
            & F.try_parse_json(text).isNotNull())


def json_string(v: Column) -> Column:
    """A variant's text when it holds a JSON string, else NULL."""
    return F.when(F.schema_of_variant(v) == "STRING", v.cast("string"))


def message_class(value: Column, obj: Column) -> Column:
    """kept, control or rejected for a message value and its parsed object."""
    return (F.when(obj.isNull() | value.isNull(), F.lit(REJECTED))
            .when(obj["limit"].isNotNull(), F.lit(CONTROL))
            .otherwise(F.lit(KEPT)))


def reject_reason(value: Column, text: Column, obj: Column) -> Column:
    """null_value, not_object or malformed for rejected messages; NULL for the others."""
    return (F.when(value.isNull(), F.lit("null_value"))
            .when(obj.isNotNull(), F.lit(None).cast("string"))
            .when(is_single_json_value(text), F.lit("not_object"))
            .otherwise(F.lit("malformed")))


def trim_json_whitespace(text: Column) -> Column:
    return F.trim(text, F.lit(JSON_WHITESPACE))
