"""Scoring messages: bytes to text, JSON to fields, rows to JSON.

A message value is one UTF-8 JSON object holding the record id and the 20 encoded
features, every value a string, under the wire spelling of the field names. These
expressions serve the batch and the streaming paths alike; none of them shuffles.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from borrowlens import spec


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def bytes_text(c) -> Column:
    """Binary to text as UTF-8; invalid byte sequences become U+FFFD. NULL stays NULL."""
    return F.make_valid_utf8(_col(c).cast("string"))


def message_schema(fields=spec.MESSAGE_FIELDS) -> T.StructType:
    """All-string JSON schema of a message, keyed by wire name."""
    return T.StructType([T.StructField(spec.WIRE_NAMES[f], T.StringType()) for f in fields])


#: Holds the text of a message that the JSON reader could not read to its end.
UNREADABLE = "_unreadable"
NESTED_OBJECT = r"(?<=[:\[,])\s*\{[^{}]*\}"
BARE_NUMBER = r":\s*-?[0-9]"


def parsed_message(value, fields=spec.MESSAGE_FIELDS) -> Column:
    """A message value parsed once, as a struct of texts; NULL unless it is one JSON value with keys.

    Select it in a projection of its own and take fields from there, so that each
    payload is parsed once however many fields are used.
    """
    text = _col(value).cast("string")
    single = F.json_array_length(F.concat(F.lit("["), text, F.lit("]"))) == 1
    schema = message_schema(fields).add(UNREADABLE, T.StringType())
    parsed = F.from_json(text, schema, {"columnNameOfCorruptRecord": UNREADABLE})
    return F.when(F.is_valid_utf8(text) & F.json_object_keys(text).isNotNull() & single, parsed)


def is_readable(parsed: Column) -> Column:
    """True where ``parsed_message`` found one JSON object, else False."""
    return parsed.isNotNull() & parsed.getField(UNREADABLE).isNull()


def is_json_object(value) -> Column:
    """True where the bytes are valid UTF-8 holding one JSON object and nothing else; False otherwise.

    NULL, empty text, invalid UTF-8, truncated JSON, raw control characters, text after
    the object, arrays and scalars (the text ``null`` included) are all False.
    """
    return is_readable(parsed_message(value, spec.MESSAGE_FIELDS[:1]))


def number_text(value) -> Column:
    """The message as text, nested objects taken out, if it may hold a number without quotes; else NULL.

    Messages hold strings, as a rule, so one look at a message spares all its fields the search for literals.
    """
    text = _col(value).cast("string")
    return F.when(text.rlike(BARE_NUMBER), F.regexp_replace(text, NESTED_OBJECT, "null"))


def _number_literal(text: Column, wire: str, field: Column) -> Column:
    """The literal text of a bare JSON number under key ``wire``, or NULL.

    Spark's JSON reader re-renders numbers (42.50 becomes 42.5). ``text`` comes from
    ``number_text``, and a literal counts only if it equals the field as a number.
    """
    pattern = r'(?<!\\)"' + wire + r'"\s*:\s*(-?[0-9][0-9.eE+-]*)\s*[,}]'
    literal = F.regexp_extract(text, pattern, 1)
    return F.when(literal.try_cast("double") == field.try_cast("double"), literal)


def fields_of(parsed: Column, numbers: Column | None = None, fields=spec.MESSAGE_FIELDS) -> list[Column]:
    """Text fields of a ``parsed_message``, one column per field, named in lower case.

    Field names match exactly and case-sensitively. A JSON string gives its text, JSON
    null or an absent field NULL; unknown fields are ignored. A payload that is not one
    JSON object gives NULL in every field. A bare number comes as Spark renders it, or
    as its literal text if the message's ``number_text`` is given too.
    """
    ok, out = is_readable(parsed), []
    for f in fields:
        wire = spec.WIRE_NAMES[f]
        field = parsed.getField(wire)
        if numbers is not None:
            field = F.when(field.isNotNull(), F.coalesce(F.when(numbers.isNotNull(), _number_literal(numbers, wire, field)), field))
        out.append(F.when(ok, field).alias(f))
    return out


def decoded_fields(value, fields=spec.MESSAGE_FIELDS) -> list[Column]:
    """``fields_of`` a message value, numbers with their literal text, as plain expressions."""
    return fields_of(parsed_message(value, fields), number_text(value), fields)


def message_json(fields=spec.MESSAGE_FIELDS) -> Column:
    """One JSON object of strings per row: each field under its wire name, NULL as ''."""
    return F.to_json(
        F.struct(*[F.coalesce(F.col(f).cast("string"), F.lit("")).alias(spec.WIRE_NAMES[f]) for f in fields])
    )
