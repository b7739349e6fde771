"""Column expressions: lenient casts, category codes, durations and message codecs."""

from borrowlens.functions.casts import lenient_cast, lenient_float, lenient_int, strip_space
from borrowlens.functions.codes import encode, history_months_positional, history_months_units, is_listed
from borrowlens.functions.messages import bytes_text, decoded_fields, is_json_object, message_json, message_schema

__all__ = [
    "bytes_text",
    "decoded_fields",
    "encode",
    "history_months_positional",
    "history_months_units",
    "is_json_object",
    "is_listed",
    "lenient_cast",
    "lenient_float",
    "lenient_int",
    "message_json",
    "message_schema",
    "strip_space",
]
