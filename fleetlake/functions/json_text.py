"""Strict reading of JSON text.

Spark's JSON functions stop at the end of the first value and accept some text
that is not JSON: ``{"a": 1} tail``, two objects in a row, single quotes, a bare
``NaN``. Here the text is read twice: in an object that has one more key behind
it, and in an array that has one more element. What may follow a value differs
between the two, so both reach their end only when the text is one whole,
well-formed value.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

_END = "__end_of_text"
_STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

#: ISO-8601 date and time with optional fraction and offset.
ISO_TIME = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?\z"


def _wrapped(text: Column, kind: T.DataType) -> Column:
    schema = T.StructType([T.StructField("v", kind), T.StructField(_END, T.IntegerType())])
    return F.from_json(F.concat(F.lit('{"v":'), text, F.lit(f',"{_END}":1}}')), schema, _STRICT)


def _alone(text: Column) -> Column:
    """Whether nothing follows the first value of ``text``, given that it can stand in an object."""
    return F.coalesce(F.json_array_length(F.concat(F.lit("["), text, F.lit(",1]"))) == 2, F.lit(False))


def is_json(text: Column) -> Column:
    """Whether ``text`` is one well-formed JSON value (false for null)."""
    return F.coalesce(_wrapped(text, T.StringType()).getField(_END) == 1, F.lit(False)) & _alone(text)


def iso_time(text: Column) -> Column:
    """The instant that ISO-8601 text names (zoneless: UTC); null for any other text."""
    return F.when(text.rlike(ISO_TIME), text.try_cast("timestamp"))


def parse_object(text: Column, schema: T.StructType) -> Column:
    """``text`` read against ``schema``; null unless it is one well-formed JSON object.

    A value that does not fit its column nulls that column only. Times must be
    ISO-8601 text with a date and a time.
    """
    as_read = T.StructType([
        T.StructField(f.name, T.StringType() if isinstance(f.dataType, T.TimestampType) else f.dataType) for f in schema.fields
    ])

    def field(value: Column, f: T.StructField) -> Column:
        if isinstance(f.dataType, T.TimestampType):
            value = iso_time(value)
        elif isinstance(f.dataType, T.DoubleType):  # Spark reads quoted "NaN" and "Infinity" as numbers
            value = F.when(~F.isnan(value) & (F.abs(value) != float("inf")), value)
        return value.alias(f.name)

    def checked(read: Column) -> Column:
        value = read.getField("v")
        whole = (read.getField(_END) == 1) & value.isNotNull() & _alone(text)
        return F.when(whole, F.struct(*[field(value.getField(f.name), f) for f in schema.fields]))

    # a lambda binds the parsed text, so it is parsed once however many fields are checked
    return F.transform(F.array(_wrapped(text, as_read)), checked)[0]
