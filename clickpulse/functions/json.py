"""Strict JSON decoding expressions."""

from __future__ import annotations

import uuid

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

_END_FIELD = "__end"
# New in every process, so that no payload can hold it and pass itself off as closed.
_END_MARK = uuid.uuid4().hex

# Standard JSON only: Spark's reader would otherwise accept single quotes and NaN.
STRICT_JSON_OPTIONS = {
    "mode": "PERMISSIVE",
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "allowUnquotedFieldNames": "false",
    "allowComments": "false",
}


def parse_objects(value: Column, schema: StructType) -> Column:
    """Parse the JSON objects of ``value`` into an array that ends with a mark; see ``only_object``.

    Spark's parser stops after the first JSON value and ignores what follows. Inside an array with a
    last element of our own, anything that follows shows: as one more element, or as an error.
    """
    marked = StructType([*schema.fields, StructField(_END_FIELD, StringType())])
    text = F.concat(F.lit("["), value, F.lit(f',{{"{_END_FIELD}":"{_END_MARK}"}}]'))
    return F.from_json(text, ArrayType(marked), STRICT_JSON_OPTIONS)


def only_object(objects: Column) -> Column:
    """The object of a text that is exactly one JSON object, else null.

    Takes a column holding the result of ``parse_objects``; given the expression itself, each use here
    would parse the text again.
    """
    closed = (F.size(objects) == 2) & F.get(objects, F.lit(1))[_END_FIELD].eqNullSafe(_END_MARK)
    return F.when(closed, F.get(objects, F.lit(0)))


def parse_truncated_long(text: Column) -> Column:
    """A JSON integer, number or numeric text as a 64-bit integer, the fraction dropped.

    Null when the text is not numeric or the value does not fit in 64 bits. A written fraction is cut
    from the text, so it is never rounded up; ``decimal(38,18)`` serves exponents and keeps all 19
    digits of a long exact, unlike a double.
    """
    whole = F.regexp_replace(text, r"^(\s*[+-]?[0-9]+)\.[0-9]*(\s*)\z", "$1$2")
    return F.when(F.contains(text, F.lit(".")), whole).otherwise(text).try_cast("decimal(38,18)").try_cast("bigint")
