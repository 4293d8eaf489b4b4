"""Strict reading of JSON texts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def read_json(text: Column, schema: StructType | ArrayType) -> Column:
    """``text`` as one JSON object (or array, by ``schema``); null if it is anything else.

    The parser stops after the first value, so the text is also counted as the first of
    two elements of an array: anything behind the value breaks that.
    """
    ends = "[]" if isinstance(schema, ArrayType) else "{}"
    trimmed = F.trim(text, F.lit(" \t\n\r"))
    alone = F.json_array_length(F.concat(F.lit("["), text, F.lit(",0]"))) == 2
    return F.when(trimmed.startswith(ends[0]) & trimmed.endswith(ends[1]) & alone, F.from_json(text, schema, STRICT))
