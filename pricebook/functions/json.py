"""Column functions for the JSON text inside SKU records.

SKU records carry their capability list, region list, location info and
restrictions as JSON text.  These helpers parse that text row by row with
built-in JSON expressions (no shuffle, no Python), guarding against the
forgiving behaviour of ``from_json``: an object is not silently treated as an
array, and malformed text is told apart from an empty list.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

CAPABILITY = StructType([StructField("name", StringType()), StructField("value", StringType())])
CAPABILITY_LIST = ArrayType(CAPABILITY)
STRING_LIST = ArrayType(StringType())
LOCATION_INFO = ArrayType(
    StructType([StructField("location", StringType()), StructField("zones", STRING_LIST)])
)
RESTRICTION_LIST = ArrayType(
    StructType(
        [
            StructField("type", StringType()),
            StructField("values", STRING_LIST),
            StructField("restrictionInfo", StructType([StructField("zones", STRING_LIST)])),
            StructField("reasonCode", StringType()),
        ]
    )
)


def is_json_array(col: Column) -> Column:
    """True when the text is a well-formed JSON array (``[]`` included); false for NULL."""
    return F.coalesce(F.json_array_length(col).isNotNull(), F.lit(False))


def json_array_size(col: Column) -> Column:
    """Number of elements of a JSON array text; NULL when the text is not an array."""
    return F.json_array_length(col)


def parse_capabilities(col: Column) -> Column:
    """The capability list as ``array<struct<name, value>>``; NULL unless the text is a JSON array."""
    return F.when(is_json_array(col), F.from_json(col, CAPABILITY_LIST))


def parse_string_list(col: Column) -> Column:
    """A JSON array of strings as ``array<string>``; NULL unless the text is a JSON array."""
    return F.when(is_json_array(col), F.from_json(col, STRING_LIST))


def first_element(col: Column) -> Column:
    """First element of a JSON array of strings; NULL for a null element, an empty array or other text."""
    return F.get(parse_string_list(col), 0)


def parse_location_info(col: Column) -> Column:
    """Location info entries ``{location, zones}``; NULL for NULL, JSON null or non-array text."""
    return F.when(is_json_array(col), F.from_json(col, LOCATION_INFO))


def parse_restrictions(col: Column) -> Column:
    """Restriction objects; NULL unless the text is a JSON array (the string ``"[]"`` is not)."""
    return F.when(is_json_array(col), F.from_json(col, RESTRICTION_LIST))
