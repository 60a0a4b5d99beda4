"""Column expressions for parsing the export's CSV dialect.

Fields are comma-separated. A double-quoted field may contain commas, line breaks and doubled
quotes; any other quote or line break makes the record invalid. Backslashes are not escapes and
whitespace is not trimmed. ``NA`` is a missing value in every column, and an empty field is missing
in all but string columns.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    bit_and,
    concat,
    length,
    lit,
    regexp_extract_all,
    replace,
    substring,
    when,
)
from pyspark.sql.types import DataType, StringType

from threadlens.functions.base import ColumnOrName, as_column

NA_VALUE = "NA"

# Possessive quantifiers keep the JVM regex engine from recursing, regardless of field length.
_QUOTED = '(?:"[^"]*+")++'
_FIELD = rf'(?:{_QUOTED}|[^",\r\n]*+)'
_RECORD = f"{_FIELD}(?:,{_FIELD})*+"

_WHOLE_NUMBER = r"-?[0-9]+"
_DECIMAL_NUMBER = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"
_DATE = r"[0-9]{4}-[0-9]{2}-[0-9]{2}"

# Accepted format for each type. Spark's casts alone are too permissive.
_TYPE_PATTERNS = {
    "int": _WHOLE_NUMBER,
    "bigint": _WHOLE_NUMBER,
    "double": rf"{_DECIMAL_NUMBER}|NaN|-?Inf(?:inity)?",
    "boolean": "True|False",
    "date": _DATE,
    "timestamp_ntz": _DATE + r"(?:[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(?:\.[0-9]{1,6})?)?",
}

# Literals that schema inference treats as booleans.
_BOOLEAN_LITERALS = ("T", "F", "TRUE", "FALSE", "True", "False", "true", "false")

# Bit flags for the candidate types of a value, in order of preference.
_BOOLEAN, _INTEGER, _DOUBLE = 1, 2, 4


def _full_match(text: ColumnOrName, pattern: str) -> Column:
    return as_column(text).rlike(rf"\A(?:{pattern})\z")


def is_valid_record(record: ColumnOrName) -> Column:
    """Check whether the text is exactly one well-formed CSV record."""
    return _full_match(record, _RECORD)


def split_raw_fields(record: ColumnOrName) -> Column:
    """Split a valid record into an array of fields, preserving their quotes."""
    return regexp_extract_all(concat(record, lit(",")), lit(f"({_QUOTED}|[^,]*+),"), 1)


def unquote(field: Column) -> Column:
    """Strip a raw field's enclosing quotes and unescape its doubled quotes."""
    inner = substring(field, 2, length(field) - 2)
    return when(field.startswith('"'), replace(inner, lit('""'), lit('"'))).otherwise(
        field
    )


def is_missing(value: ColumnOrName) -> Column:
    """Check whether the value is an empty string or ``NA``."""
    return as_column(value).isin("", NA_VALUE)


def parse_value(value: ColumnOrName, data_type: DataType) -> Column:
    """Parse an unquoted field as ``data_type``, returning null if it is missing or malformed."""
    value = as_column(value)
    if isinstance(data_type, StringType):
        return when(value != NA_VALUE, value)
    type_name = data_type.simpleString()
    if type_name not in _TYPE_PATTERNS:
        raise TypeError(f"CSV fields cannot be read as {type_name}")
    return when(
        _full_match(value, _TYPE_PATTERNS[type_name]), value.try_cast(type_name)
    )


def infer_narrowest_type(value: ColumnOrName) -> Column:
    """Aggregate: infer the narrowest type that fits all non-missing values.

    The order of preference is boolean, integer, double, string.
    """
    value = as_column(value)
    is_integer = _full_match(value, "[+-]?[0-9]+") & value.try_cast("long").isNotNull()
    type_mask = bit_and(
        when(is_missing(value), _BOOLEAN | _INTEGER | _DOUBLE)
        .when(is_integer, _INTEGER | _DOUBLE)
        .when(value.isin(*_BOOLEAN_LITERALS), _BOOLEAN)
        .when(_full_match(value, _DECIMAL_NUMBER), _DOUBLE)
        .otherwise(0)
    )
    return (
        when(type_mask == 0, "string")
        .when(type_mask == _DOUBLE, "double")
        .when(type_mask == _INTEGER | _DOUBLE, "integer")
        .otherwise("boolean")
    )
