"""Parse single CSV lines in which quotes inside quoted cells are escaped by doubling."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    lit,
    nullif,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    transform,
    when,
)
from pyspark.sql.types import DataType, DoubleType, StringType

from swipelake.functions.times import parse_event_time
from swipelake.schemas import TRANSACTION_SCHEMA

CSV_DIALECT = {"sep": ",", "quote": '"', "escape": '"'}

# Possessive quantifiers prevent regex backtracking regardless of cell length.
_QUOTED_TEXT_PATTERN = r'[^"]*+(?:""[^"]*+)*+'
_COMMA_AND_CELL_PATTERN = rf',((?:"{_QUOTED_TEXT_PATTERN}"?)?+[^,]*+)'
_QUOTED_CELL_PATTERN = rf'\A"({_QUOTED_TEXT_PATTERN})"?'

_INTEGER_PATTERN = r"\A[+-]?\d++\z"
_DECIMAL_PATTERN = r"\A(?:[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?|NaN)\z"


def split_raw_cells(line: Column) -> Column:
    """Split a line into all its cells, keeping quotes; an unclosed quote runs to end of line."""
    cells = regexp_extract_all(concat(lit(","), line), lit(_COMMA_AND_CELL_PATTERN), 1)
    return when(line.contains('"'), cells).otherwise(split(line, ","))


def split_cells(line: Column) -> Column:
    """Split a line into unquoted cells."""
    return transform(split_raw_cells(line), _unquote)


def _unquote(cell: Column) -> Column:
    unquoted = replace(
        regexp_replace(cell, _QUOTED_CELL_PATTERN, "$1"), lit('""'), lit('"')
    )
    return when(cell.startswith('"'), unquoted).otherwise(cell)


def cast_cell(raw_cell: Column, data_type: DataType) -> Column:
    """Cast a raw cell to a transaction column's type, returning null if it is empty or invalid.

    The patterns reject input that Spark's cast would accept, such as ``12d``, ``Inf`` or spaces.
    """
    cell = _unquote(raw_cell)
    if isinstance(data_type, StringType):
        return nullif(cell, lit(""))
    pattern = (
        _DECIMAL_PATTERN if isinstance(data_type, DoubleType) else _INTEGER_PATTERN
    )
    return when(cell.rlike(pattern), cell.try_cast(data_type))


def is_standard_header(line: Column) -> Column:
    """Check that the line lists exactly the transaction columns in order; false for a null line."""
    return split_cells(line).eqNullSafe(lit(TRANSACTION_SCHEMA.names))


def infer_cell_type(cell: Column) -> Column:
    """Infer the narrowest type for a cell: int, bigint, double, timestamp or string."""
    is_integer = cell.rlike(_INTEGER_PATTERN)
    return (
        when(is_integer & cell.try_cast("int").isNotNull(), "int")
        .when(is_integer & cell.try_cast("bigint").isNotNull(), "bigint")
        .when(cell.rlike(_DECIMAL_PATTERN), "double")
        .when(parse_event_time(cell).isNotNull(), "timestamp")
        .otherwise("string")
    )
