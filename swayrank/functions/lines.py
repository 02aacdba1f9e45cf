"""Parsing and validation of edge list lines.

A valid line is two ids separated by a single space, optionally followed by a space and any text.
An id is an optional sign followed by ASCII digits, and must fit in a signed 64-bit integer.
"""

from pyspark.sql import Column
from pyspark.sql.functions import concat, lit, regexp_extract, split_part, when

# Casting trims whitespace, so the format is validated with a regex. \z is used because $ would also
# match before a trailing Unicode line separator.
_EDGE_PATTERN = r"\A[+-]?[0-9]+ [+-]?[0-9]+(?: |\z)"
_LENIENT_EDGE_PATTERN = r"\A[ \t,]*([+-]?[0-9]+)[ \t,]+([+-]?[0-9]+)(?:[ \t,]|\z)"
_BLANK_LINE_PATTERN = r"\A[ \t]*\z"


def field(line: Column, position: int) -> Column:
    """Return the space-delimited field at a 1-based position."""
    return split_part(line, lit(" "), lit(position))


def parse_node_id(line: Column, position: int) -> Column:
    """Parse the first or second id of a line, returning null if it is not a 64-bit integer."""
    return field(line, position).try_cast("long")


def is_valid_edge(line: Column) -> Column:
    """Check whether a line is a valid edge. The result is never null."""
    ids_in_range = (
        parse_node_id(line, 1).isNotNull() & parse_node_id(line, 2).isNotNull()
    )
    return line.rlike(_EDGE_PATTERN) & ids_in_range


def rejection_reason(line: Column) -> Column:
    """Return the rejection reason for an invalid line."""
    return (
        when(line.rlike(_BLANK_LINE_PATTERN), "blank")
        .when(line.startswith("#"), "comment")
        .when(line.rlike(_EDGE_PATTERN), "out_of_range")
        .otherwise("malformed")
    )


def normalize_line(line: Column) -> Column:
    """Convert a space-, tab- or comma-delimited line to canonical form, or null if unparseable."""
    src, dst = (
        regexp_extract(line, _LENIENT_EDGE_PATTERN, group)
        .try_cast("long")
        .cast("string")
        for group in (1, 2)
    )
    return when(line.rlike(_LENIENT_EDGE_PATTERN), concat(src, lit(" "), dst))
