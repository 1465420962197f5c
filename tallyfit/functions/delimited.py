"""Parse fields and numbers from lines of delimited text.

Spark's CSV reader repairs stray quotes and accepts ``NaN`` or ``1d`` as numbers. These expressions
are strict, so load jobs can identify exactly which lines are malformed.
"""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyfit.functions.columns import ColumnOrName, as_column, bind_once
from tallyfit.functions.numeric import finite_or_null

# One RFC 4180 field. The quantifiers are possessive, so a long field cannot overflow the regex stack.
CSV_FIELD_PATTERN = r'"[^"]*+(?:""[^"]*+)*+"|[^",]*+'
DECIMAL_PATTERN = r" *+[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *+"
INTEGER_PATTERN = "[+-]?[0-9]{1,18}"
NULL_MARKER = r"\N"


def matches(text: ColumnOrName, pattern: str) -> Column:
    """Check whether the entire text matches ``pattern``."""
    return as_column(text).rlike(rf"\A(?:{pattern})\z")


def split_delimited_fields(line: ColumnOrName, sep: str = ",") -> Column:
    """Split on every separator, treating quotes as literal characters and keeping empty fields."""
    return F.split(line, re.escape(sep))


def parse_csv_fields(line: ColumnOrName) -> Column:
    """Parse a CSV line into unquoted fields, with null for empty fields. Return null if the quoting is malformed."""
    line = as_column(line)
    raw_fields = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(rf"\G({CSV_FIELD_PATTERN}),")
    )
    return bind_once(
        raw_fields,
        lambda raw: F.when(F.array_join(raw, ",") == line, F.transform(raw, _unquote)),
    )


def _unquote(field: Column) -> Column:
    unquoted = F.replace(
        field.substr(F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return (
        F.when(field.isin("", '""'), None)
        .when(field.startswith('"'), unquoted)
        .otherwise(field)
    )


def nullify_marker(field: Column) -> Column:
    r"""Replace a field that is exactly ``\N`` with null."""
    return F.when(field != NULL_MARKER, field)


def parse_truncated_integer(field: Column, data_type: str = "int") -> Column:
    """Parse an optionally signed integer, truncating any fraction. Return null on invalid input or overflow."""
    return F.regexp_extract(field, r"\A([+-]?[0-9]++)(?:\.[0-9]++)?\z", 1).try_cast(
        data_type
    )


def parse_finite_decimal(field: Column) -> Column:
    """Parse a finite decimal with optional sign, exponent and surrounding spaces. Return null on invalid input."""
    return F.when(
        matches(field, DECIMAL_PATTERN), finite_or_null(field.try_cast("double"))
    )
