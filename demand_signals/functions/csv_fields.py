"""SQL helpers for parsing CSV text and casting its fields. Each function takes and returns a SQL expression.

``from_csv`` requires a single schema for all rows and tolerates malformed quoting. These helpers are used instead
because input files have varying columns and must be validated line by line.
"""

from pyspark.sql.types import DataType, DoubleType, IntegralType

# Tokens treated as missing values, whether quoted or not.
MISSING_TOKENS = ("", "NA")

_BYTE_ORDER_MARK = r"\ufeff"
_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^",]*+)'
_RECORD_PATTERN = rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z"
_INTEGER_PATTERN = r"\A-?[0-9]+(?:\.0+)?\z"
_DECIMAL_PATTERN = r"\A-?[0-9]+(?:\.[0-9]+)?\z"


def split_lines(text: str) -> str:
    """Split text into lines on LF or CRLF, dropping the line endings."""
    return rf"split(replace({text}, '\r\n', '\n'), '\n')"


def header_line(text: str) -> str:
    """Extract the first line and strip any byte-order mark."""
    return (
        rf"regexp_replace(split({text}, r'\r?\n', 2)[0], r'\A{_BYTE_ORDER_MARK}', '')"
    )


def split_fields(line: str) -> str:
    """Split a line into unquoted fields, or return null if its quoting is malformed."""
    fields = f"regexp_extract_all({line} || ',', r'({_FIELD_PATTERN}),')"
    unquoted = """IF(startswith(field, '"'), replace(substr(field, 2, length(field) - 2), '""', '"'), field)"""
    return f"""CASE
        WHEN NOT contains({line}, '"') THEN split({line}, ',')
        WHEN {line} RLIKE r'{_RECORD_PATTERN}' THEN transform({fields}, field -> {unquoted}) END"""


def missing_to_null(field: str) -> str:
    """Replace missing-value tokens with null."""
    return f"IF({field} IN {MISSING_TOKENS}, NULL, {field})"


def try_cast_field(field: str, data_type: DataType) -> str:
    """Cast a field to ``data_type``, or return null if it is malformed. Integer types accept values like ``8.0``."""
    sql_type = data_type.simpleString()
    if isinstance(data_type, IntegralType):
        return f"IF({field} RLIKE r'{_INTEGER_PATTERN}', TRY_CAST(substring_index({field}, '.', 1) AS {sql_type}), NULL)"
    if isinstance(data_type, DoubleType):
        return f"IF({field} RLIKE r'{_DECIMAL_PATTERN}', TRY_CAST({field} AS {sql_type}), NULL)"
    return f"TRY_CAST({field} AS {sql_type})"
