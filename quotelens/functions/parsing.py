"""Strict parsers for untrusted strings. Invalid input yields null instead of raising an error.

Spark's built-in casts are too lenient for financial data: they parse ``14d`` as 14 and ``2022-3``
as a date. Each parser therefore validates the format first. All regex repetitions are possessive,
so even multi-kilobyte lines are matched in linear time.
"""

from quotelens.functions.numeric import finite

_DECIMAL = r"^ *+[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)? *+\z"
_PLAIN_INTEGER = r"^ *+[+-]?\d++ *+\z"
_DECIMAL_PARTS = r"^ *+[+-]?(\d*+)\.?(\d*+)[eE]?([+-]?\d*+)"
_ISO_DATE = r"^ *+(?!0000)\d{4}-\d\d-\d\d *+\z"
_CSV_FIELD = r'(?:"(?:[^"]++|"")*+"|[^",]*+)'


def parse_double(text: str) -> str:
    """Parse a finite double with optional sign, point and exponent, ignoring surrounding spaces."""
    return (
        f"IF({text} RLIKE r'{_DECIMAL}', {finite(f'try_cast({text} AS double)')}, NULL)"
    )


def parse_long(text: str) -> str:
    """Parse a 64-bit integer in any decimal notation, such as ``07``, ``12.0`` or ``1.2e3``.

    The integer check inspects the digits directly, because casting to double would lose tiny
    fractional parts and the trailing digits of large numbers.
    """
    integer_part, fractional_part, exponent = (
        f"regexp_extract({text}, r'{_DECIMAL_PARTS}', {group})" for group in (1, 2, 3)
    )
    significant_digits = (
        f"length(trim(TRAILING '0' FROM {integer_part} || {fractional_part}))"
    )
    point_position = (
        f"length({integer_part}) + coalesce(try_cast({exponent} AS double), 0)"
    )
    return f"""CASE
        WHEN {text} RLIKE r'{_PLAIN_INTEGER}' THEN try_cast({text} AS bigint)
        WHEN {text} NOT RLIKE r'{_DECIMAL}' THEN NULL
        WHEN {significant_digits} = 0 THEN 0
        WHEN {significant_digits} <= {point_position} AND abs(try_cast({text} AS double)) < 1e19
            THEN try_cast(try_cast({text} AS decimal(38, 0)) AS bigint)
    END"""


def parse_date(text: str) -> str:
    """Parse a valid date in YYYY-MM-DD format, ignoring surrounding spaces."""
    return f"IF({text} RLIKE r'{_ISO_DATE}', try_cast(trim({text}) AS date), NULL)"


def parse_csv_fields(line: str) -> str:
    """Split a CSV record into unquoted fields, or return null if a quote is unclosed or misplaced.

    ``from_csv`` would silently repair such a line, preventing it from being quarantined.
    """
    unquoted = """replace(substr(field, 2, length(field) - 2), '""', '"')"""
    return rf"""CASE
        WHEN NOT contains({line}, '"') THEN split({line}, ',')
        WHEN {line} RLIKE r'^{_CSV_FIELD}(?:,{_CSV_FIELD})*+\z' THEN transform(
            regexp_extract_all({line} || ',', r'({_CSV_FIELD}),', 1),
            field -> IF(startswith(field, '"'), {unquoted}, field))
    END"""
