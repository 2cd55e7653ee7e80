"""Split CSV lines into fields and parse each field as its declared type.

Spark's CSV reader and casts are too permissive for a loader that must report errors to the data
producer: they tolerate malformed quotes, accept ``NaN``, ``1d`` or a date without a time, and
support only one null token. These expressions return null for anything that is not strictly valid.

Each function takes and returns a SQL expression string.
"""

from heatfeat.schemas import NUMBER, TEXT, TIME, WHOLE

# Tokens parsed as null, ignoring case and surrounding spaces.
_NULL_TOKEN = r"(?i)^ *+(na|n/a|none|null|\.)? *\z"

# Possessive quantifiers keep matching linear and avoid stack overflows on long lines.
_FIELD = r'(?>"[^"]*+(?:""[^"]*+)*+"|[^",]*+)'
_LINE = rf"^{_FIELD}(?:,{_FIELD})*+\z"

_DECIMAL = r"^ *+([+-]?)(?=\.?\d)(\d*+)\.?(\d*+)(?:[eE]([+-]?\d++))? *\z"
_TIMESTAMP = r"^ *+(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d(\.\d{1,6})? *\z"

# Fast path: nearly all numbers match these patterns, for which Spark's casts are strict enough.
_PLAIN_DECIMAL = r"^[-0-9.]{1,99}\z"
_PLAIN_DIGITS = r"^\d++\z"

_BIGINT_DIGITS = 19


def split_fields(line: str) -> str:
    """Split a line into unquoted fields, or return null if its quoting is malformed."""
    raw_fields = f"regexp_extract_all({line} || ',', r'({_FIELD}),')"
    unquoted = """replace(substr(it, 2, length(it) - 2), '""', '"')"""
    return f"""CASE
        WHEN NOT contains({line}, '"') THEN split({line}, ',')
        WHEN {line} RLIKE r'{_LINE}'
        THEN transform({raw_fields}, it -> IF(startswith(it, '"'), {unquoted}, it)) END"""


def is_null_token(field: str) -> str:
    """Return a predicate that checks whether a field is a null token."""
    return f"({field} RLIKE r'{_NULL_TOKEN}')"


def _text(field: str) -> str:
    return f"IF({is_null_token(field)}, NULL, {field})"


def _number(field: str) -> str:
    number = f"try_cast({field} AS DOUBLE)"
    is_finite_decimal = f"{field} RLIKE r'{_DECIMAL}' AND abs({number}) < double('inf')"
    return (
        f"IF({field} RLIKE r'{_PLAIN_DECIMAL}' OR {is_finite_decimal}, {number}, NULL)"
    )


def _parse_timestamp(field: str) -> str:
    return (
        f"IF({field} RLIKE r'{_TIMESTAMP}', try_cast({field} AS TIMESTAMP_NTZ), NULL)"
    )


def _parse_integer(field: str) -> str:
    """Parse a field as BIGINT, also accepting forms such as ``7.0`` and ``1.5e1``.

    Parsing uses string operations because doubles lose precision on large keys.

    The rarely used slow path is wrapped in a lambda, so Spark skips codegen for it and splits the
    generated code of the enclosing projection. Otherwise, the parsers for one line would form a
    single method too large for the JVM to compile.
    """
    sign, integer_part, fraction, exponent = (
        f"regexp_extract(it, r'{_DECIMAL}', {group})" for group in (1, 2, 3, 4)
    )
    digits = f"trim(TRAILING '0' FROM {integer_part} || {fraction})"
    shift = f"IF({exponent} = '', 0L, try_cast({exponent} AS INT))"
    num_zeros = f"({shift} + length({integer_part}) - length({digits}))"
    expanded = f"""transform(array({field}), it -> CASE
        WHEN {digits} = '' THEN '0'
        WHEN {num_zeros} >= 0 AND {num_zeros} <= {_BIGINT_DIGITS}
        THEN {sign} || {digits} || repeat('0', int({num_zeros})) END)[0]"""
    return f"""try_cast(CASE
        WHEN {field} RLIKE r'{_PLAIN_DIGITS}' THEN {field}
        WHEN {field} RLIKE r'{_DECIMAL}' THEN {expanded} END AS BIGINT)"""


# Parser for each declared type. Null tokens and invalid values parse to null.
FIELD_PARSERS = {
    TEXT: _text,
    NUMBER: _number,
    WHOLE: _parse_integer,
    TIME: _parse_timestamp,
}
