"""SQL expressions for null handling, lenient numeric parsing and value formatting."""

from collections.abc import Collection

from kerbstone.functions.sql import literal, literals

INTEGER_TYPES = frozenset({"tinyint", "smallint", "int", "bigint"})
FLOAT_TYPES = frozenset({"float", "double"})

# Spark's built-in casts also accept "30d", "Infinity" and tabs, so strings are validated before casting.
_DIGITS = literal(r"\A *[+-]?[0-9]++ *\z")
_PLAIN_INTEGER = literal(r"\A-?[0-9]{1,18}\z")
_NUMBER = literal(r"\A *[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *\z")
_NOT_FINITE = literal(r"(?i)\A(?:[+-]?inf(?:inity)?|nan)\z")


def null_if_in(value: str, markers: Collection[str | int]) -> str:
    """Replace values that match any of the markers with null."""
    return f"IF({value} IN ({literals(markers)}), NULL, {value})" if markers else value


def null_if_nan(value: str) -> str:
    """Replace NaN with null, since Spark would count NaN and sort it above every number."""
    return f"IF(isnan({value}), NULL, {value})"


def is_number(text: str) -> str:
    """Check for a decimal with an optional sign and exponent, ignoring surrounding spaces."""
    return f"({text} RLIKE {_NUMBER})"


def is_integer(text: str) -> str:
    """Check for optionally signed digits that fit in a bigint, ignoring surrounding spaces."""
    return f"({text} RLIKE {_DIGITS} AND try_cast({text} AS BIGINT) IS NOT NULL)"


def is_boolean(text: str) -> str:
    """Check for ``true`` or ``false``, ignoring case."""
    return f"(lower({text}) IN ('true', 'false'))"


def parse_number(text: str) -> str:
    """Parse a string as a double; null if it is not numeric."""
    return f"IF({is_number(text)}, try_cast({text} AS DOUBLE), NULL)"


def parse_integer(text: str) -> str:
    """Parse an integer-valued string (``30``, ``30.0``, ``3e1``) as a bigint; null if invalid or out of range.

    Plain digits are cast directly. Other formats are rare and are handled in a lambda, which keeps their long
    expression out of the generated code. Input is validated before casting, because a failed cast throws and
    catches an exception, which takes longer than parsing a whole record.
    """
    return f"""CASE
        WHEN {text} RLIKE {_PLAIN_INTEGER} THEN try_cast({text} AS BIGINT)
        WHEN {text} IS NOT NULL THEN transform(array({text}), t -> {_parse_integral_decimal("t")})[0]
    END"""


def _parse_integral_decimal(text: str) -> str:
    """Parse as a bigint if rounding preserves the significant digits. A double alone could lose the fraction."""
    digits = f"trim(BOTH '0' FROM regexp_replace({text}, '[eE].*|[^0-9]', ''))"
    rounded = f"try_cast(try_cast({text} AS DECIMAL(20, 0)) AS BIGINT)"
    return f"""CASE
        WHEN NOT {is_number(text)} THEN NULL
        WHEN {digits} = '' THEN 0
        WHEN abs(double({text})) < 1 OR abs(double({text})) > 1E19 THEN NULL
        WHEN {digits} = trim(BOTH '-0' FROM string({rounded})) THEN {rounded}
    END"""


def parse_as(text: str, dtype: str, infinite: bool = False) -> str:
    """Parse a string as the given type. Invalid or out-of-range values become null instead of failing the job.

    If ``infinite`` is set, ``inf``, ``Infinity`` and ``NaN`` are accepted as floating-point values.
    """
    if dtype == "string":
        return text
    if dtype in INTEGER_TYPES:
        text = parse_integer(text)
    elif dtype in FLOAT_TYPES:
        non_finite = f"IF({text} RLIKE {_NOT_FINITE}, double({text}), NULL)"
        text = (
            f"coalesce({parse_number(text)}, {non_finite})"
            if infinite
            else parse_number(text)
        )
    return f"try_cast({text} AS {dtype})"


def infer_narrowest_type(text: str) -> str:
    """Build an aggregate that picks the first of bigint, double, boolean and string to fit all non-null values."""
    type_rank = (
        f"CASE WHEN {text} IS NULL THEN NULL WHEN {is_integer(text)} THEN 1 WHEN {is_number(text)} THEN 2 "
        f"WHEN {is_boolean(text)} THEN 3 ELSE 4 END"
    )
    return (
        f"CASE max({type_rank}) WHEN 1 THEN 'bigint' WHEN 2 THEN 'double' "
        f"WHEN 3 THEN IF(min({type_rank}) = 3, 'boolean', 'string') ELSE 'string' END"
    )


def as_number(value: str, dtype: str) -> str:
    """Coerce a value of any type to a number for comparison; null if it is not numeric."""
    if dtype in INTEGER_TYPES or dtype.startswith("decimal"):
        return value
    return (
        null_if_nan(value) if dtype in FLOAT_TYPES else parse_number(f"string({value})")
    )


def truncate_to_integer(value: str, dtype: str) -> str:
    """Truncate a value of any type toward zero; null if it is not numeric or overflows a bigint."""
    return f"try_cast({as_number(value, dtype)} AS BIGINT)"


def format_plain_decimal(value: str) -> str:
    """Format a double as the shortest decimal that round-trips, with a fractional part and no exponent."""
    candidates = f"transform(sequence(0, 16), p -> format_string(concat('%.', p, 'e'), abs({value})))"
    shortest = f"slice(filter({candidates}, s -> double(s) = abs({value})), 1, 1)"
    digits = "replace(substring_index(s, 'e', 1), '.', '')"
    decimal_pos = "(int(substring_index(s, 'e', -1)) + 1)"
    expanded = f"""CASE
        WHEN {decimal_pos} <= 0 THEN concat('0.', repeat('0', -{decimal_pos}), {digits})
        WHEN {decimal_pos} >= length({digits}) THEN concat(rpad({digits}, {decimal_pos}, '0'), '.0')
        ELSE concat(left({digits}, {decimal_pos}), '.', substr({digits}, {decimal_pos} + 1))
    END"""
    sign = f"IF(startswith(string({value}), '-'), '-', '')"
    formatted = f"concat({sign}, get(transform({shortest}, s -> {expanded}), 0))"
    return f"IF(abs({value}) < double('Infinity'), {formatted}, string({value}))"


def floor_div(value: str, divisor: int) -> str:
    """Perform exact integer floor division, including for negative values."""
    return f"({value} div {divisor} - IF({value} % {divisor} < 0, 1, 0))"


def normalise_code(text: str) -> str:
    """Trim and uppercase a manually entered code."""
    return f"upper(trim({text}))"
