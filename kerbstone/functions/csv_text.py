"""RFC 4180 parsing of individual CSV lines and records.

Spark's CSV reader silently repairs malformed quoting and uses one header for all files. These expressions
validate each line independently, so that it can be rejected with a reason.
"""

from kerbstone.functions.sql import literal

# Missing-value markers that spreadsheets and dataframe libraries write to CSV cells.
MISSING_MARKERS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "<NA>",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

BYTE_ORDER_MARK = "\ufeff"

# Possessive quantifiers keep matching linear and non-recursive, regardless of line length.
_FIELD = r'"[^"]*+(?:""[^"]*+)*+"|[^",]*+'
_RECORD = literal(rf"\A(?:{_FIELD})(?:,(?:{_FIELD}))*+\z")
_FIELD_AND_COMMA = literal(rf"({_FIELD}),")

# Most CSV readers treat a quote inside an unquoted field, such as an inch mark, as a literal character.
_QUOTED_TEXT = r'[^"]*+(?:""[^"]*+)*+'
_LOOSE_FIELD = rf'(?:"{_QUOTED_TEXT}"|(?!")[^,]*+)'
_LOOSE_RECORD = literal(rf"\A{_LOOSE_FIELD}(?:,{_LOOSE_FIELD})*+\z")
_LOOSE_FIELD_AND_COMMA = literal(rf"({_LOOSE_FIELD}),")
_OPENING_QUOTE = literal(rf'\A(?:{_LOOSE_FIELD},)*+"{_QUOTED_TEXT}\z')
_CLOSING_QUOTE = literal(rf'\A{_QUOTED_TEXT}"(?:,|\r?\z)')


def strip_byte_order_mark(line: str) -> str:
    """Remove one leading byte-order mark, if present."""
    return (
        f"IF(startswith({line}, {literal(BYTE_ORDER_MARK)}), substr({line}, 2), {line})"
    )


def unquote(field: str) -> str:
    """Strip the enclosing quotes from a well-formed field and unescape doubled quotes."""
    return f"""IF(startswith({field}, '"'), replace(substr({field}, 2, length({field}) - 2), '""', '"'), {field})"""


def has_odd_quotes(line: str) -> str:
    """Check whether the line contains an odd number of double quotes."""
    return f"""(contains({line}, '"') AND (octet_length({line}) - octet_length(replace({line}, '"'))) % 2 = 1)"""


def opens_quote(line: str) -> str:
    """Check whether the line, read as the start of a record, ends inside a quoted field."""
    return f"({line} RLIKE {_OPENING_QUOTE})"


def closes_quote(line: str) -> str:
    """Check whether the line could close a quoted field opened on an earlier line."""
    return f"({line} RLIKE {_CLOSING_QUOTE})"


def split_raw_fields(record: str) -> str:
    """Split a record into fields, preserving quotes; null if a quoted field is unterminated or has trailing text."""
    return f"""CASE
        WHEN NOT contains({record}, '"') THEN split({record}, ',', -1)
        WHEN {record} RLIKE {_LOOSE_RECORD} THEN regexp_extract_all(concat({record}, ','), {_LOOSE_FIELD_AND_COMMA}, 1)
    END"""


def split_fields(line: str) -> str:
    """Split a line into unquoted fields; null if its quoting is malformed."""
    return f"""CASE
        WHEN NOT contains({line}, '"') THEN split({line}, ',', -1)
        WHEN {line} RLIKE {_RECORD}
            THEN transform(regexp_extract_all(concat({line}, ','), {_FIELD_AND_COMMA}, 1), f -> {unquote("f")})
    END"""
