"""SQL expressions for validating and parsing CSV content stored in a string column.

Spark's CSV reader only accepts files or single records and tolerates malformed quoting, so whole uploads are
validated and split with regular expressions. All quantifiers are possessive, so matching takes linear time and
constant stack space regardless of file size.
"""

from __future__ import annotations

from tillhouse.functions.text import string_literal

BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"

# Matches a quoted field (inner quotes doubled), an unquoted field that does not start with a quote, or an empty field.
FIELD = r'(?:"(?:[^"]++|"")*+"|[^",\r\n][^,\r\n]*+)?+'
RECORD = rf"(?=[^\r\n]){FIELD}(?:,{FIELD})*+"

# Strings that spreadsheet and DataFrame exports use for missing values.
NULL_MARKERS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)


def strip_byte_order_mark(content: str) -> str:
    """Remove a leading byte order mark, if present."""
    return f"IF(startswith({content}, '{BYTE_ORDER_MARK}'), substr({content}, 2), {content})"


def has_valid_quoting(content: str) -> str:
    """Check that every quoted field is closed and has no trailing characters after its closing quote."""
    return rf"({content} RLIKE r'\A{FIELD}(?:[,\r\n]{FIELD})*+\z')"


def ends_inside_quotes(line: str) -> str:
    """Check whether a line that starts outside quotes ends inside an unclosed quoted field."""
    return rf"""({line} RLIKE r'\A(?:{FIELD}[,\r\n])*+"(?:[^"]++|"")*+\z')"""


def closes_quoted_field(line: str) -> str:
    """Check whether a line that starts inside a quoted field closes it correctly and ends outside quotes."""
    return rf"""({line} RLIKE r'\A(?:[^"]++|"")*+"(?:[,\r\n]{FIELD})*+\z')"""


def fits_field_count(content: str, max_fields: str) -> str:
    """Check that quoting is valid and no record has more than `max_fields` fields."""
    pattern_expr = (
        f"r'{FIELD}(?:,{FIELD}){{0,' || CAST({max_fields} - 1 AS STRING) || '}}+'"
    )
    return rf"({content} RLIKE (r'\A' || {pattern_expr} || r'(?:[\r\n]' || {pattern_expr} || r')*+\z'))"


def has_records(content: str) -> str:
    """Check whether the content has at least one non-empty line. Evaluates to false for null."""
    return rf"({content} RLIKE r'[^\r\n]') IS TRUE"


def first_record(content: str) -> str:
    """Extract the first record, skipping empty lines."""
    return f"regexp_extract({content}, r'{RECORD}', 0)"


def split_records(content: str) -> str:
    """Split the content into an array of records, skipping empty lines. Assumes valid quoting."""
    return f"regexp_extract_all({content}, r'{RECORD}', 0)"


def fields(record: str) -> str:
    """Split a record into an array of fields, preserving their quotes. Assumes valid quoting."""
    return f"regexp_extract_all({record} || ',', r'({FIELD}),', 1)"


def unquoted(field: str) -> str:
    """Strip the enclosing quotes from a quoted field and unescape its doubled quotes."""
    inner_expr = f"substr({field}, 2, length({field}) - 2)"
    return (
        f"""IF(startswith({field}, '"'), replace({inner_expr}, '""', '"'), {field})"""
    )


def without_null_marks(text: str) -> str:
    """Convert empty strings and other `NULL_MARKERS` to null."""
    return (
        f"IF({text} IN ({', '.join(map(string_literal, NULL_MARKERS))}), NULL, {text})"
    )
