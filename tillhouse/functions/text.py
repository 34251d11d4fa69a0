"""Helpers for formatting labels, parsing store addresses and normalising column names."""

from __future__ import annotations

import re

WORD_CHARACTER = r"[\p{L}\p{N}]"
# Matches Latin-1 text in which every word starts the string or follows a space.
PLAIN_WORDS = r"\A(?:[A-Za-z0-9\xC0-\xD6\xD8-\xF6\xF8-\xFF ]++|\p{Punct}++(?![^ ]))*+\z"
NAME_SEPARATORS = r"[^a-z0-9]+"
FALLBACK_COLUMN_NAME = "col"

# US store location suffixes. Each pattern is matched against a fixed-length suffix, however long the location is.
ZIP_SUFFIX_PATTERN = r"\A\d{5}"
ZIP_LENGTH = 5
STATE_SUFFIX_PATTERN = r"\A\s[A-Za-z]{2}\s\d{5}"
STATE_SUFFIX_LENGTH = 9


def string_literal(value: str) -> str:
    """Quote and escape a Python string as an SQL literal."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def title_case(text: str) -> str:
    """Capitalise each alphanumeric sequence: `men's hi-fi` becomes `Men'S Hi-Fi`.

    Spark's `initcap` only splits on spaces, so text not matching `PLAIN_WORDS` gets a temporary space before each word.
    """
    spaced = f"regexp_replace({text}, r'{WORD_CHARACTER}++', ' $0')"
    capitalised = f"regexp_replace(initcap({spaced}), r' (?={WORD_CHARACTER})', '')"
    return f"IF({text} RLIKE r'{PLAIN_WORDS}', initcap({text}), {capitalised})"


def upper_label(text: str, title_cased: str) -> str:
    """Uppercase `title_cased`, the `title_case` of `text`. ASCII text skips title-casing, as the result is the same."""
    return f"upper(IF(octet_length({text}) = length({text}), {text}, {title_cased}))"


def _has_state_suffix(location: str) -> str:
    return f"substr({location}, -{STATE_SUFFIX_LENGTH}) RLIKE r'{STATE_SUFFIX_PATTERN}'"


def extract_zip_code(location: str) -> str:
    """Extract the trailing five-digit ZIP code; null if absent."""
    return f"regexp_substr(substr({location}, -{ZIP_LENGTH}), r'{ZIP_SUFFIX_PATTERN}')"


def state_code(location: str) -> str:
    """Extract the standalone two-letter state code before the ZIP code, preserving case; null if absent."""
    return f"IF({_has_state_suffix(location)}, substr({location}, {1 - STATE_SUFFIX_LENGTH}, 2), NULL)"


def extract_street_address(location: str) -> str:
    """Remove the state and ZIP suffix, then trim spaces, commas and full stops; null if the result is empty."""
    without_suffix = (
        f"substr({location}, 1, length({location}) - {STATE_SUFFIX_LENGTH})"
    )
    return f"nullif(btrim(IF({_has_state_suffix(location)}, {without_suffix}, {location}), ' ,.'), '')"


def snake_case(text: str) -> str:
    """A header text as a safe column name: ` Discount Applied (%) ` gives `discount_applied`."""
    normalised = f"btrim(regexp_replace(lower({text}), r'{NAME_SEPARATORS}', '_'), '_')"
    return f"coalesce(nullif({normalised}, ''), '{FALLBACK_COLUMN_NAME}')"


def snake_case_name(name: str) -> str:
    """Apply the `snake_case` rules to a schema field name. Takes and returns a plain name, not an SQL expression."""
    return (
        "_".join(filter(None, re.split(NAME_SEPARATORS, name.lower())))
        or FALLBACK_COLUMN_NAME
    )
