"""SQL expressions for parsing numbers from point-of-sale (POS) strings and for exact monetary arithmetic."""

from __future__ import annotations

MONEY = "DECIMAL(18,2)"
MONEY_SUM = "DECIMAL(28,2)"

# Number formats in POS data. Anchored with \z because $ would also match before a trailing newline.
INTEGER_PATTERN = r"\A[+-]?\d++\z"
NUMBER_PATTERN = r"\A[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?\z"
MALFORMED_EXPONENT_PATTERN = r"\A[+-]?(?:\d*+\.)?\d++-\d++\z"
MALFORMED_EXPONENT_PERCENT_PATTERN = r"\A[+-]?(?:\d*+\.)?\d++-\d++%?\z"
NON_NUMERIC_PATTERN = r"[^0-9eE.+-]"


def is_number(text: str) -> str:
    """Check whether the entire string is a decimal number, with no whitespace or symbols."""
    return f"({text} RLIKE r'{NUMBER_PATTERN}')"


def finite_or_null(number: str) -> str:
    """Cast to double, returning null for NaN and infinities (which become NaN when multiplied by zero)."""
    return f"nanvl(double({number}) + 0D * double({number}), NULL)"


def plain_number(text: str) -> str:
    """Parse a finite double without repairing it, ignoring surrounding spaces; null if invalid."""
    return finite_or_null(f"CASE WHEN {is_number(f'trim({text})')} THEN {text} END")


def whole_number(text: str) -> str:
    """Parse a 64-bit integer, ignoring surrounding spaces; null if invalid."""
    return f"CASE WHEN trim({text}) RLIKE r'{INTEGER_PATTERN}' THEN try_cast({text} AS BIGINT) END"


def _repair_steps(text: str, percent: bool) -> dict[str, tuple[str, str]]:
    """Map each repair step, in priority order, to its (condition, repaired string) expressions."""
    exponent_pattern = (
        MALFORMED_EXPONENT_PERCENT_PATTERN if percent else MALFORMED_EXPONENT_PATTERN
    )
    stripped = f"regexp_replace({text}, r'{NON_NUMERIC_PATTERN}', '')"
    return {
        "as_is": (is_number(text), text),
        "mended": (
            f"{text} RLIKE r'{exponent_pattern}'",
            rf"regexp_replace({text}, r'-(\d++)%?\z', 'e-$1')",
        ),
        "stripped": (is_number(stripped), stripped),
    }


def repair_number(text: str, *, percent: bool = False) -> str:
    """Parse a possibly malformed string as a double; null if it cannot be repaired or overflows.

    Tries, in order: parsing as is, restoring the missing `e` of a negative exponent (`4.6-05`), and stripping
    currency symbols, separators and padding (`$1,234.50`). With `percent`, a `%` may follow the malformed exponent.
    """
    branches = " ".join(
        f"WHEN {condition} THEN {value}"
        for condition, value in _repair_steps(text, percent).values()
    )
    return finite_or_null(f"CASE {branches} END")


def repair_outcome(text: str, *, percent: bool = False) -> str:
    """Classify the outcome of `repair_number`: missing, as_is, mended, stripped, overflow or unreadable."""
    overflows = f"{repair_number(text, percent=percent)} IS NULL"
    branches = " ".join(
        f"WHEN {condition} THEN IF({overflows}, 'overflow', '{step}')"
        for step, (condition, _) in _repair_steps(text, percent).items()
    )
    return f"CASE WHEN {text} IS NULL THEN 'missing' {branches} ELSE 'unreadable' END"


def round_to_int(number: str) -> str:
    """Round half to even; null if the value is not finite or overflows a 32-bit integer."""
    return f"try_cast(rint({number}) AS INT)"


def to_money(number: str) -> str:
    """Round a double's printed decimal value to cents, half away from zero (2.675 becomes 2.68); null on overflow."""
    return f"try_cast({number} AS {MONEY})"


def rounded_ratio(
    dividend: str, divisor: str, *, places: int = 2, as_type: str = MONEY_SUM
) -> str:
    """Divide two counts or amounts and round once, half away from zero; null if the divisor is 0.

    Spark rounds a wide decimal quotient to six places, so double rounding can turn 0.0049999 into 0.01.
    Subtracting the remainder first leaves a quotient with one guard digit, which Spark computes exactly.
    """
    if not 0 <= places <= 3:
        raise ValueError("A ratio is exact only for 0 to 3 decimal places.")
    numerator = f"CAST({dividend} AS DECIMAL(32,2))"
    denominator = f"nullif(CAST({divisor} AS DECIMAL(32,2)), 0)"
    quantum = f"0.{'0' * places}1BD"
    return f"CAST(round(({numerator} - {numerator} % ({denominator} * {quantum})) / {denominator}, {places}) AS {as_type})"


def growth_percent(current: str, previous: str) -> str:
    """Compute the percentage change from `previous` to `current`; null unless `previous` is positive."""
    return f"IF({previous} > 0, {rounded_ratio(f'100 * ({current} - {previous})', previous)}, NULL)"
