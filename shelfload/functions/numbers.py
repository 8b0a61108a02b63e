"""SQL expressions for strict numeric conversion. Invalid input yields null instead of failing or being coerced."""

# Accepted numeric formats. Spark's casts are more permissive: they accept '4.5d' and hexadecimal, for example.
_DECIMAL_PATTERN = r"\A\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*\z"
_INFINITY_PATTERN = r"(?i)\A\s*[+-]?inf(inity)?\s*\z"
_NAN_PATTERN = r"(?i)\A\s*[+-]?nan\s*\z"
_INTEGER_PATTERN = r"\A\s*[+-]?[0-9]+\s*\z"

_LONG_LIMIT = f"{2**63}D"


def text_to_double(text: str) -> str:
    """Parse an ASCII decimal, infinity or NaN as a double, allowing surrounding whitespace."""
    return f"""CASE
        WHEN {text} RLIKE r'{_DECIMAL_PATTERN}' OR {text} RLIKE r'{_INFINITY_PATTERN}' THEN try_cast({text} AS DOUBLE)
        WHEN {text} RLIKE r'{_NAN_PATTERN}' THEN double('NaN')
    END"""


def text_to_long(text: str) -> str:
    """Parse ASCII digits with an optional sign as a long, or null on 64-bit overflow."""
    return f"CASE WHEN {text} RLIKE r'{_INTEGER_PATTERN}' THEN try_cast({text} AS BIGINT) END"


def double_to_long(number: str) -> str:
    """Truncate toward zero. The bounds are explicit because Spark's cast clamps 2**63 to the maximum long."""
    return f"CASE WHEN {number} >= -{_LONG_LIMIT} AND {number} < {_LONG_LIMIT} THEN try_cast({number} AS BIGINT) END"


def exact_sum(column: str) -> str:
    """Sum longs without intermediate overflow. The result is 0 for no values, or null if it overflows a long."""
    return f"try_cast(coalesce(sum(CAST({column} AS DECIMAL(38, 0))), 0) AS BIGINT)"


def percentage(numerator: str, denominator: str) -> str:
    """Compute a percentage to one decimal place, rounding half away from zero, or null if `denominator` is 0.

    Uses integer arithmetic so that ties always round correctly.
    """
    tenths = f"(2000 * abs({numerator}) + ({denominator})) div nullif(2 * ({denominator}), 0)"
    return f"IF(({numerator}) < 0, -1, 1) * ({tenths}) / 10D"
