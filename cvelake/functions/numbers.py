"""SQL expressions for parsing scores and computing ratios with exact rounding."""

from cvelake.functions.sql import literal
from cvelake.functions.text import trim

_DECIMAL_NUMBER = r"^[+-]?(?:\d++\.?\d*+|\.\d++)\z"


def extract_numeric_text(text: str) -> str:
    """Return the trimmed text if it is a plain decimal number, otherwise null."""
    return f"nullif(regexp_extract({trim(text)}, {literal(_DECIMAL_NUMBER)}, 0), '')"


def score(text: str) -> str:
    """Parse a score to one decimal place. Return null if it is not numeric or has more than two integer digits."""
    return f"try_cast({extract_numeric_text(text)} AS decimal(3,1))"


def ratio(numerator: str, denominator: str, scale: int = 2) -> str:
    """Return the quotient of two integers rounded to `scale` decimal places, or null if `denominator` is 0.

    Uses decimal division because floating-point error can make halfway values round the wrong way.
    """
    quotient = f"try_divide(cast({numerator} AS decimal(20,0)), cast({denominator} AS decimal(20,0)))"
    return f"cast(round({quotient}, {scale}) AS double)"


def percent(numerator: str, denominator: str) -> str:
    return ratio(f"100 * ({numerator})", denominator)
