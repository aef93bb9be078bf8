"""SQL expressions for parsing numbers from dirty text, normalizing strings and URL encoding."""

from tractmark.functions.basics import Sql, quoted

# Digits with an optional sign, decimal point and exponent, optionally surrounded by spaces.
_DECIMAL_PATTERN = r"^ *+[+-]?+([0-9]++\.?+[0-9]*+|\.[0-9]++)([eE][+-]?+[0-9]++)?+ *+\z"


def parse_decimal(text: Sql) -> Sql:
    """Parse ``text`` as a double; null if invalid. A plain cast would also accept NaN, hex and ``1d``."""
    return (
        f"if({text} RLIKE {quoted(_DECIMAL_PATTERN)}, try_cast({text} AS DOUBLE), NULL)"
    )


def to_exact_int(number: Sql) -> Sql:
    """Cast a double to an int; null if it has a fractional part or would overflow."""
    return f"if({number} = rint({number}), try_cast({number} AS INT), NULL)"


def blank_to_null(text: Sql) -> Sql:
    """Trim ``text`` and return null if the result is empty."""
    return f"nullif(trim({text}), '')"


def normalize_spaces(text: Sql) -> Sql:
    """Trim ``text`` and collapse repeated spaces into one."""
    return f"regexp_replace(trim({text}), '  +', ' ')"


def percent_encode(text: Sql) -> Sql:
    """Percent-encode per RFC 3986. ``url_encode`` uses form encoding, which differs for three characters."""
    return f"replace(replace(replace(url_encode({text}), '+', '%20'), '*', '%2A'), '%7E', '~')"
