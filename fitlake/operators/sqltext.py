"""DuckDB expression text shared by the SQL statements that test the operators.

DuckDB averages decimals in floating point, so exact half-up means are spelled
out in integer arithmetic: ``round_half_up(s / n) = (2|s| + n) div 2n * sign(s)``.
"""

from __future__ import annotations


def mean2_int_sql(x: str) -> str:
    """Exact mean of an integer column, half up to 2 places, as DOUBLE."""
    s = f"(sum({x}) * 100)"
    n = f"nullif(count({x}), 0)"
    return f"(CAST(((2 * abs({s}) + {n}) // (2 * {n})) * sign({s}) AS DOUBLE) / 100)"


def mean2_cents_sql(x: str) -> str:
    """Exact mean of a column already rounded to 2 places, half up to 2 places."""
    c = f"CAST(round({x} * 100) AS BIGINT)"
    s = f"sum({c})"
    n = f"nullif(count({x}), 0)"
    return f"(CAST(((2 * abs({s}) + {n}) // (2 * {n})) * sign({s}) AS DOUBLE) / 100)"


def ratio_sql(num: str, den: str, places: int) -> str:
    """num / den half up to ``places`` places, exact for integer operands."""
    scale = 10**places
    n = f"(({num}) * {scale})"
    d = f"nullif({den}, 0)"
    return (
        f"(CAST(((2 * abs({n}) + abs({d})) // (2 * abs({d}))) * sign({n}) * sign({d}) AS DOUBLE)"
        f" / {scale})"
    )
