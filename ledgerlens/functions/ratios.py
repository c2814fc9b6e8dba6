"""Financial ratios under the three missing-value policies.

``zero``: missing inputs count as 0 and a zero denominator gives 0.
``strict``: missing inputs propagate and a zero denominator gives NULL.
``lenient``: a missing numerator counts as 0; a zero or missing denominator gives NULL.

All ratios are doubles; inputs are decimal columns. ANSI mode is assumed, so
every division is guarded rather than left to raise.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

POLICIES = ("zero", "strict", "lenient")


def _d(c: Column) -> Column:
    return c.cast("double")


def _zero(c: Column) -> Column:
    return F.coalesce(c, F.lit(0))


def _check(policy: str) -> None:
    if policy not in POLICIES:
        raise ValueError(f"unknown ratio policy {policy!r}; expected one of {POLICIES}")


def percent_of(num: Column, den: Column, policy: str) -> Column:
    """100 x num / den, e.g. net margin or expense ratio over revenue."""
    _check(policy)
    if policy == "zero":
        n, d = _d(_zero(num)), _d(_zero(den))
        return F.when(d == 0, F.lit(0.0)).otherwise(F.lit(100.0) * n / d)
    if policy == "strict":
        n, d = _d(num), _d(den)
        return F.when(n.isNotNull() & d.isNotNull() & (d != 0), F.lit(100.0) * n / d)
    n, d = _d(_zero(num)), _d(den)
    return F.when(d.isNotNull() & (d != 0), F.lit(100.0) * n / d)


def debt_to_equity(borrowings: Column, equity_capital: Column, reserves: Column, policy: str) -> Column:
    """Borrowings over shareholders' equity (capital plus reserves)."""
    _check(policy)
    if policy == "strict":
        b, e = _d(borrowings), _d(equity_capital + reserves)
        return F.when(e.isNotNull() & (e != 0), b / e)
    b, e = _d(_zero(borrowings)), _d(_zero(equity_capital) + _zero(reserves))
    if policy == "zero":
        return F.when(e == 0, F.lit(0.0)).otherwise(b / e)
    return F.when(e != 0, b / e)


def free_cash_flow(operating: Column, investing: Column, fill_missing: bool) -> Column:
    """Operating plus investing cash flow, as an exact decimal sum."""
    if fill_missing:
        return _zero(operating) + _zero(investing)
    return operating + investing


def interest_coverage(operating_profit: Column, interest: Column, policy: str) -> Column:
    """Operating profit over interest.

    Under ``zero`` a zero interest gives the operating profit itself, as the
    scheduled load always did; missing inputs give NULL.
    """
    _check(policy)
    op, i = _d(operating_profit), _d(interest)
    if policy == "zero":
        return F.when(op.isNull() | i.isNull(), F.lit(None).cast("double")) \
            .when(i == 0, op).otherwise(op / i)
    if policy == "strict":
        return F.when(op.isNotNull() & i.isNotNull() & (i != 0), op / i)
    return F.when(i.isNotNull() & (i != 0), _d(_zero(operating_profit)) / i)


def safe_ratio(num: Column, den: Column) -> Column:
    """num / den as doubles, 0 when the denominator is 0 (NULL inputs stay NULL)."""
    n, d = _d(num), _d(den)
    return F.when(d == 0, F.lit(0.0)).otherwise(n / d)
