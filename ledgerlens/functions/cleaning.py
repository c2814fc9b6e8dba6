"""Column expressions that type the text of raw statement exports.

Every function takes and returns a ``Column`` so the parsing runs inside
whole-stage code generation on the executors; nothing here is a Python UDF.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

# Text placeholders that exporters write for a missing value.
NULL_TOKENS = ["NULL", "Null", "null", "None", "none", "nan"]

# Stored money type of every statement amount.
AMOUNT_TYPE = DecimalType(18, 2)

# Three-letter month names, in calendar order, used to order periods.
MONTHS = ["jan", "feb", "mar", "apr", "may", "jun", "jul", "aug", "sep", "oct", "nov", "dec"]

_CONTROL = r"[\t\r\n]"
_PLAIN_DECIMAL = r"^[+-]?[0-9]+(\.[0-9]+)?$"
_GROWTH = r"(?i)^\s*([0-9]+)\s*years?\s*:\s*([+-]?[0-9]+(\.[0-9]+)?)\s*%\s*$"


def strip_controls(c: Column) -> Column:
    """Remove tab, CR and LF anywhere in the text."""
    return F.regexp_replace(c, _CONTROL, "")


def once(value: Column, f: Callable[[Column], Column]) -> Column:
    """``f(value)`` with ``value`` computed once, however often ``f`` uses it.

    A filter on the result moves down to the raw rows and takes the whole expression
    with it; there, each use of ``value`` would be computed anew.
    """
    return F.transform(F.array(value), f)[0]


def squeeze(c: Column) -> Column:
    """Remove tab, CR and LF, then outer spaces."""
    return F.trim(strip_controls(c))


def clean_text(c: Column) -> Column:
    """Trimmed text, NULL for blanks and placeholder tokens; interior text kept."""
    t = squeeze(c)
    return F.when((t == "") | t.isin(NULL_TOKENS), F.lit(None).cast("string")).otherwise(t)


def clean_symbol(c: Column) -> Column:
    """Ticker symbol: controls removed, trimmed, upper-cased."""
    return F.upper(squeeze(c))


# ---------------------------------------------------------------- periods

def standardize_period(raw: Column, squeezed: Column | None = None) -> Column:
    """Standard period text.

    ``Mon-YY`` becomes ``Mon 20YY`` below 50 and ``Mon 19YY`` otherwise,
    ``Mon-YYYY`` becomes ``Mon YYYY``, a bare year means March of it, TTM in
    any case is ``TTM``, blank is NULL and any other text is kept trimmed.
    ``squeezed`` may pass ``squeeze(raw)`` already computed in an earlier projection.
    """
    t = squeeze(raw) if squeezed is None else squeezed
    yy = F.substring(t, 5, 2).try_cast("int")
    century = F.when(yy < 50, F.lit(2000)).otherwise(F.lit(1900))
    return (
        F.when(raw.isNull() | (t == ""), F.lit(None).cast("string"))
        .when(F.upper(t) == "TTM", F.lit("TTM"))
        .when(t.rlike(r"^[A-Za-z]{3}-[0-9]{2}$"),
              F.concat(F.substring(t, 1, 3), F.lit(" "), (century + yy).cast("string")))
        .when(t.rlike(r"^[A-Za-z]{3}-[0-9]{4}$"),
              F.concat(F.substring(t, 1, 3), F.lit(" "), F.substring(t, 5, 4)))
        .when(t.rlike(r"^[0-9]{4}$"), F.concat(F.lit("Mar "), t))
        .otherwise(t)
    )


def fiscal_year_first4(period_name: Column) -> Column:
    """First run of four digits in the standard period, else NULL (so TTM is NULL)."""
    digits = F.regexp_extract(period_name, r"([0-9]{4})", 1)
    return F.when(digits != "", digits.try_cast("int"))


def fiscal_year_trailing(raw: Column) -> Column:
    """Last run of two to four digits of the raw text; two digits mean 20xx; TTM is 9999."""
    t = squeeze(raw)
    last = F.try_element_at(F.regexp_extract_all(t, F.lit(r"([0-9]{2,4})"), 1), F.lit(-1))
    n = last.try_cast("int")
    return (
        F.when(F.upper(t) == "TTM", F.lit(9999))
        .when(F.length(last) == 2, n + 2000)
        .otherwise(n)
    )


def period_month(period_name: Column) -> Column:
    """Calendar month named by the first three letters of a period, 0 when none."""
    names = F.create_map(*[x for i, m in enumerate(MONTHS) for x in (F.lit(m), F.lit(i + 1))])
    return F.coalesce(F.try_element_at(names, F.lower(F.substring(period_name, 1, 3))), F.lit(0))


def period_order(fy: str = "fiscal_year", period: str = "period_name") -> list[Column]:
    """Chronological order of periods: fiscal year, month, then the name itself."""
    return [F.col(fy), period_month(F.col(period)), F.col(period)]


def period_order_desc(fy: str = "fiscal_year", period: str = "period_name") -> list[Column]:
    return [F.col(fy).desc(), period_month(F.col(period)).desc(), F.col(period).desc()]


# ---------------------------------------------------------------- amounts

def amount_text(raw: Column) -> Column:
    """Amount text without controls, outer spaces, thousands separators or the rupee sign."""
    return F.regexp_replace(squeeze(raw), r"[,₹]", "")


def is_bracketed(raw: Column) -> Column:
    """True when the amount is written as ``(x)``, the accounting negative."""
    return amount_text(raw).rlike(r"^\(.*\)$")


def signed_from_text(t: Column) -> Column:
    """Amount text with an accounting ``(x)`` turned into ``-x``."""
    return F.when(t.rlike(r"^\(.*\)$"),
                  F.concat(F.lit("-"), F.regexp_extract(t, r"^\((.*)\)$", 1))).otherwise(t)


def _signed_text(raw: Column) -> Column:
    return signed_from_text(amount_text(raw))


def number_from_signed(s: Column, dtype: DecimalType = AMOUNT_TYPE) -> Column:
    return F.when(s.rlike(_PLAIN_DECIMAL), s.try_cast(dtype))


def parse_amount(raw: Column, dtype: DecimalType = AMOUNT_TYPE) -> Column:
    """Typed amount: ``1,23,456.70``, ``₹12``, ``(1,000.50)`` parse; blanks and junk are NULL.

    Rounding to the stored scale is half away from zero.
    """
    return number_from_signed(_signed_text(raw), dtype)


def with_amounts(df: DataFrame, sources: dict[str, Column], keep: list[str],
                 dtype: DecimalType = AMOUNT_TYPE) -> DataFrame:
    """``keep`` plus one typed amount per ``sources`` entry (output name -> raw text column).

    Most amounts are plain once thousands separators and the rupee sign are gone, and
    only the others need the full ``parse_amount``. All amounts of a row are parsed by one
    expression over an array: written out for each column, the generated method is too
    large for the JVM to compile.
    """
    raw = F.array(*sources.values())
    bare = F.transform(raw, lambda c: F.replace(F.replace(c, F.lit(",")), F.lit("₹")))
    typed = F.zip_with(raw, bare, lambda c, t: F.when(t.rlike(_PLAIN_DECIMAL), t.try_cast(dtype)).otherwise(parse_amount(c, dtype)))
    return df.select(*keep, typed.alias("_amounts")).select(
        *keep, *[F.col("_amounts")[i].alias(n) for i, n in enumerate(sources)])


def is_missing_token(raw: Column) -> Column:
    """A present field that only says "missing": blank, ``-`` or a placeholder token."""
    t = squeeze(raw)
    return raw.isNotNull() & ((t == "") | (t == "-") | t.isin(NULL_TOKENS))


def amount_parses(raw: Column) -> Column:
    return raw.isNotNull() & _signed_text(raw).rlike(_PLAIN_DECIMAL)


# ---------------------------------------------------------------- growth strings

def growth_years(c: Column) -> Column:
    """Horizon of a compounded-growth string such as ``10 Years: 11%``."""
    y = F.regexp_extract(c, _GROWTH, 1)
    return F.when(c.rlike(_GROWTH), y.try_cast("int"))


def growth_value(c: Column) -> Column:
    """Growth as a fraction: ``5 Years: -2.5%`` gives -0.025; other forms are NULL."""
    v = F.regexp_extract(c, _GROWTH, 2)
    return F.when(c.rlike(_GROWTH), v.try_cast("double") / F.lit(100.0))


# ---------------------------------------------------------------- rounding

def round_half_away(c: Column, places: int = 2, dtype: DecimalType = AMOUNT_TYPE) -> Column:
    """Round a decimal expression half away from zero and store it at ``dtype``."""
    return F.round(c, places).try_cast(dtype)


def period_rank_struct_cols(fy: str = "fiscal_year", period: str = "period_name") -> list[Column]:
    """Period-order key as named columns, for ordering structs (``max_by``, ``sort_array``)."""
    return [F.col(fy).alias("_fy"), period_month(F.col(period)).alias("_month"), F.col(period).alias("_period")]
