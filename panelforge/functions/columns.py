"""Column expressions used by the models.

All of them are built-in Spark expressions, so they run inside whole-stage
code generation and never call into Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def present(c: str | Column) -> Column:
    """True when a double cell holds a number: neither NULL nor NaN."""
    c = col_of(c)
    return c.isNotNull() & ~F.isnan(c)


def clean_label_col(c: str | Column) -> Column:
    """Remove every underscore from a label column (literal replacement)."""
    return F.replace(col_of(c), F.lit("_"), F.lit(""))


def parse_year_col(c: str | Column, prefix: str = "y") -> Column:
    """Label column to BIGINT year: drop underscores, then the prefix.

    Under ANSI mode a label that is not a whole number raises at runtime.
    Period labels are normally parsed while the plan is built
    (:mod:`panelforge.functions.labels`); this form serves labels that only
    exist as data.
    """
    cleaned = clean_label_col(c)
    if prefix:
        cleaned = F.when(cleaned.startswith(F.lit(prefix)),
                         F.substring(cleaned, len(prefix) + 1, 1 << 20)).otherwise(cleaned)
    return cleaned.cast("bigint")


def year_end(c: str | Column) -> Column:
    """31 December of an integer year, as DATE."""
    return F.make_date(col_of(c).cast("int"), F.lit(12), F.lit(31))


def value_if(cond: Column, c: str | Column) -> Column:
    """The value where ``cond`` holds and NULL elsewhere (CASE without ELSE)."""
    return F.when(cond, col_of(c))


def safe_ratio(num: str | Column, den: str | Column) -> Column:
    """num / den, NULL when either is NULL or den is zero (never an error)."""
    return F.try_divide(col_of(num), col_of(den))


def pearson(y: str | Column, x: str | Column) -> Column:
    """Pearson correlation over complete pairs; NULL for a constant series.

    Whether a series is constant is read off its smallest and largest value:
    merging partial second moments leaves a tiny remainder instead of zero.
    """
    y, x = col_of(y), col_of(x)
    r = F.try_divide(F.regr_sxy(y, x), F.sqrt(F.regr_sxx(y, x) * F.regr_syy(y, x)))
    return F.when(varies(x, y) & varies(y, x), r)


def varies(x: str | Column, y: str | Column) -> Column:
    """Aggregate: whether ``x`` has two different values among the rows where ``y`` is set too."""
    complete = value_if(col_of(y).isNotNull(), x)
    return F.min(complete) < F.max(complete)


def sign_with_tolerance(c: str | Column, eps: float = 1e-9) -> Column:
    """-1, 0 or 1; values within ``eps`` of zero have sign zero."""
    c = col_of(c)
    return F.when(c.isNull(), F.lit(None)).when(F.abs(c) <= eps, F.lit(0)).otherwise(F.signum(c).cast("int"))
