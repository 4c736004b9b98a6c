"""Analyses over the marts: correlations, trends, gaps, coverage.

Each analysis is a lazy ``DataFrame -> DataFrame`` function over a mart or a
panel. Per-country statistics are single aggregations (``regr_*``), so each
country's series is reduced by partial aggregation and never collected into
one task. For year-on-year changes every yearly figure stands for its own year
and for the next one, where a second aggregation brings it together with its
calendar successor; a gap in years gives no change, and inputs are read once.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelforge.functions.columns import pearson, safe_ratio, sign_with_tolerance, varies
from panelforge.operators.panel import to_panel, with_gap
from panelforge.plans.reports import union_all

SLOPE_TOLERANCE = 1e-9


def named(df: DataFrame, entity: str = "country") -> DataFrame:
    """Rows whose entity is not NULL."""
    return df.where(F.col(entity).isNotNull())


def both_present(a: str, b: str):
    return F.col(a).isNotNull() & F.col(b).isNotNull()


def correlation(df: DataFrame, y: str, pairs: Mapping[str, str], entity: str = "country") -> DataFrame:
    """Per entity: pair count and Pearson r of ``y`` against each column.

    ``pairs`` maps an output suffix to a column (``{"marriage": "marriage_rate"}``
    gives ``n_marriage`` and ``r_marriage``). r is NULL for fewer than two
    pairs or a constant series.
    """
    aggs = []
    for suffix, x in pairs.items():
        aggs += [F.regr_count(F.col(y), F.col(x)).cast("bigint").alias(f"n_{suffix}"),
                 pearson(F.col(y), F.col(x)).alias(f"r_{suffix}")]
    return named(df, entity).groupBy(entity).agg(*aggs)


def slope(y, x="year"):
    """Least-squares slope of y on x; NULL with fewer than two distinct x."""
    y = F.col(y) if isinstance(y, str) else y
    x = F.col(x) if isinstance(x, str) else x
    return F.when(varies(x, y), F.regr_slope(y, x))


def marriage_age_gap_trend(relationships: DataFrame) -> DataFrame:
    """Per country: slopes of the female age, male age and absolute age gap."""
    gap = F.abs(F.col("age_at_marriage_m") - F.col("age_at_marriage_f"))
    out = named(relationships).groupBy("country").agg(
        slope("age_at_marriage_f").alias("slope_f"),
        slope("age_at_marriage_m").alias("slope_m"),
        slope(gap).alias("slope_gap"))
    narrowing = F.when(F.col("slope_gap").isNull(), F.lit(None).cast("boolean")) \
                 .otherwise(F.col("slope_gap") < -SLOPE_TOLERANCE)
    return out.withColumn("narrowing", narrowing)


def yearly_trend(df: DataFrame, value, mean_name: str, entity: str = "country",
                 exclude: Sequence[str] = (), by: Sequence[str] = ()) -> DataFrame:
    """Per year (and per ``by`` group): reporting entities, unweighted mean,
    change on year - 1.

    Rows count when the entity is not NULL, not in ``exclude`` (exact codes)
    and ``value`` is present. ``change`` is NULL when year - 1 has no row.
    """
    value = F.col(value) if isinstance(value, str) else value
    by = list(by)
    rows = named(df, entity).select(*by, entity, "year", value.alias("_v")).where(F.col("_v").isNotNull())
    if exclude:
        rows = rows.where(~F.col(entity).isin(list(exclude)))
    per_year = rows.groupBy(*by, "year").agg(
        F.countDistinct(entity).cast("bigint").alias("countries"),
        F.avg("_v").alias(mean_name))
    both = with_previous(per_year, by, ["countries", mean_name], mean_name)
    return both.select(*by, "year", "countries", mean_name, (F.col(mean_name) - F.col("previous")).alias("change"))


def with_previous(per_year: DataFrame, by: Sequence[str], columns: Sequence[str], value: str) -> DataFrame:
    """Add ``previous``, the ``value`` of the year before, to one row per ``by`` and ``year``."""
    own = F.struct(F.col("year"), *[F.col(c) for c in columns], F.lit(None).cast("double").alias("previous"))
    following = F.struct((F.col("year") + 1).alias("year"), *[F.lit(None).cast(per_year.schema[c].dataType).alias(c) for c in columns],
                         F.col(value).alias("previous"))
    return (per_year.select(*by, F.inline(F.array(own, following))).groupBy(*by, "year")
            .agg(*[F.max(c).alias(c) for c in [*columns, "previous"]]).where(F.col(value).isNotNull()))


def labour_gaps(hours: DataFrame, accidents: DataFrame, employed: DataFrame) -> DataFrame:
    """Per country and year: m - f and m / f for hours, accidents and employment."""
    spine = named(hours).select("country", "year", "hours_worked_m", "hours_worked_f")
    joined = spine.join(accidents.select("country", "year", "accidents_m", "accidents_f"), ["country", "year"], "left") \
                  .join(employed.select("country", "year", "employed_m", "employed_f"), ["country", "year"], "left")
    cols = []
    for short, stem in (("hours", "hours_worked"), ("accidents", "accidents"), ("employed", "employed")):
        m, f = F.col(f"{stem}_m"), F.col(f"{stem}_f")
        cols += [(m - f).alias(f"{short}_diff"), safe_ratio(m, f).alias(f"{short}_ratio")]
    return joined.select("country", "year", *cols)


GAPS = (("hours", "hours_worked"), ("accidents", "accidents"), ("employed", "employed"))


def gap_co_movement(gender_gap: DataFrame) -> DataFrame:
    """Per country and gap: slopes of the m - f gap and of the pay gap over
    their shared years, and whether their signs agree."""
    stack = F.stack(F.lit(len(GAPS)), *[x for name, stem in GAPS for x in
                                        (F.lit(name), F.col(f"{stem}_m") - F.col(f"{stem}_f"))])
    long = named(gender_gap).select("country", "year", "gender_pay_gap", stack.alias("gap", "diff")) \
                            .where(both_present("gender_pay_gap", "diff"))
    out = long.groupBy("country", "gap").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_rows"),
        slope("diff").alias("gap_slope"),
        slope("gender_pay_gap").alias("pay_gap_slope"))
    s1, s2 = sign_with_tolerance("gap_slope", SLOPE_TOLERANCE), sign_with_tolerance("pay_gap_slope", SLOPE_TOLERANCE)
    same = F.when(F.col("gap_slope").isNull() | F.col("pay_gap_slope").isNull(), F.lit(None).cast("boolean")) \
            .otherwise(s1 == s2)
    return out.withColumn("same_direction", same)


def largest_fall(panel: DataFrame, value: str, entity: str = "country") -> DataFrame:
    """Per entity: the largest fall of ``value`` between consecutive calendar
    years (the later year; the earliest on ties). Entities without a positive
    fall give no row. Several rows of one year are averaged first."""
    per_year = named(panel, entity).groupBy(entity, "year").agg(F.avg(value).alias("_v"))
    falls = with_previous(per_year, [entity], ["_v"], "_v") \
                    .select(entity, "year", (F.col("previous") - F.col("_v")).alias("fall")) \
                    .where(F.col("fall") > 0)
    best = falls.groupBy(entity).agg(F.max(F.struct(F.col("fall"), (-F.col("year")).alias("neg_year"))).alias("b"))
    return best.select(entity, (-F.col("b.neg_year")).cast("bigint").alias("year"), F.col("b.fall").alias("fall"))


def divorce_marriage_ratio(relationships: DataFrame) -> DataFrame:
    """Per year over countries reporting both rates: means and their ratio."""
    rows = named(relationships).where(both_present("marriage_rate", "divorce_rate"))
    out = rows.groupBy("year").agg(
        F.countDistinct("country").cast("bigint").alias("countries"),
        F.avg("marriage_rate").alias("mean_marriage"),
        F.avg("divorce_rate").alias("mean_divorce"))
    return out.withColumn("ratio", safe_ratio("mean_divorce", "mean_marriage"))


def restated_mean(long: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """Mean of the different values per key, so that delivering a figure again changes nothing."""
    return long.select(*keys, value).distinct().groupBy(*keys).agg(F.avg(value).alias(value))


def accident_rate_gap(accidents: DataFrame, employed: DataFrame) -> DataFrame:
    """Per country and year: accidents per employed of men and of women, and their gap.

    Both inputs are long observations by ``sex``, of one unit each. A rate is
    NULL when a figure is missing or nobody is employed.
    """
    keys = ["country", "year", "sex"]
    rates = (restated_mean(named(accidents), keys, "accidents").join(restated_mean(named(employed), keys, "employed"), keys)
             .withColumn("rate", safe_ratio("accidents", "employed")).where(F.col("rate").isNotNull()))
    panel = to_panel(rates, ["country", "year"], "sex", {"M": "accident_rate_m", "F": "accident_rate_f"}, "rate")
    return with_gap(panel, "accident_rate_m", "accident_rate_f", "accident_rate_gap")


def divorce_ratio_recovery(marriages: DataFrame, divorces: DataFrame, since: int = 2020) -> DataFrame:
    """Per country and year from ``since`` on: is the divorce-to-marriage ratio back on its earlier trend?

    The trend is the least-squares line over the years before; a ratio is on it
    when it lies no further off than the furthest of those years. Countries with
    fewer than three such years give no row.
    """
    keys = ["country", "year"]
    ratios = (restated_mean(named(marriages), keys, "marriage_rate").join(restated_mean(named(divorces), keys, "divorce_rate"), keys)
              .withColumn("ratio", safe_ratio("divorce_rate", "marriage_rate")).where(F.col("ratio").isNotNull()))
    country = Window.partitionBy("country")
    earlier = lambda c: F.when(F.col("year") < since, c)
    # Years are counted from the break, which keeps the sums of squares small.
    x = F.col("year") - since
    line = F.regr_intercept(earlier(F.col("ratio")), x).over(country) + F.regr_slope(earlier(F.col("ratio")), x).over(country) * x
    off = F.abs(F.col("ratio") - F.col("expected"))
    return (ratios.withColumn("known", F.count(earlier(F.col("ratio"))).over(country)).withColumn("expected", line)
            .withColumn("furthest", F.max(earlier(off)).over(country))
            .where((F.col("known") >= 3) & (F.col("year") >= since))
            .select(*keys, "ratio", "expected", (off <= F.col("furthest") + SLOPE_TOLERANCE).alias("on_trend")))


def gap_convergence(gaps: Mapping[str, tuple[DataFrame, Column]]) -> DataFrame:
    """Per gap: countries whose gap has a trend, and how many of them narrow and widen.

    ``gaps`` maps a name to a panel and the signed gap in it; its size counts.
    """
    parts = []
    for name, (panel, gap) in gaps.items():
        trend = named(panel).select("country", "year", F.abs(gap).alias("gap")).groupBy("country").agg(slope("gap").alias("s"))
        parts.append(trend.agg(F.count("s").alias("countries"), F.count_if(F.col("s") < -SLOPE_TOLERANCE).alias("narrowing"),
                               F.count_if(F.col("s") > SLOPE_TOLERANCE).alias("widening"))
                     .select(F.lit(name).alias("gap"), "*"))
    return union_all(parts)


def coverage_by_year(mart_df: DataFrame, mart_name: str, measures: Sequence[str],
                     entity: str = "country") -> DataFrame:
    """Per year and measure: distinct named entities with a value (0 if none)."""
    stack = F.stack(F.lit(len(measures)), *[x for m in measures for x in (F.lit(m), F.col(m).isNotNull())])
    long = mart_df.select(entity, "year", stack.alias("measure", "has"))
    counted = F.when(F.col("has") & F.col(entity).isNotNull(), F.col(entity))
    return long.groupBy("year", "measure").agg(F.countDistinct(counted).cast("bigint").alias("countries")) \
               .select(F.lit(mart_name).alias("mart"), "year", "measure", "countries")
