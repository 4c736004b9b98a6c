"""Reports that check extracts and panels before and after loading.

Column-level reports (labels, roles, parsed years) are built from each
extract's schema, which Spark reads from the file footers. Row-level reports
are one aggregation per dataset: every count is a conditional aggregate over a
single scan, reduced by partial aggregation before any shuffle.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelforge.functions.columns import clean_label_col, parse_year_col
from panelforge.functions.labels import classify_columns, period_columns
from panelforge.operators.checks import code_matches, key_audit
from panelforge.operators.reshape import rename_geography
from panelforge.plans.datasets import DatasetSpec


def _filter_condition(spec: DatasetSpec):
    cond = F.lit(True)
    for name, wanted in spec.filters.items():
        c = F.col(name).isin(list(wanted)) if isinstance(wanted, (list, tuple)) else F.col(name) == F.lit(wanted)
        cond = cond & c
    return cond


def column_roles(spark: SparkSession, extracts: Mapping[str, DataFrame],
                 specs: Mapping[str, DatasetSpec], prefix: str = "y") -> DataFrame:
    """One row per dataset and column: role (id, period, stray) and year."""
    rows = []
    for name, df in extracts.items():
        for role in classify_columns(df.columns, list(specs[name].id_columns), prefix):
            rows.append((name, role.column_name, role.role, role.year))
    return spark.createDataFrame(rows, "dataset string, column_name string, role string, year bigint")


def period_years(spark: SparkSession, extracts: Mapping[str, DataFrame],
                 specs: Mapping[str, DatasetSpec], prefix: str = "y") -> DataFrame:
    """One row per dataset and period label with its year.

    Every non-id column must be a period label: a label that is not the
    prefix and a whole number raises while the job is built, naming the
    dataset and the label; nothing is set to NULL. The year itself is
    computed by Spark from the label text.
    """
    rows = []
    for name, df in extracts.items():
        columns = rename_geography(df).columns
        ids = [c for c in columns if c in specs[name].id_columns]
        for label, _ in period_columns(columns, ids, name, prefix):
            rows.append((name, label))
    labels = spark.createDataFrame(rows, "dataset string, label string")
    return labels.select("dataset", "label", parse_year_col("label", prefix).alias("year"))


def cleaned_labels(spark: SparkSession, df: DataFrame, exclude: Sequence[str]) -> DataFrame:
    """Each period label of ``df`` and the label with every underscore removed."""
    labels = spark.createDataFrame([(c,) for c in df.columns if c not in set(exclude)], "label string")
    return labels.select("label", clean_label_col("label").alias("cleaned"))


def relied_codes(spec: DatasetSpec) -> list[tuple[str, str]]:
    """(column, code) pairs a load model filters or pivots on, in spec order."""
    out: list[tuple[str, str]] = []
    for col, wanted in spec.filters.items():
        for code in (wanted if isinstance(wanted, (list, tuple)) else [wanted]):
            out.append((col, code))
    if spec.pivot is not None:
        for code in spec.pivot.mapping:
            out.append((spec.pivot.by, code))
    seen, unique = set(), []
    for pair in out:
        if pair not in seen:
            seen.add(pair)
            unique.append(pair)
    return unique


def code_coverage(raw: DataFrame, name: str, spec: DatasetSpec) -> DataFrame | None:
    """Raw rows matching each relied-on code exactly; None when it relies on none."""
    pairs = relied_codes(spec)
    if not pairs:
        return None
    by_col: dict[str, list[str]] = {}
    for col, code in pairs:
        by_col.setdefault(col, []).append(code)
    parts = [code_matches(raw, col, codes) for col, codes in by_col.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select(F.lit(name).alias("dataset"), "column", "code", "matching_rows")


def drop_report(raw: DataFrame, name: str, spec: DatasetSpec, prefix: str = "y") -> DataFrame:
    """Rows in, rows kept by the filters, and NULL and NaN cells among them."""
    raw = rename_geography(raw)
    ids = [c for c in raw.columns if c in spec.id_columns]
    labels = [label for label, _ in period_columns(raw.columns, ids, name, prefix)]
    kept = _filter_condition(spec)
    # Per-row counts of NULL and NaN cells, each one SQL expression over the period columns.
    n_null = F.expr(" + ".join(f"CAST(`{c}` IS NULL AS INT)" for c in labels) or "0")
    n_nan = F.expr(" + ".join(f"CAST(isnan(`{c}`) AS INT)" for c in labels) or "0")
    agg = raw.agg(
        F.count(F.lit(1)).alias("rows_in"),
        F.count(F.when(kept, 1)).alias("rows_kept"),
        F.coalesce(F.sum(F.when(kept, n_null)), F.lit(0)).alias("null_cells"),
        F.coalesce(F.sum(F.when(kept, n_nan)), F.lit(0)).alias("nan_cells"))
    cells = F.col("rows_kept") * F.lit(len(labels))
    return agg.select(
        F.lit(name).alias("dataset"), F.col("rows_in").cast("bigint"), F.col("rows_kept").cast("bigint"),
        cells.cast("bigint").alias("cells"), F.col("null_cells").cast("bigint"),
        F.col("nan_cells").cast("bigint"),
        (cells - F.col("null_cells") - F.col("nan_cells")).cast("bigint").alias("rows_out"))


def panel_audit(panels: Mapping[str, DataFrame]) -> DataFrame:
    """One key audit row per staging panel."""
    parts = [key_audit(p).select(F.lit(n).alias("panel"), "*") for n, p in panels.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def union_all(frames: Sequence[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out

