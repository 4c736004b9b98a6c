"""Shared plumbing for jobs that run over a folder of delivered extracts."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from panelforge.operators.checks import require_all_non_empty
from panelforge.plans.datasets import DATASETS, MARTS, NAMESPACES, only
from panelforge.plans.models import load, mart, stage
from panelforge.sources.extracts import read_extract
from panelforge.sources.lake import PACKAGE_DIR, storage_root, warehouse_dir
from panelforge.sources.tables import ensure_namespaces
from panelforge.sources.versions import Lake


def extract(spark: SparkSession, source: str, name: str) -> DataFrame:
    return read_extract(spark, source, name)


def extracts(spark: SparkSession, source: str, names: Iterable[str]) -> dict[str, DataFrame]:
    return {n: extract(spark, source, n) for n in names}


def loaded(spark: SparkSession, source: str, name: str, **codes: object) -> DataFrame:
    """The long observations of one dataset, straight from its extract; ``codes`` narrow its filters."""
    return load(extract(spark, source, name), only(DATASETS[name], **codes))


def staged(spark: SparkSession, source: str, name: str) -> DataFrame:
    """The staging panel of one dataset, straight from its extract."""
    return stage(loaded(spark, source, name), DATASETS[name])


def staged_many(spark: SparkSession, source: str, names: Iterable[str]) -> dict[str, DataFrame]:
    """Staging panels of several datasets; their extracts are checked for
    emptiness together, in one job, before any panel is planned."""
    raws = require_all_non_empty(extracts(spark, source, names))
    return {n: stage(load(raw, DATASETS[n], check_empty=False), DATASETS[n]) for n, raw in raws.items()}


def mart_of(spark: SparkSession, source: str, name: str, *, dated: bool = False,
            ordered: bool | None = None) -> DataFrame:
    """A replace-mode mart computed from the extracts in one lazy plan."""
    return mart(staged_many(spark, source, MARTS[name]), name, dated=dated, ordered=ordered)


def namespaces(spark: SparkSession) -> None:
    """Make sure the load, staging and analytics namespaces exist."""
    ensure_namespaces(spark, NAMESPACES, warehouse_dir(spark))


def home_lake(spark: SparkSession) -> Lake:
    """The lake where deliveries land, the same for every run; each replaces the tables of the one before."""
    return Lake(f"{storage_root(spark)}/{PACKAGE_DIR}/lake")
