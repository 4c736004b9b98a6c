"""Period labels of wide extracts.

A wide extract carries one column per year. Statistics offices label them
``y2020`` or ``y_2020`` (and some deliveries ``2020`` or ``_2020``). The rules
here are evaluated on column *names* while the plan is built, so the parsed
year becomes a literal in the plan and no row ever parses a string.
"""

from __future__ import annotations

from dataclasses import dataclass

ID, PERIOD, STRAY = "id", "period", "stray"


class LabelError(ValueError):
    """A column that should be a period label is not one."""


def clean_label(label: str) -> str:
    """Remove every underscore from a label, literally (no pattern)."""
    return label.replace("_", "")


def label_year(label: str, prefix: str = "y") -> int | None:
    """Year of a period label, or None when the label is not a period.

    The label with its underscores removed must be ``prefix`` followed by
    decimal digits only (``y2020``, ``y_2020``).
    """
    cleaned = clean_label(label)
    if not cleaned.startswith(prefix):
        return None
    digits = cleaned[len(prefix):]
    if not digits or not digits.isascii() or not digits.isdigit():
        return None
    return int(digits)


def parse_year(label: str, dataset: str = "", prefix: str = "y") -> int:
    """Strict form of :func:`label_year`: a bad label raises, naming it."""
    year = label_year(label, prefix)
    if year is None:
        where = f" in dataset {dataset!r}" if dataset else ""
        raise LabelError(f"column {label!r}{where} is not a period label "
                         f"({prefix!r} followed by a whole number)")
    return year


@dataclass(frozen=True)
class ColumnRole:
    column_name: str
    role: str
    year: int | None


def classify_columns(columns: list[str], id_columns: list[str], prefix: str = "y",
                     geography: tuple[str, ...] = ("geo", "country")) -> list[ColumnRole]:
    """Classify each column as an id, a period or a stray column.

    Names compare case-sensitively. ``geo`` and ``country`` both count as the
    geography id, so a landed extract and a delivered one classify alike.
    """
    ids = set(id_columns) | set(geography)
    roles = []
    for name in columns:
        if name in ids:
            roles.append(ColumnRole(name, ID, None))
            continue
        year = label_year(name, prefix)
        roles.append(ColumnRole(name, PERIOD if year is not None else STRAY, year))
    return roles


def period_columns(columns: list[str], id_columns: list[str], dataset: str = "",
                   prefix: str = "y") -> list[tuple[str, int]]:
    """(label, year) for every non-id column; a stray column raises, naming it."""
    out = []
    for role in classify_columns(columns, id_columns, prefix):
        if role.role == STRAY:
            parse_year(role.column_name, dataset, prefix)
        if role.role == PERIOD:
            out.append((role.column_name, role.year))
    return out
