"""Period-label rules: parsing, cleaning and classification of column names."""

import pytest

from panelforge.functions.labels import (ID, PERIOD, STRAY, LabelError, classify_columns, clean_label,
                                         label_year, parse_year, period_columns)


def test_clean_label_removes_every_underscore():
    assert clean_label("y_2020") == "y2020"
    assert clean_label("_y_20_20_") == "y2020"
    assert clean_label("y 2020") == "y 2020"


@pytest.mark.parametrize("label,year", [("y2020", 2020), ("y_2020", 2020), ("y_20_05", 2005)])
def test_label_year(label, year):
    assert label_year(label) == year


@pytest.mark.parametrize("label", ["note", "y2020-Q1", "Y2020", "y", "y20 20", "2020", "y２０２０"])
def test_not_a_period(label):
    assert label_year(label) is None


def test_bare_years_with_empty_prefix():
    assert label_year("2020", prefix="") == 2020
    assert label_year("_2020", prefix="") == 2020


def test_parse_year_names_dataset_and_label():
    with pytest.raises(LabelError, match="y2020-Q1.*accidents"):
        parse_year("y2020-Q1", "accidents")


def test_classify_columns():
    roles = classify_columns(["freq", "geo", "y2020", "note"], ["freq", "country"])
    assert [(r.column_name, r.role, r.year) for r in roles] == [
        ("freq", ID, None), ("geo", ID, None), ("y2020", PERIOD, 2020), ("note", STRAY, None)]


def test_period_columns_rejects_stray_column():
    with pytest.raises(LabelError, match="note"):
        period_columns(["freq", "country", "y2020", "note"], ["freq", "country"], "marriage_rate")
    assert period_columns(["country", "y_2021"], ["country"]) == [("y_2021", 2021)]
