"""Mistyped geography codes. All codes are made up for the tests."""

import re
from collections import Counter

from panelforge.jobs import refresh
from panelforge.plans.datasets import DATASETS
from panelforge.plans.geographies import code_repairs, with_repaired_codes
from panelforge.sources.versions import Lake


def formed(code):
    return re.fullmatch("[A-Z]{2}([0-9]{2}|[0-9A-Z]{5})?", code) is not None


def one_apart(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1:] == short for i in range(len(long)))


def repaired(labels):
    """Code of every faulty label, found by comparing it with all known codes."""
    known, found = {x for x in labels if formed(x)}, {}
    for label in set(labels) - known:
        tidy = re.sub("[a-z]", lambda m: m[0].upper(), label.strip())
        near = [k for k in known if one_apart(tidy, k)]
        found[label] = tidy if formed(tidy) else near[0] if len(near) == 1 else None
    return found


def test_labels_by_hand(spark):
    labels = ["QM", "QN", "XL00001", "XL00002", "QM11", " qm ", "zz", "XL0001", "XL000011", "XL0000Ø", "XLX00001", "XLX0001", "Q", "", "　",
              "Q\U0001F600", "QM1", "QM\n", "QM111", "ßM", "L00002", "x" * 600, "XL 00001", None, "Qı", "qm11", "qm11"]
    df = spark.createDataFrame([(x, i) for i, x in enumerate(labels)], "geo string, y2020 int")
    found = {r.label: (r.code, r.n_rows) for r in code_repairs({"a": df, "b": df.limit(0)}).collect()}
    given = [x for x in labels if x is not None]
    counts = Counter(given)
    assert found == {x: (code, counts[x]) for x, code in repaired(given).items()}
    assert found["zz"] == ("ZZ", 1) and found["L00002"] == ("XL00002", 1) and found["XL0001"] == (None, 1) and found["XL0000Ø"] == (None, 1) and found["qm11"] == ("QM11", 2)
    after = {r.y2020: r.geo for r in with_repaired_codes(df, code_repairs({"a": df})).collect()}
    assert after == {i: (found[x][0] or x) if x in found else x for i, x in enumerate(labels)}


def test_extracts_are_stored_with_repaired_codes(spark, odd, monkeypatch, scratch):
    monkeypatch.setattr(refresh, "new_lake", lambda *_: Lake(f"{scratch}/lake"))
    report = {r.label: r.code for r in refresh.conform_geographies(spark, odd).collect()}
    before = {n: spark.read.parquet(f"{odd}/{n}.parquet") for n in DATASETS}
    assert report == repaired([r.geo for df in before.values() for r in df.select("geo").distinct().collect() if r.geo is not None])
    for name, df in before.items():
        after = Lake(f"{scratch}/lake").read(spark, f"conformed/{name}")
        assert after.columns == df.columns
        expected = Counter(str(tuple(report.get(v) or v if c == "geo" else v for c, v in r.asDict().items())) for r in df.collect())
        assert Counter(str(tuple(r)) for r in after.collect()) == expected
