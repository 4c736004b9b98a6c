"""Row proofs against a Merkle tree built in plain Python, on invented rows."""

import hashlib

from pyspark.sql import functions as F

from panelforge.llm.manifest import folded, path_digest, prove_rows, row_digest

sha = lambda text: hashlib.sha256(text.encode()).hexdigest()


def tree(digests):
    """Root, and for each leaf the digests before and after it on every level."""
    paths, owners = [[] for _ in digests], [[i] for i in range(len(digests))]
    while len(digests) > 1:
        runs = [range(a, min(a + 16, len(digests))) for a in range(0, len(digests), 16)]
        for run in runs:
            for j in run:
                for i in owners[j]:
                    paths[i].append(("".join(digests[run.start:j]), "".join(digests[j + 1:run.stop])))
        owners = [[i for j in run for i in owners[j]] for run in runs]
        digests = [sha("".join(digests[j] for j in run)) for run in runs]
    return digests[0], paths


def test_proofs_equal_a_plain_tree(spark):
    # A tree of three levels, one of exactly 16 leaves, lone leaves, a NULL group, repeated rows and a NULL order.
    rows = [("big", i) for i in range(300)] + [("sixteen", i) for i in range(16)] + [(None, 5), ("é", 1), ("big", 7), ("big", None)]
    rows += [(f"g{i:02}", i) for i in range(20)]
    frame = spark.createDataFrame(rows, "source string, doc_id int").select("*", row_digest(F.col("source"), F.col("doc_id")).alias("digest"), F.lit(1).alias("size"), F.lit(2).alias("path_"))
    found = prove_rows(frame, "source", "doc_id").select(
        "source", "doc_id", "subroot", "root", path_digest(F.col("path")), folded(F.col("digest"), F.col("path")), folded(F.lit("x"), F.col("path"))).collect()
    part = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    groups = sorted({g for g, _ in rows}, key=lambda g: (g is not None, (g or "").encode()))
    members = [sorted((i for g, i in rows if g == group), key=lambda i: (i is not None, i or 0)) for group in groups]
    trees = [tree([sha(part(g) + part(i)) for i in m]) for g, m in zip(groups, members, strict=True)]
    root, above = tree([subroot for subroot, _ in trees])
    wanted = [(g, i, subroot, root, sha("".join(b + a for b, a in path + up)))
              for g, m, (subroot, paths), up in zip(groups, members, trees, above, strict=True) for i, path in zip(m, paths, strict=True)]
    assert sorted(map(str, (tuple(r)[:5] for r in found))) == sorted(map(str, wanted))
    assert all(r[5] == root and r[6] != root for r in found)


def test_an_empty_table_has_no_proofs(spark):
    assert prove_rows(spark.createDataFrame([], "source string, doc_id int, digest string"), "source", "doc_id").count() == 0
    assert spark.range(1).select(row_digest(F.lit(None), F.lit("é"), F.lit(12))).first()[0] == sha("-2:é2:12")
