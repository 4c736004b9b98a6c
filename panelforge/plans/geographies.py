"""Geography codes of delivered extracts: finding and repairing mistyped ones.

A well-formed code is two capital letters, alone or followed by two digits or
by five digits or capital letters. A label that isn't stands for the code it
becomes without white space around it and in capitals, or else for the only
known code that is one character away from it.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelforge.operators.reshape import GEOGRAPHY_HEADERS
from panelforge.plans.reports import union_all

WELL_FORMED = r"\A[A-Z]{2}([0-9]{2}|[0-9A-Z]{5})?\z"
LONGEST_CODE = 7
WHITE_SPACE_AROUND = r"\A\p{IsWhite_Space}+|\p{IsWhite_Space}+\z"
LETTERS = "abcdefghijklmnopqrstuvwxyz"


def geography_header(df: DataFrame) -> str:
    """Name of the extract's geography column, as delivered."""
    return next(c for c in df.columns if c == "country" or c in GEOGRAPHY_HEADERS)


def well_formed(code: Column) -> Column:
    return F.coalesce(code.rlike(WELL_FORMED), F.lit(False))


def tidied(label: Column) -> Column:
    """The label without Unicode white space around it, ``a`` to ``z`` as capitals."""
    return F.translate(F.regexp_replace(label, WHITE_SPACE_AROUND, ""), LETTERS, LETTERS.upper())


def shortened(text: Column) -> Column:
    """The text itself and every text that lacks one of its characters.

    Two texts that are one character apart always share one of these.
    """
    without = F.transform(F.sequence(F.lit(1), F.length(text)),
                          lambda i: F.concat(F.substring(text, F.lit(1), i - 1), F.substring(text, i + 1, F.length(text))))
    return F.array_distinct(F.concat(F.array(text), F.when(F.length(text) > 0, without).otherwise(F.array().cast("array<string>"))))


def code_repairs(extracts: Mapping[str, DataFrame]) -> DataFrame:
    """``label, code, n_rows`` for every geography label of the extracts that isn't well-formed.

    ``code`` is NULL where no known code, or more than one, is a character
    away; known are the well-formed codes of all extracts together. Labels and
    codes meet on the texts they share once a character is left out, so no
    label is compared with all codes.
    """
    labels = (union_all([df.select(F.col(f"`{geography_header(df)}`").alias("label")) for df in extracts.values()])
              .where(F.col("label").isNotNull()).groupBy("label").agg(F.count(F.lit(1)).alias("n_rows")))
    known = labels.where(well_formed(F.col("label"))).select(F.col("label").alias("known"))
    faulty = labels.where(~well_formed(F.col("label"))).withColumn("tidy", tidied(F.col("label")))
    near = (faulty.where(~well_formed(F.col("tidy")) & (F.length("tidy") <= LONGEST_CODE + 1))
            .select("label", "tidy", F.explode(shortened(F.col("tidy"))).alias("part"))
            .join(known.select("known", F.explode(shortened(F.col("known"))).alias("part")), "part")
            .where(F.levenshtein("tidy", "known") == 1)
            .groupBy("label").agg(F.min("known").alias("first"), F.max("known").alias("last")))
    code = F.when(well_formed(F.col("tidy")), F.col("tidy")).when(F.col("first") == F.col("last"), F.col("first"))
    return faulty.join(near, "label", "left").select("label", code.alias("code"), "n_rows")


def with_repaired_codes(df: DataFrame, repairs: DataFrame) -> DataFrame:
    """The extract with repaired geography codes; rows, columns and labels without a code stay as they are.

    Only rows whose label isn't well-formed are joined with the repairs.
    """
    header = geography_header(df)
    right = well_formed(F.col(f"`{header}`"))
    codes = repairs.where(F.col("code").isNotNull()).select(F.col("label").alias("_label"), F.col("code").alias("_code"))
    columns = [F.coalesce("_code", f"`{c}`").alias(c) if c == header else F.col(f"`{c}`") for c in df.columns]
    joined = df.where(~right).join(codes, F.col(f"`{header}`") == F.col("_label"), "left")
    return df.where(right).unionByName(joined.select(*columns))
