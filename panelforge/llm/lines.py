"""Boilerplate lines: those that many different texts of a site carry."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Share of a text's characters that must stand in lines of its own for the text to count.
OWN_SHARE = 0.25
#: Lines of fewer characters, such as "And.", repeat by chance and must stand in this share of the texts to go.
SHORT, SHORT_RATIO = 20, 0.1
#: Parts of a host that meet its boilerplate lines in different tasks.
PARTS = 64


def drop_boilerplate_lines(docs: DataFrame, host: str = "source", text: str = "text",
                           max_ratio: float = 0.005, min_texts: int = 3) -> DataFrame:
    """``docs`` without the lines that over ``max_ratio`` of their host's different texts contain.

    Copies of a whole text count once, and a line counts once per text. Lines of
    fewer than ``SHORT`` characters need a share of ``SHORT_RATIO``. Lines in
    fewer than ``min_texts`` different texts are never boilerplate, and blank
    lines aren't judged. Edited copies of a text share most of their lines
    without a template; so texts made up almost only of shared lines don't count
    towards a line, but lose it like all others once enough texts with content of
    their own contain it.

    All columns and rows stay, in their order of columns; ``text`` changes and
    ``lines_dropped`` (BIGINT) is added at the end, or replaced. Rows with a NULL
    host or text are kept unchanged, with 0 lines dropped.

    Only 64-bit hashes of lines are shuffled. A host has at most (lines per text
    / ``max_ratio``) boilerplate lines, so their list stays small for any site. It
    is copied to the host's parts, so no task gets all texts of a large one.
    """
    split = F.split("text", "\n", -1)
    rows = docs.select(F.struct("*").alias("row"), F.col(host).alias("host"), F.col(text).alias("text"))
    texts = rows.where("host IS NOT NULL AND text IS NOT NULL").select("host", F.transform(
        F.filter(F.array_distinct(split), lambda x: F.trim(x) != ""),
        lambda x: F.struct(F.xxhash64(x).alias("line"), F.length(x).alias("n"))).alias("lines")).distinct()
    sizes = texts.groupBy("host").agg(F.count("*").alias("texts"))

    def shared_lines(counted: DataFrame) -> DataFrame:
        ratio = F.when(F.col("line.n") < SHORT, max(max_ratio, SHORT_RATIO)).otherwise(max_ratio)
        return (counted.select("host", F.explode("lines").alias("line"))
                .groupBy("host", "line").agg(F.count("*").alias("with_line")).where(F.col("with_line") >= min_texts)
                .join(sizes, "host").where(F.col("with_line") > ratio * F.col("texts"))
                .groupBy("host").agg(F.collect_list("line.line").alias("shared"))
                .withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(PARTS - 1)))))

    def in_parts(frame: DataFrame, spread: str) -> DataFrame:
        return frame.withColumn("part", F.pmod(F.xxhash64(spread), F.lit(PARTS)).cast("int"))

    length = lambda lines: F.aggregate(lines, F.lit(0), lambda total, x: total + x["n"])
    own = F.filter("lines", lambda x: ~F.array_contains("found", x["line"]))
    with_content = (in_parts(texts, "lines").join(shared_lines(texts), ["host", "part"])
                    .select("host", "lines", F.array_intersect("lines.line", "shared").alias("found"))
                    .where(length(own) >= OWN_SHARE * length(F.col("lines"))))
    cleaned = (in_parts(rows, "text").join(shared_lines(with_content), ["host", "part"], "left")
               .withColumn("found", F.array_intersect(F.transform(split, lambda x: F.xxhash64(x)), "shared"))
               .withColumn("kept", F.when(F.size("found") > 0, F.filter(
                   split, lambda x: ~F.array_contains("found", F.xxhash64(x))))))
    dropped = F.coalesce(F.size(split) - F.when(F.col("kept").isNotNull(), F.size("kept")), F.lit(0)).cast("long")
    new_text = F.coalesce(F.array_join("kept", "\n"), "text")
    names = [c for c in docs.columns if c != "lines_dropped"]
    return cleaned.select(*((new_text if c == text else F.col("row").getField(c)).alias(c) for c in names),
                          dropped.alias("lines_dropped"))
