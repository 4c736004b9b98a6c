"""Find credentials in texts through an inverted index of trigrams.

From each rule's regular expression follows a Boolean query: strings that any
match must contain, as trigrams. The trigrams that rules ask for are indexed
(trigram -> documents), postings are intersected per rule, and only the
documents left are searched with the expression. Rules without a mandatory
trigram search every document.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelforge.llm.common import let

#: Alternatives followed while literal parts of an expression are joined.
MAX_ALTERNATIVES = 64
#: Matches in a text whose places are added up together.
MATCHES_AT_ONCE = 256


@dataclass(frozen=True)
class Rule:
    """A kind of secret: leftmost, non-overlapping matches whose ``group`` has ``min_length`` characters."""

    name: str
    pattern: str
    group: int = 0
    min_length: int = 1
    any_case: bool = False

    @property
    def regex(self) -> str:
        return f"(?i){self.pattern}" if self.any_case else self.pattern


RULES = (
    Rule("assign", r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6, True),
    Rule("access", r"AKIA[A-Z0-9]+", 0, 20),
    # A whole run of hexadecimal digits is one match, so its length can stand in the expression.
    Rule("hex", r"[0-9a-f]{24,}"),
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]{10,}\.eyJ[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]+"),
    Rule("url_login", r"://[^\s/:@]+:[^\s/:@]+@"),
)


def trigram_query(pattern: str) -> list[list[frozenset[str]]]:
    """Boolean query that every match of ``pattern`` satisfies, in lower case.

    A list of conditions that must all hold; each is a list of alternatives, of
    which one must have all its trigrams in the text. Empty: no trigram is mandatory.
    """
    def strings(parts) -> set[str] | None:
        """All strings that the parts can match, or None if they are many or unbounded."""
        found = {""}
        for part in parts:
            more = strings_of(part)
            if more is None or len(found) * len(more) > MAX_ALTERNATIVES:
                return None
            found = {a + b for a in found for b in more}
        return found

    def strings_of(part) -> set[str] | None:
        kind, value = str(part[0]), part[1]
        if kind == "LITERAL":
            return {chr(value).lower()}
        if kind == "SUBPATTERN":
            return strings(value[-1])
        if kind == "BRANCH":
            each = [strings(branch) for branch in value[1]]
            return None if None in each else set().union(*each)
        if kind == "MAX_REPEAT" and value[:2] == (0, 1):
            once = strings(value[2])
            return None if once is None else once | {""}
        return None

    runs, conditions = [{""}], []
    for part in re._parser.parse(pattern):
        more = strings_of(part)
        if more is None or len(more) * len(runs[-1]) > MAX_ALTERNATIVES:
            runs.append({""} if more is None else more)
        else:
            runs[-1] = {a + b for a in runs[-1] for b in more}
    for run in runs:
        if min(map(len, run)) >= 3:
            conditions.append([frozenset(s[i:i + 3] for i in range(len(s) - 2)) for s in sorted(run)])
    return conditions


def spans(text: Column, rule: Rule) -> Column:
    """Matches of a rule as an array of (start, stop), in code points."""
    found = F.regexp_extract_all(text, F.lit(rule.regex), F.lit(0))
    tested = F.regexp_extract_all(text, F.lit(rule.regex), F.lit(rule.group))
    # The text between matches tells where each one starts.
    steps = F.zip_with(F.zip_with(F.split(text, rule.regex, -1), found, lambda gap, match: F.struct(
        F.length(gap).alias("gap"), F.length(match).alias("match"))), tested, lambda step, value: F.struct(
            step["gap"].alias("gap"), step["match"].alias("match"), F.length(value).alias("value")))
    none = F.array().cast("array<struct<start:int,stop:int>>")

    def step(done: Column, at: Column) -> Column:
        start = done["end"] + at["gap"]
        stop = start + at["match"]
        span = F.array(F.struct(start.alias("start"), stop.alias("stop")))
        return F.struct(F.coalesce(stop, start).alias("end"), F.when(
            at["value"] >= rule.min_length, F.concat(done["spans"], span)).otherwise(done["spans"]).alias("spans"))

    def stretch(done: Column, steps: Column) -> Column:
        # Every step copies the spans before it, so they are gathered a stretch at a time.
        own = F.aggregate(steps, F.struct(done["end"].alias("end"), none.alias("spans")), step)
        return let(own, lambda own: F.struct(own["end"].alias("end"), F.concat(done["spans"], own["spans"]).alias("spans")))

    start = F.struct(F.lit(0).alias("end"), none.alias("spans"))
    stretches = let(steps, lambda steps: F.transform(
        F.sequence(F.lit(1), F.size(steps), F.lit(MATCHES_AT_ONCE)), lambda at: F.slice(steps, at, MATCHES_AT_ONCE)))
    return F.when(F.rlike(text, F.lit(rule.regex)), F.aggregate(stretches, start, stretch, lambda d: d["spans"])).otherwise(none)


def trigram_index(docs: DataFrame, trigrams: list[str]) -> DataFrame:
    """Postings ``trigram, doc_id``: the documents whose lower-cased text has each of ``trigrams``."""
    wanted = F.array(*map(F.lit, trigrams))
    found = let(F.lower("text"), lambda text: F.filter(wanted, lambda t: F.contains(text, t)))
    return docs.select("doc_id", F.explode(found).alias("trigram"))


def find_secrets(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Secrets of every document: ``doc_id`` and ``secrets``, an array of (start, rank, kind, stop).

    ``start`` and ``stop`` (exclusive) count code points of the whole text;
    ``rank`` is the rule's place in ``rules``. Secrets are ordered by start, then
    rank. A NULL or empty text has none. Rows that repeat a ``doc_id``, or lack
    one, are searched on their own. Other columns are ignored.
    """
    queries = {r.name: trigram_query(r.pattern) for r in rules}
    indexed = {name: query for name, query in queries.items() if query}
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    searched = F.array(*(F.lit(name) for name in queries if name not in indexed)).cast("array<string>")
    if indexed:
        has = lambda trigrams: F.size(F.array_intersect("trigrams", F.array(*map(F.lit, sorted(trigrams))))) == len(trigrams)
        holds = {name: _all([_any([has(t) for t in options]) for options in query]) for name, query in indexed.items()}
        postings = trigram_index(rows, sorted({t for q in indexed.values() for c in q for o in c for t in o}))
        candidates = (postings.groupBy("doc_id").agg(F.collect_set("trigram").alias("trigrams"))
                      .select(F.col("doc_id").alias("candidate"), F.array_compact(F.array(
                          *(F.when(condition, F.lit(name)) for name, condition in holds.items()))).alias("rules"))
                      .where(F.size("rules") > 0))
        rows = rows.join(candidates, F.col("doc_id").eqNullSafe(F.col("candidate")), "left")
        searched = F.concat(searched, F.coalesce("rules", F.array().cast("array<string>")))

    def named(rank: int, rule: Rule) -> Column:
        found = F.when(F.array_contains("searched", rule.name), spans(F.col("text"), rule))
        return F.coalesce(F.transform(found, lambda s: F.struct(
            s["start"].alias("start"), F.lit(rank).alias("rank"), F.lit(rule.name).alias("kind"),
            s["stop"].alias("stop"))), empty)

    empty = F.array().cast("array<struct<start:int,rank:int,kind:string,stop:int>>")
    found = F.concat(*(named(rank, rule) for rank, rule in enumerate(rules)))
    return rows.withColumn("searched", searched).select("doc_id", F.array_sort(found).alias("secrets"))


def _all(conditions: list[Column]) -> Column:
    result = conditions[0]
    for c in conditions[1:]:
        result = result & c
    return result


def _any(conditions: list[Column]) -> Column:
    result = conditions[0]
    for c in conditions[1:]:
        result = result | c
    return result
