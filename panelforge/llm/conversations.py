"""Repair the structure of conversations with the cheapest edits.

A repaired conversation is empty, or an optional system turn and then turns of
user and assistant that alternate and end with the assistant. Turns are kept,
given another role, deleted or inserted; of the cheapest ways the one whose
edits come first in ASCII order is taken.

The least cost from every state to the end is found backwards over the turns.
It is stored only at the ends of blocks, about as long as there are blocks, and
found again inside a block when the edits are read off on the way forward. So a
conversation of n turns needs memory for some sqrt(n) of them at a time.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import cache
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StringType, StructField, StructType

from panelforge.llm.common import checkpointed, numbered

DELETE, REROLE, INSERT, TRUNCATED = 4, 3, 3, 3
#: What came last, by initial (nothing, system, user, assistant), and which initials may follow it.
STATES = ("", "s", "u", "a")
FOLLOWING = {"": "su", "s": "u", "u": "a", "a": "u"}
#: Turns inserted at the end, by what came last.
ENDINGS = ("", "II", "I", "")
#: Turns in a block of a short conversation.
LEAST_BLOCK = 1024
#: Neighbouring initials that are in order.
IN_ORDER = ("su", "ua", "au")

Costs = tuple[int, ...]
AT_END: Costs = tuple(INSERT * len(letters) for letters in ENDINGS)


def edits(turn: str, state: int) -> list[tuple[str, int, int]]:
    """Ways to treat a turn after ``state``: letters in ASCII order, cost, and the state that follows.

    ``turn`` is its role's initial, in upper case if its text is truncated, or ``x`` if it must go.
    A turn may be inserted before it; further ones, or one before a deletion, are never better.
    """
    found = [("D", DELETE, state)]
    if turn != "x":
        after_insert = "a" if STATES[state] == "u" else "u"
        for inserted, last in (("", STATES[state]), ("I", after_insert)):
            for role in FOLLOWING[last]:
                cost = INSERT * len(inserted) + TRUNCATED * turn.isupper()
                if role == turn.lower():
                    found.append((inserted + "K", cost, STATES.index(role)))
                elif role != "s":
                    found.append((inserted + "R", cost + REROLE, STATES.index(role)))
    return sorted(found)


def costs_before(turn: str, after: Costs) -> Costs:
    """Least cost to the end from every state before a turn, given those after it; the smallest is 0."""
    costs = [min(cost + after[then] for _, cost, then in edits(turn, state)) for state in range(len(STATES))]
    return tuple(c - min(costs) for c in costs)


def best_edit(turn: str, state: int, after: Costs) -> tuple[str, int, int]:
    """The first of the cheapest ways to treat a turn."""
    return min(edits(turn, state), key=lambda e: (e[1] + after[e[2]], e[0]))


def checked_turns(turns: DataFrame) -> DataFrame:
    """Turns in order without their text: ``group`` (conv_id), ``turn, role, key, rank, size`` and ``fault``.

    ``key`` is a 64-bit hash of the text. The first fault of ``blank``,
    ``duplicate`` (role and text came before in the conversation) and
    ``truncated`` (the last character ends no sentence) counts.
    """
    text = F.coalesce("text", F.lit(" "))
    last = F.substring(F.rtrim(text, F.lit(" \t\n\x0b\x0c\r")), -1, 1)
    rows = numbered(turns.select(
        F.struct("conv_id").alias("group"), "turn", F.coalesce("role", F.lit(" ")).alias("role"), F.xxhash64(text).alias("key"), F.substring(text, 1, 32).alias("head"),
        F.when(last == "", "blank").when(~last.isin(".", "!", "?"), "truncated").alias("fault")), ["turn", "role", "head", "key"]).drop("head")
    # Of equal turns only the first one's place is kept, and places are unique: no join meets a frequent text.
    first = rows.groupBy("group", "role", "key").agg(F.min("rank").alias("rank")).select("group", "rank", F.lit(True).alias("new"))
    return rows.join(first, ["group", "rank"], "left").withColumn("fault", F.when(
        F.col("fault").eqNullSafe("blank") | F.col("new"), F.col("fault")).otherwise("duplicate")).drop("new")


def blocks_of_turns(checked: DataFrame) -> DataFrame:
    """``group, block, last`` with the block's turns in order, and a letter for each: see :func:`edits`."""
    length = F.greatest(F.lit(LEAST_BLOCK), F.ceil(F.sqrt("size")))
    initial = F.substring("role", 1, 1)
    known = F.when(initial.isin(*STATES[1:]), initial).otherwise("o")
    letter = (F.when(F.col("fault").isin("blank", "duplicate"), "x").when(F.col("fault") == "truncated", F.upper(known)).otherwise(known))
    return (checked.groupBy("group", F.floor(F.col("rank") / length).alias("block"))
            .agg(F.max(F.col("rank") + 1 == F.col("size")).alias("last"),
                 F.sort_array(F.collect_list(F.struct("rank", letter.alias("letter"), known.alias("initial"), "turn", "role", "key"))).alias("turns"))
            .select("group", "block", "last", F.array_join("turns.letter", "").alias("letters"),
                    F.array_join("turns.initial", "").alias("initials"), "turns"))


def repair_plan(checked: DataFrame) -> DataFrame:
    """The edits of every block of turns: ``group, block, turns, edits, cost, illegal``.

    ``edits`` has an entry for each of ``turns``, with insertions before it, and one more
    for insertions at a conversation's end: its ``letters``, and the initials of the ``roles``
    it leaves. ``illegal`` counts neighbouring turns whose roles were out of order.
    """
    blocks = blocks_of_turns(checked)

    def store_costs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        after, costs = AT_END, cache(costs_before)
        for batch in batches:
            stored = []
            for last, letters in zip(batch["last"].to_pylist(), batch["letters"].to_pylist(), strict=True):
                after = AT_END if last else after
                stored.append(after)
                for turn in reversed(letters):
                    after = costs(turn, after)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(stored, pa.list_(pa.int32()))], [*batch.schema.names, "after"])

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        state, before, costs_of, choose = 0, "", cache(costs_before), cache(best_edit)
        for batch in batches:
            found, costs, illegal = [], [], []
            read = (batch[c].to_pylist() for c in ("block", "last", "letters", "initials", "after"))
            for block, last, letters, initials, after in zip(*read, strict=True):
                if block == 0:
                    state, before = 0, ""
                onward = [tuple(after)]
                for turn in reversed(letters[1:]):
                    onward.append(costs_of(turn, onward[-1]))
                taken, total = [], 0
                for turn in letters:
                    edit, cost, then = choose(turn, state, onward.pop())
                    inserted = "I" in edit and ("a" if STATES[state] == "u" else "u")
                    taken.append({"letters": edit, "roles": (inserted or "") + STATES[then] * (edit != "D")})
                    state, total = then, total + cost
                if last and ENDINGS[state]:
                    taken.append({"letters": ENDINGS[state], "roles": "ua"[-len(ENDINGS[state]):]})
                    total += AT_END[state]
                found.append(taken)
                costs.append(total)
                illegal.append(sum(a + b not in IN_ORDER for a, b in pairwise(before + initials)))
                before = initials[-1]
            kind = pa.list_(pa.struct([("letters", pa.string()), ("roles", pa.string())]))
            yield pa.RecordBatch.from_arrays(
                [batch["group"], batch["block"], batch["turns"], pa.array(found, kind), pa.array(costs, pa.int64()), pa.array(illegal, pa.int64())],
                ["group", "block", "turns", "edits", "cost", "illegal"])

    with_costs = StructType([*blocks.schema, *StructType.fromDDL("after array<int>")])
    edited = StructType([*(blocks.schema[c] for c in ("group", "block", "turns")), *StructType.fromDDL(
        "edits array<struct<letters:string,roles:string>>, cost bigint, illegal bigint")])
    return (blocks.repartition("group").sortWithinPartitions("group", F.desc("block")).mapInArrow(store_costs, with_costs)
            .sortWithinPartitions("group", "block").mapInArrow(walk, edited))


def repaired_turns(turns: DataFrame, plan: DataFrame) -> DataFrame:
    """The repaired conversations: ``conv_id, place, edit, role, text``, in order of ``place`` within a conversation.

    Inserted turns have an empty text. Texts are joined turn by turn, so conversations of any length are spread.
    """
    entries = plan.select("group", "block", "turns", F.posexplode("edits").alias("at", "entry")).select(
        "group", "block", "at", "entry", F.get("turns", F.col("at")).alias("turn"))
    made = entries.select("*", F.explode(F.sequence(F.lit(1), F.length("entry.roles"))).alias("nth")).where("entry.roles != ''")
    letter, initial = (F.substring(f"entry.{part}", F.col("nth"), F.lit(1)) for part in ("letters", "roles"))
    made = made.select(
        F.struct("group.conv_id", "turn.turn", "turn.role", "turn.key").alias("id"), F.struct("block", "at", "nth").alias("place"),
        letter.alias("edit"), F.when(letter == "K", F.col("turn.role")).when(initial == "u", "user").otherwise("assistant").alias("role"))
    text = F.coalesce("text", F.lit(" "))
    texts = turns.select(F.struct("conv_id", "turn", F.coalesce("role", F.lit(" ")).alias("role"), F.xxhash64(text).alias("key")).alias("id"),
                         text.alias("text")).dropDuplicates(["id"])
    columns = ["id.conv_id", "place", "edit", "role", "text"]
    return (made.where("edit != 'I'").join(texts, "id").select(columns)
            .unionByName(made.where("edit = 'I'").withColumn("text", F.lit("")).select(columns)))


def digests(repaired: DataFrame) -> DataFrame:
    """``conv_id, repaired_sha256``: SHA-256 of a conversation's ``role:text``, joined by line ends, read as a stream."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, done = None, []
        for batch in batches:
            for conv_id, line in zip(batch[0].to_pylist(), batch[1].to_pylist(), strict=True):
                if current is None or conv_id != current[0]:
                    done += [current] if current else []
                    current = (conv_id, hashlib.sha256(line.encode()))
                else:
                    current[1].update(b"\n" + line.encode())
            yield finished(done)
            done = []
        yield finished([current] if current else [])

    def finished(done: list) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([c for c, _ in done], id_type), pa.array([h.hexdigest() for _, h in done], pa.string())],
                                          ["conv_id", "repaired_sha256"])

    id_field = repaired.schema["conv_id"]
    id_type = to_arrow_type(id_field.dataType)
    lines = repaired.select("conv_id", F.concat_ws(":", "role", "text").alias("line"), "place")
    return (lines.repartition("conv_id").sortWithinPartitions("conv_id", "place").drop("place")
            .mapInArrow(run, StructType([id_field, StructField("repaired_sha256", StringType())])))


def repair_report(turns: DataFrame) -> DataFrame:
    """One row per conversation: what is wrong with it, and its repair.

    ``turns`` has ``conv_id, turn, role, text``; turns are taken in order of
    ``turn``, NULL first, and ties by role and the start of the text. Returns ``conv_id``, ``gaps`` (turn numbers missing
    between the first and the last), ``blank``, ``duplicate`` and ``truncated``
    (turns by their first fault), ``illegal`` (neighbours whose roles are out of
    order), ``cost`` of the cheapest repair, ``audit`` (its edits: K keep, R new role, D delete, I insert)
    and ``repaired_sha256``.

    NULL roles and texts count as one space. Turns with a NULL ``conv_id`` form a
    conversation. Repeated rows are duplicates. Other columns are ignored; an
    empty table gives an empty result.
    """
    checked = checkpointed(checked_turns(turns))
    plan = checkpointed(repair_plan(checked))
    kinds = ("blank", "duplicate", "truncated")
    counted = (checked.groupBy("group", "turn").agg(*(F.count_if(F.col("fault") == k).alias(k) for k in kinds))
               .groupBy("group").agg((F.max("turn") - F.min("turn") + 1 - F.count("turn")).alias("gaps"), *(F.sum(k).alias(k) for k in kinds)))
    letters = F.array_join(F.flatten(F.sort_array(F.collect_list(F.struct("block", F.col("edits.letters").alias("letters"))))["letters"]), "")
    edits_ = plan.groupBy("group").agg(F.sum("illegal").alias("illegal"), F.sum("cost").alias("cost"), letters.alias("audit"))
    hashed = digests(repaired_turns(turns, plan)).select(F.struct("conv_id").alias("group"), "repaired_sha256")
    return counted.join(edits_, "group").join(hashed, "group", "left").select(
        "group.conv_id", F.coalesce("gaps", F.lit(0)).cast("long").alias("gaps"), *kinds, "illegal", "cost", "audit",
        F.coalesce("repaired_sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256"))
