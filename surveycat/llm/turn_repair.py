"""Repair of conversation structure: the cheapest edits that give turns a legal order.

Legal are an optional system turn, then pairs of a user and an assistant turn,
or nothing at all.  A turn can be kept (``K``), given another role (``R``, 3),
deleted (``D``, 4) or inserted without text (``I``, 3).  Blank turns and repeats
of an earlier turn must go, and a turn that breaks off costs 3 more unless it is
deleted.  Of equally cheap edits, those whose letters sort first are taken.

The letters are found by Hirschberg's divide and conquer.  Four costs, one for
each thing the last turn can be, are carried forward from the start and back
from the end to the middle of a conversation.  The best meeting point splits
it, and both halves are solved alike, in space linear in the turns.

Conversations may be longer than a partition.  Turns are spread by
conversation and turn, so that a long one lies in several partitions in order.  Each
partition sums up the conversations it cuts as one table of costs, and the same
search over these tables (two a partition at most) fixes where the parts meet.

Rows are ordered by turn, nulls first, then by role and text.  A null role or
text counts as empty, and a null id is a conversation of its own.  Other columns are ignored.
"""

from __future__ import annotations

import hashlib
import itertools
from collections.abc import Iterable, Iterator
from functools import lru_cache
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import LongType, StructField, StructType

from surveycat.llm.columns import map_arrow
from surveycat.session import checkpointed

SPACES = " \t\n\x0b\x0c\r"
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
#: The roles that may follow each state, and the state they lead to.
FOLLOWING = {NOTHING: {"s": SYSTEM, "u": USER}, SYSTEM: {"u": USER}, USER: {"a": ASSISTANT}, ASSISTANT: {"u": USER}}
NAMES = {USER: "user", ASSISTANT: "assistant"}
#: Cost and letters of the insertions that complete a conversation after each state.
CLOSING = {NOTHING: (0, ""), SYSTEM: (6, "II"), USER: (3, "I"), ASSISTANT: (0, "")}
CLOSING_COSTS = {state: cost for state, (cost, _) in CLOSING.items()}
LEGAL_PAIRS = {"su", "ua", "au"}

# A table maps a state before some turns to the states after them, each with its
# least cost and what orders equally cheap ways: letters, or their rank.
Table = dict[int, dict[int, tuple]]


def _turn_table(role: str, broken: bool) -> Table:
    """The edits of one turn.  Insertions come right before a turn that stays, which sorts first."""
    table: Table = {}
    for state in FOLLOWING:
        ways = [(4, "D", state)]
        inserted = next(after for given, after in FOLLOWING[state].items() if given != "s")
        for letters, before in (("", state), ("I", inserted)):
            for given, after in FOLLOWING[before].items():
                cost = 3 * len(letters) + 3 * broken
                if given == role:
                    ways.append((cost, letters + "K", after))
                if given != "s":
                    ways.append((cost + 3, letters + "R", after))
        table[state] = {after: (cost, letters) for cost, letters, after in sorted(ways, reverse=True)}
    return table


#: Tables by role initial; capitals stand for turns that break off, and ``x`` for other roles.
TURNS = {role.upper() if broken else role: _turn_table(role, broken) for role in "suax" for broken in (False, True)}


def _forward(best: dict[int, tuple[int, int]], table: Table) -> dict[int, tuple[int, int]]:
    """Carry the least costs, and the ranks of the letters behind them, over a table."""
    found: dict[int, tuple] = {}
    for before, (cost, rank) in best.items():
        for after, (more, letters) in table[before].items():
            way = (cost + more, rank, letters)
            if after not in found or way < found[after]:
                found[after] = way
    ranked = sorted(found, key=lambda state: found[state][1:])
    return {state: (found[state][0], rank) for rank, state in enumerate(ranked)}


def _backward(goal: dict[int, int], table: Table) -> dict[int, int]:
    """The least cost from each state before a table to the end."""
    costs = {before: [more + goal[after] for after, (more, _) in ways.items() if after in goal] for before, ways in table.items()}
    return {before: min(c) for before, c in costs.items() if c}


def best_states(tables: list[Table], start: int, goal: dict[int, int]) -> list[int]:
    """The state after each table on the best way from ``start`` to ``goal`` (states and their further costs)."""
    if not tables:
        return []
    if len(tables) == 1:
        return [min((more + goal[after], letters, after) for after, (more, letters) in tables[0][start].items() if after in goal)[2]]
    middle = len(tables) // 2
    ahead, behind = {start: (0, 0)}, goal
    for table in tables[:middle]:
        ahead = _forward(ahead, table)
    for table in reversed(tables[middle:]):
        behind = _backward(behind, table)
    meeting = min((state for state in ahead if state in behind), key=lambda s: (ahead[s][0] + behind[s], ahead[s][1]))
    return best_states(tables[:middle], start, {meeting: 0}) + best_states(tables[middle:], meeting, goal)


@lru_cache(maxsize=50_000)
def _short(codes: str, start: int, goal: int | None) -> list[int]:
    return best_states([TURNS[c] for c in codes], start, CLOSING_COSTS if goal is None else {goal: 0})


def turn_states(codes: str, start: int, goal: int | None) -> list[int]:
    """``best_states`` for turns given by their codes; those of short conversations are remembered."""
    return (_short if len(codes) <= 64 else _short.__wrapped__)(codes, start, goal)


def summed_up(codes: str) -> Table:
    """One table for all these turns."""
    table: Table = {}
    for start in FOLLOWING:
        best = {start: (0, 0)}
        for code in codes:
            best = _forward(best, TURNS[code])
        table[start] = best
    return table


class Context(NamedTuple):
    """What a part of a conversation must know of the others."""

    start: int = NOTHING
    goal: int | None = None  # None: the conversation ends here
    turn_before: int | None = None
    initial_before: str = ""


def ordered_turns(rows: DataFrame, id_col: str = "conv_id") -> DataFrame:
    """Rows in order over partitions, equal ones counted: ``part, id, turn, role, text, copies, initial, code``.

    ``code`` is a key of ``TURNS``, or empty for turns that must go.
    """
    rows = rows.select(F.struct(F.col(id_col).alias("id"), F.col("turn").cast("long").alias("turn")).alias("at"),
                       F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    rows = rows.withColumn("digest", F.sha2("text", 256))
    # Struct keys hold nulls without being null, so they join.  Counting first leaves no key with many rows.
    counted = rows.groupBy("at", "role", "digest").agg(F.any_value("text").alias("text"), F.count("*").alias("copies"))
    first = (rows.groupBy(F.struct("at.id").alias("of"), "role", "digest").agg(F.min("at").alias("at"))
             .select("at", "role", "digest", F.lit(True).alias("first")))
    said, initial = F.rtrim("text", F.lit(SPACES)), F.substring("role", 1, 1)
    initial = F.when(initial.isin("s", "u", "a"), initial).otherwise("x")
    code = (F.when((said == "") | F.col("first").isNull(), "")
            .when(F.right(said, F.lit(1)).isin(".", "!", "?"), initial).otherwise(F.upper(initial)))
    keys = ["id", "turn", "role", "text"]
    turns = counted.join(first, ["at", "role", "digest"], "left").select(
        "at.id", "at.turn", "role", "text", "copies", initial.alias("initial"), code.alias("code"), (said == "").alias("blank"))
    return turns.repartitionByRange(*keys).sortWithinPartitions(*keys).withColumn("part", F.spark_partition_id())


def _by_conversation(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    """``(part, id)`` and an iterator of its rows, as dicts, for each conversation of a partition."""
    rows = (row for batch in batches for start in range(0, len(batch), 1000) for row in batch.slice(start, 1000).to_pylist())
    return itertools.groupby(rows, key=lambda r: (r["part"], r["id"]))


def _ends(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    """Sum up the first and the last conversation of a partition, the ones it may share with others."""
    number, last = 0, None
    for number, ((part, key), rows) in enumerate(_by_conversation(batches)):
        codes, turn, initial = [], None, ""
        for row in rows:
            codes.append(row["code"])
            turn, initial = row["turn"], row["initial"]
        last = {"part": part, "id": key, "turn": turn, "initial": initial, "codes": "".join(codes)}
        if number == 0:
            yield _summary(last)
    if number:
        yield _summary(last)


def _summary(end: dict) -> dict:
    return end | {"ways": [[p, q, cost, rank] for p, ways in summed_up(end["codes"]).items() for q, (cost, rank) in ways.items()]}


def shared_conversations(ends: list) -> dict[tuple, Context]:
    """The context of each part of a conversation that lies in several partitions, by part and id."""
    found = {}
    for _, parts in itertools.groupby(sorted(ends, key=lambda e: e["part"]), key=lambda e: e["id"]):
        parts = list(parts)
        if len(parts) == 1:
            continue
        tables: list[Table] = []
        for end in parts:
            tables.append({})
            for p, q, cost, rank in end["ways"]:
                tables[-1].setdefault(p, {})[q] = (cost, rank)
        states = best_states(tables, NOTHING, CLOSING_COSTS)
        before = Context()
        for end, state in zip(parts, states, strict=True):
            goal = None if end is parts[-1] else state
            found[end["part"], end["id"]] = before._replace(goal=goal)
            before = Context(state, None, before.turn_before if end["turn"] is None else end["turn"], end["initial"])
    return found


COUNTS = ["n_turns", "blank", "duplicate", "truncated", "illegal", "cost"]


def repair_part(rows: Iterable[dict], context: Context) -> dict:
    """Repair one part of a conversation."""
    rows, out = list(rows), dict.fromkeys(COUNTS, 0)
    turn_before, initial_before = context.turn_before, context.initial_before
    states = iter(turn_states("".join(r["code"] for r in rows), context.start, context.goal))
    letters, turns, state = [], [], context.start
    for row in rows:
        if row["turn"] is not None and row["turn"] != turn_before:
            out["n_turns"] += 1
            turn_before = row["turn"]
        out["illegal"] += (row["copies"] - 1) + bool(initial_before and initial_before + row["initial"] not in LEGAL_PAIRS)
        initial_before = row["initial"]
        must_go = row["copies"] - bool(row["code"])
        out["blank" if row["blank"] else "duplicate"] += must_go
        if row["code"]:
            before, state = state, next(states)
            cost, edits = TURNS[row["code"]][before][state]
            out["truncated"] += row["code"].isupper()
            out["cost"] += cost
            letters.append(edits)
            if edits[0] == "I":
                turns.append({"role": NAMES[USER + ASSISTANT - state], "text": ""})
            if edits != "D":
                turns.append({"role": NAMES[state] if edits[-1] == "R" else row["role"], "text": row["text"]})
        out["cost"] += 4 * must_go
        letters.append("D" * must_go)
    if context.goal is None:
        cost, edits = CLOSING[state]
        out["cost"] += cost
        letters.append(edits)
        turns += [{"role": NAMES[role], "text": ""} for role in (USER, ASSISTANT)[2 - len(edits):]]
    numbers = [r["turn"] for r in rows if r["turn"] is not None]
    return out | {"first_turn": min(numbers, default=None), "last_turn": max(numbers, default=None),
                  "audit": "".join(letters), "turns": turns}


PART_FIELDS = ("part int, first_turn long, last_turn long, " + ", ".join(f"{c} long" for c in COUNTS)
               + ", audit string, turns array<struct<role:string,text:string>>")


def repair_conversations(rows: DataFrame, id_col: str = "conv_id") -> DataFrame:
    """Repaired conversations from rows of ``id_col, turn, role, text``.

    One row for each conversation and partition that holds turns of it, so
    nearly always one for each conversation: ``id_col``, ``part`` (their order), the repaired
    ``turns``, ``audit`` (the letters of all edits in order), ``cost`` and counts of faults.
    An empty table gives no rows.
    """
    id_type = rows.schema[id_col].dataType
    ordered = checkpointed(ordered_turns(rows, id_col))
    end_fields = StructType([StructField("id", id_type)] + StructType.fromDDL(
        "part int, turn long, initial string, ways array<array<long>>").fields)

    def ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _batched(_ends(batches), end_fields)

    # Two rows a partition at most, however many conversations there are.
    shared = shared_conversations(map_arrow(ordered.drop("role", "text"), ends, end_fields).collect())
    contexts = rows.sparkSession.sparkContext.broadcast(shared)
    fields = StructType([StructField(id_col, id_type)] + StructType.fromDDL(PART_FIELDS).fields)

    def repaired(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _batched(({id_col: key, "part": part, **repair_part(turns, contexts.value.get((part, key), Context()))}
                         for (part, key), turns in _by_conversation(batches)), fields)

    return map_arrow(ordered, repaired, fields)


def _batched(rows: Iterable[dict], fields: StructType, limit: int = 256) -> Iterator[pa.RecordBatch]:
    rows, schema = iter(rows), to_arrow_schema(fields)
    while some := list(itertools.islice(rows, limit)):
        yield pa.RecordBatch.from_pylist(some, schema=schema)


def repair_report(repaired: DataFrame, id_col: str = "conv_id") -> DataFrame:
    """One row for each conversation: missing turn numbers (``gaps``), faults, cost, edits and a digest of the result.

    ``repaired_sha256`` is of ``role:text`` of the repaired turns, joined by
    line feeds.  The parts of a conversation are read one after the other, never together.
    """
    counts = [c for c in COUNTS if c != "n_turns"]
    fields = StructType([repaired.schema[id_col], StructField("gaps", LongType())] + StructType.fromDDL(
        ", ".join(f"{c} long" for c in counts) + ", audit string, repaired_sha256 string").fields)

    def totals(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        parts = (row for batch in batches for k in range(len(batch)) for row in batch.slice(k, 1).to_pylist())
        for key, group in itertools.groupby(parts, key=lambda r: r[id_col]):
            total, audit, digest, joint, numbers = dict.fromkeys(COUNTS, 0), [], hashlib.sha256(), b"", []
            for row in group:
                for name in COUNTS:
                    total[name] += row[name]
                audit.append(row["audit"])
                numbers += [n for n in (row["first_turn"], row["last_turn"]) if n is not None]
                for turn in row["turns"]:
                    digest.update(joint + f"{turn['role']}:{turn['text']}".encode())
                    joint = b"\n"
            gaps = max(numbers) - min(numbers) + 1 - total.pop("n_turns") if numbers else 0
            yield {id_col: key, "gaps": gaps, **total, "audit": "".join(audit), "repaired_sha256": digest.hexdigest()}

    def report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _batched(totals(batches), fields)

    return map_arrow(repaired.repartition(id_col).sortWithinPartitions(id_col, "part"), report, fields)
