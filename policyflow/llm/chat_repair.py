"""Repair of damaged conversations with the cheapest edits.

A good conversation may open with a system turn and then alternates between
user and assistant, ending with the assistant. Every row is kept, given another
role or deleted, and empty turns may be inserted. What the edits from a row
onwards cost at least is a Viterbi recursion over four states. It runs in
parallel by rank convergence (Maleki et al., "Parallelizing Dynamic Programming
through Rank Convergence", 2014): a conversation is cut into chunks, each starts
from a guessed vector of costs, and fix-up passes rerun a chunk from what its
successor really found. A pass stops as soon as the new vector differs from the
old one by a constant only, since all choices before it are then the same. With
the costs in place, each chunk is traced forward from the state in which its
predecessor leaves it.
"""

from __future__ import annotations

import hashlib
import itertools
from collections.abc import Iterable, Iterator

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from policyflow.llm.row_streams import in_order, over_rows
from policyflow.session import materialize

REROLE, DELETE, INSERT, TRUNCATED = 3, 4, 3, 3
#: A chunk has at most two to this power of rows.
CHUNK_BITS = 12

# What the repaired turns so far are: none, a system turn, or they end with the user or the assistant.
NONE, SYSTEM, USER, ASSISTANT = range(4)
#: The only role that may follow in each state, besides a system turn at the start.
FOLLOWS = (USER, USER, ASSISTANT, USER)
#: Costs after the last row: what must still be inserted.
END = (0, 2 * INSERT, INSERT, 0)
#: A row's code: its role's initial (``o`` for any but system, user and assistant), in upper case if the text is
#: truncated; or why it must go, blank or duplicate.
BLANK, DUPLICATE = "-", "="
_ROLES = {"s": SYSTEM, "u": USER, "a": ASSISTANT}
WORD = r"[^\x20\x09-\x0D]"

Costs = tuple[int, int, int, int]


def _kept(code: str, state: int) -> int | None:
    """The state after the row is kept as it is, or None if it can't be."""
    role = _ROLES.get(code.lower())
    return role if role == FOLLOWS[state] or (role == SYSTEM and state == NONE) else None


def step_back(code: str, after: Costs) -> Costs:
    """Least costs from each state before a row, given those after it."""
    found = [DELETE + cost for cost in after]
    if code not in (BLANK, DUPLICATE):
        extra = TRUNCATED if code.isupper() else 0
        for state in range(4):
            kept = _kept(code, state)
            found[state] = min(found[state], extra + REROLE + after[FOLLOWS[state]], *(() if kept is None else (extra + after[kept],)))
    user, assistant = min(found[USER], INSERT + found[ASSISTANT]), min(found[ASSISTANT], INSERT + found[USER])
    return min(found[NONE], INSERT + user), min(found[SYSTEM], INSERT + user), user, assistant


def normal(costs: Iterable[int]) -> Costs:
    """Costs less their least: vectors that differ by a constant become equal."""
    costs = tuple(costs)
    return tuple(cost - min(costs) for cost in costs)


def costs_before(codes: str, after: Costs) -> Costs:
    for code in reversed(codes):
        after = step_back(code, after)
    return after


def fixed_up(codes: str, guessed: Costs, real: Costs, before: Costs) -> Costs:
    """Costs before a chunk from the real costs after it; ``before`` is what the guess had given.

    Both run side by side, only until they differ by a constant.
    """
    for code in reversed(codes):
        if normal(guessed) == normal(real):
            break
        guessed, real = step_back(code, guessed), step_back(code, real)
    return tuple(cost + real[0] - guessed[0] for cost in before) if normal(guessed) == normal(real) else real


def trace(codes: str, after: Costs, state: int, last: bool) -> tuple[str, int]:
    """The cheapest edits from ``state`` through a chunk, least in ASCII order among equals, and the state they lead to."""
    costs = [after]
    for code in reversed(codes):
        costs.append(step_back(code, costs[-1]))
    edits = []
    for code in codes:
        now, following = costs.pop(), costs[-1]
        while True:
            rest = now[state]
            if rest == DELETE + following[state]:
                edits.append("D")
                break
            if rest == INSERT + now[FOLLOWS[state]]:
                edits.append("I")
                state = FOLLOWS[state]
                continue
            kept = _kept(code, state)
            extra = TRUNCATED if code.isupper() else 0
            if kept is not None and rest == extra + following[kept]:
                edits.append("K")
                state = kept
            else:
                edits.append("R")
                state = FOLLOWS[state]
            break
    while last and after[state]:
        edits.append("I")
        state = FOLLOWS[state]
    return "".join(edits), state


def _cut(rows: DataFrame, chunk_bits: int) -> DataFrame:
    """Chunks of every conversation: ``conv_id``, ``at`` (of the first row), ``codes`` and ``last``."""
    text, role = F.col("text"), F.left("role", F.lit(1))
    blank = ~text.rlike(WORD)
    slim = rows.select("conv_id", "at", F.sha2(F.concat_ws(":", F.length("role"), "role", "text"), 256).alias("said"),
                       F.when(blank, BLANK).otherwise(F.when(role.isin(*_ROLES), role).otherwise("o")).alias("kind"),
                       (~blank & ~text.rlike(r"[.!?][\x20\x09-\x0D]*\z")).alias("truncated"))
    first = slim.groupBy("conv_id", "said").agg(F.min("at").alias("_first")).select("_first")
    code = (F.when(F.col("kind") == BLANK, BLANK).when(F.col("_first").isNull(), DUPLICATE)
            .when(F.col("truncated"), F.upper("kind")).otherwise(F.col("kind")))
    # Rows are matched by their own numbers: what is said often is no hot key.
    coded = slim.join(first, F.col("at") == F.col("_first"), "left").select("conv_id", "at", code.alias("code"))
    chunks = coded.groupBy("conv_id", F.shiftright("at", chunk_bits).alias("_chunk")).agg(
        F.min("at").alias("at"), F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("at", "code"))), lambda x: x["code"]), "").alias("codes"))
    following = F.lead("at").over(Window.partitionBy("conv_id").orderBy("at"))
    return chunks.withColumn("last", following.isNull()).drop("_chunk")


_CHUNK = "conv_id {0}, at long, codes string, last boolean, after array<long>, before array<long>"


def _converged(chunks: DataFrame, schema: str) -> DataFrame:
    """Chunks with the costs ``after`` and ``before`` them, each up to a constant of its own."""
    def guess(rows: Iterator[dict]) -> Iterator[dict]:
        for row in rows:
            yield row | {"after": END, "before": costs_before(row["codes"], END)}

    def fix_up(rows: Iterator[dict]) -> Iterator[dict]:
        for row in rows:
            real = row.pop("real")
            if real is not None and (real := normal(real)) != tuple(row["after"]):
                row |= {"before": fixed_up(row["codes"], row["after"], real, row["before"]), "after": real}
            yield row

    found = materialize(chunks.mapInArrow(*over_rows(guess, schema)), "guessed")
    while True:
        following = F.lead("before").over(Window.partitionBy("conv_id").orderBy("at"))
        least = F.array_min("real")
        told = found.withColumn("real", following)
        wrong = F.transform("real", lambda x: x - least) != F.col("after")
        if told.where(wrong).isEmpty():
            return found
        found = materialize(told.mapInArrow(*over_rows(fix_up, schema)), "fixed")


def _traced(chunks: DataFrame, schema: str, conversation: str) -> DataFrame:
    """The edits of every chunk: ``conv_id``, ``at``, ``codes``, ``edits`` and its part of the ``cost``."""
    def exits(rows: Iterator[dict]) -> Iterator[dict]:
        for row in rows:
            yield row | {"exits": [] if row["last"] else [trace(row["codes"], row["after"], state, False)[1] for state in range(4)]}

    def entries(rows: Iterator[dict]) -> Iterator[dict]:
        for _, members in itertools.groupby(rows, lambda row: row["conv_id"]):
            state = NONE
            for number, row in enumerate(members):
                yield {"at": row["at"], "entry": state, "first": number == 0}
                state = state if row["last"] else row["exits"][state]

    def edits(rows: Iterator[dict]) -> Iterator[dict]:
        for row in rows:
            cost = row["before"][NONE] if row["first"] else min(row["before"])
            yield row | {"edits": trace(row["codes"], row["after"], row["entry"], row["last"])[0], "cost": cost}

    # Only four numbers of a chunk are needed to find the states in which the chunks start.
    left = chunks.mapInArrow(*over_rows(exits, f"conv_id {conversation}, at long, last boolean, exits array<int>"))
    starts = left.repartition("conv_id").sortWithinPartitions("conv_id", "at").mapInArrow(*over_rows(entries, "at long, entry int, first boolean"))
    return chunks.join(starts, "at").mapInArrow(*over_rows(edits, f"conv_id {conversation}, at long, codes string, edits string, cost long"))


def _assembled(rows: Iterator[dict]) -> Iterator[dict]:
    """One row per conversation, from its chunks' edits and its turns in order."""
    for conv_id, members in itertools.groupby(rows, lambda row: row["conv_id"]):
        found = {"conv_id": conv_id, "gaps": 0, "blank": 0, "duplicate": 0, "truncated": 0, "illegal": 0, "cost": 0}
        audit, digest, state, todo = [], hashlib.sha256(), NONE, iter("")
        earlier, first_turn, last_turn, turns, written = None, None, None, 0, False

        def write(role: str, text: str) -> None:
            nonlocal written
            digest.update(f"{chr(10) if written else ''}{role}:{text}".encode())
            written = True

        def insert() -> None:
            nonlocal state
            state = FOLLOWS[state]
            write(NAMES[state], "")

        for row in members:
            if row["edits"] is not None:
                codes = row["codes"]
                found["blank"] += codes.count(BLANK)
                found["duplicate"] += codes.count(DUPLICATE)
                found["truncated"] += sum(map(str.isupper, codes))
                found["cost"] += row["cost"]
                audit.append(row["edits"])
                todo = iter(row["edits"])
                continue
            turn, role = row["turn"], row["role"]
            if turn is not None and turn != last_turn:
                first_turn, last_turn, turns = turn if first_turn is None else first_turn, turn, turns + 1
            found["illegal"] += earlier is not None and earlier + role[:1] not in ("su", "ua", "au")
            earlier = role[:1]
            for edit in todo:
                if edit == "I":
                    insert()
                    continue
                if edit == "K":
                    state = _ROLES[role[0]]
                    write(role, row["text"])
                elif edit == "R":
                    state = FOLLOWS[state]
                    write(NAMES[state], row["text"])
                break
        for _ in todo:  # turns inserted after the last row
            insert()
        if first_turn is not None:
            found["gaps"] = last_turn - first_turn + 1 - turns
        yield found | {"audit": "".join(audit), "repaired_sha256": digest.hexdigest()}


NAMES = {USER: "user", ASSISTANT: "assistant"}


def repair_conversations(turns: DataFrame, chunk_bits: int = CHUNK_BITS) -> DataFrame:
    """Faults of every conversation and the cheapest edits that mend it.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns
    are ignored. Rows stand by turn, NULL first, and by role and text in the
    same turn. A NULL role or text counts as one space.

    ``gaps`` counts missing turn numbers, ``blank``, ``duplicate`` and
    ``truncated`` each row's first fault, and ``illegal`` neighbours whose
    roles may not follow each other. ``audit`` has a letter per edit: Keep,
    Rerole, Delete or Insert. ``repaired_sha256`` is the digest of the mended
    turns, ``role:text`` by lines. It needs a conversation's turns one after
    another, so they stream through one task, which holds one turn at a time;
    all other work is shared by chunks.
    """
    kind = turns.schema["conv_id"].dataType.simpleString()
    said = turns.select("conv_id", F.col("turn").cast("long").alias("turn"), *(F.coalesce(x, F.lit(" ")).alias(x) for x in ("role", "text")))
    # The first characters of a text are enough to deal rows into ranges.
    rows = in_order(said, [F.col("conv_id"), F.col("turn"), F.col("role"), F.left("text", F.lit(50))],
                    [F.col(x) for x in ("conv_id", "turn", "role", "text")])
    schema = _CHUNK.format(kind)
    edits = materialize(_traced(_converged(_cut(rows, chunk_bits), schema), schema, kind), "edits")
    together = rows.unionByName(edits, allowMissingColumns=True).repartition("conv_id").sortWithinPartitions(
        "conv_id", "at", F.col("edits").isNull())
    return together.mapInArrow(*over_rows(
        _assembled, f"conv_id {kind}, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired_sha256 string"))
