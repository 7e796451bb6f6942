"""Repairing the turn structure of conversations at the least cost.

A sound conversation is an optional system turn followed by pairs of a user's
and an assistant's turn. Turns may be kept, given another role, deleted, or
inserted with an empty text, each at a price. All ways to repair a conversation
form a lattice over (turns read, what came last); the cheapest way through it is
found by a bidirectional search: Dijkstra's algorithm from the start and from
the end, until no crossing as cheap as the best one can be left. Of equally
cheap repairs, the one with the alphabetically least list of edits counts.

Conversations are cut into blocks of turns. Blocks of a long conversation are
searched in parallel, for every state they can start and end in, and then
chained; a conversation may hold any share of the table.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from functools import lru_cache
from hashlib import sha256
from itertools import product
from math import inf

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from stellate.llm.corpus import staged

DELETE, INSERT, KEEP, REROLE = "DIKR"
PRICES = {KEEP: 0, REROLE: 1, DELETE: 2, INSERT: 5}
TRUNCATED_PRICE = 5
# What the repaired conversation ends in so far: nothing, or a turn of one of the roles.
EMPTY, SYSTEM, USER, ASSISTANT = range(4)
STATES, ENDS = (EMPTY, SYSTEM, USER, ASSISTANT), (EMPTY, ASSISTANT)
NEXT_TURN = {EMPTY: "u", SYSTEM: "u", USER: "a", ASSISTANT: "u"}
STATE_AFTER = {"s": SYSTEM, "u": USER, "a": ASSISTANT}
ROLES = {"u": "user", "a": "assistant"}
# Turns are told apart by a letter: the role's initial (x for any other role) in
# capitals if the text is truncated, or - if the turn has to go.
UNUSABLE = "-"
BLOCK_TURNS = 512

WHITE_SPACE = r"\x20\x09-\x0D"
INSERTS = [(state, STATE_AFTER[NEXT_TURN[state]], PRICES[INSERT], INSERT) for state in STATES]


@lru_cache(maxsize=None)
def turn_edits(turn: str) -> list[tuple[int, int, int, str]]:
    """The edits of one turn, given by its letter: (state before, state after, price, edit)."""
    edits = [(state, state, PRICES[DELETE], DELETE) for state in STATES]
    if turn == UNUSABLE:
        return edits
    extra = TRUNCATED_PRICE * turn.isupper()
    for state in STATES:
        edits.append((state, STATE_AFTER[NEXT_TURN[state]], PRICES[REROLE] + extra, REROLE))
        if turn.lower() == NEXT_TURN[state] or (turn.lower(), state) == ("s", EMPTY):
            edits.append((state, STATE_AFTER[turn.lower()], PRICES[KEEP] + extra, KEEP))
    return edits


@lru_cache(maxsize=50_000)
def cheapest_edits(turns: str, start: int = EMPTY, ends: tuple[int, ...] = ENDS) -> tuple[float, str]:
    """The price and edits of the cheapest way from state ``start`` over all turns to one of ``ends``.

    Of equally cheap ways, the alphabetically least list of edits. An infinite
    price if there is no way.
    """
    # Each node's cheapest (price, edits) so far: from the start, and to an end.
    known = {(0, start): (0, "")}, {(len(turns), end): (0, "") for end in ends}
    # Free edits lead to the next turn, so in order of turns a node's list of
    # edits is settled before the node is taken from the heap.
    heaps = [(0, 0, "", start)], [(0, -len(turns), "", end) for end in ends]
    best = min((0 for node in known[0] if node in known[1]), default=inf)
    while heaps[0] and heaps[1] and heaps[0][0][0] + heaps[1][0][0] <= best:
        back = heaps[1][0][0] < heaps[0][0][0]
        price, at, edits, state = heapq.heappop(heaps[back])
        at = abs(at)
        if known[back][at, state] != (price, edits):
            continue
        ways = [(at, edit) for edit in INSERTS]
        if back and at:
            ways += [(at - 1, edit) for edit in turn_edits(turns[at - 1])]
        elif not back and at < len(turns):
            ways += [(at + 1, edit) for edit in turn_edits(turns[at])]
        for to, (before, after, more, edit) in ways:
            here, there = (after, before) if back else (before, after)
            found = price + more, edit + edits if back else edits + edit
            if here == state and found < known[back].get((to, there), (inf, "")):
                known[back][to, there] = found
                heapq.heappush(heaps[back], (found[0], -to if back else to, found[1], there))
                if (to, there) in known[not back]:
                    best = min(best, found[0] + known[not back][to, there][0])
    crossings = (
        (price + known[1][node][0], edits + known[1][node][1]) for node, (price, edits) in known[0].items() if node in known[1]
    )
    return min(crossings, default=(inf, ""))


def turn_steps(turns: str, edits: str, state: int) -> list[tuple[str, str, int]]:
    """For each turn its edits, the roles' initials they leave, and their price.

    Insertions belong to the turn after them, those at the end to the last turn.
    """
    steps, held, roles, price, at = [], "", "", 0, 0
    for edit in edits:
        held += edit
        price += PRICES[edit]
        if edit != DELETE:
            role = turns[at].lower() if edit == KEEP else NEXT_TURN[state]
            roles, state = roles + role, STATE_AFTER[role]
        if edit != INSERT:
            price += TRUNCATED_PRICE * (edit != DELETE and turns[at].isupper())
            steps.append((held, roles, price))
            held, roles, price, at = "", "", 0, at + 1
    if held:
        steps[-1] = tuple(a + b for a, b in zip(steps[-1], (held, roles, price)))
    return steps


def ordered_turns(turns: DataFrame) -> DataFrame:
    """conv_id, turn, role, text and ``place``, which rises with the order of turns.

    Order: turn (nulls first), role, text. Rows that agree in all of them may
    be of any number.
    """
    # The row's own number lets even equal rows be dealt to several tasks.
    keys = ["conv_id", "turn", "role", "text", "row"]
    numbered = turns.select("conv_id", "turn", "role", "text", F.monotonically_increasing_id().alias("row"))
    placed = numbered.repartitionByRange(*keys).sortWithinPartitions(*keys).drop("row")
    return staged(placed.withColumn("place", F.monotonically_increasing_id()), "turns")


def _holds(pattern: str) -> Column:
    return F.coalesce(F.col("text").rlike(pattern), F.lit(False))


def turn_faults(placed: DataFrame) -> DataFrame:
    """``placed`` with ``fault``: blank, duplicate (role and text came earlier), truncated, or null."""
    key = F.struct("conv_id", F.coalesce("role", F.lit("")), F.md5("text"), F.col("role").isNull())
    keyed = placed.withColumn("key", F.sha2(F.to_json(key), 256))
    spoken = keyed.where(_holds(rf"[^{WHITE_SPACE}]"))
    first = spoken.groupBy("key").agg(F.min("place").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n")
    fault = (
        F.when(~_holds(rf"[^{WHITE_SPACE}]"), "blank")
        .when(F.col("place") > F.col("first"), "duplicate")
        .when(~_holds(rf"[.!?][{WHITE_SPACE}]*\z"), "truncated")
    )
    return keyed.join(first, "key", "left").withColumn("fault", fault).drop("key", "first")


def _blocks(faults: DataFrame) -> DataFrame:
    """conv_id, first (place), ``turns`` as letters, and the conversation's number of blocks."""
    initial = F.substring("role", 1, 1)
    letter = F.when(initial.isin("s", "u", "a"), initial).otherwise("x")
    letter = F.when(F.col("fault").isin("blank", "duplicate"), UNUSABLE).when(F.col("fault") == "truncated", F.upper(letter)).otherwise(letter)
    block = F.floor(F.col("place") / BLOCK_TURNS)
    return (
        faults.groupBy("conv_id", block.alias("block"))
        .agg(F.min("place").alias("first"), F.sort_array(F.collect_list(F.struct("place", letter.alias("letter")))).alias("turns"))
        .select("conv_id", "first", F.array_join("turns.letter", "").alias("turns"))
        .withColumn("blocks", F.count("*").over(Window.partitionBy("conv_id")))
    )


STEPS = "place long, edits string, roles string, price int"


def _repair_whole(blocks: DataFrame) -> DataFrame:
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for first, turns in zip(batch.column("first").to_pylist(), batch.column("turns").to_pylist()):
                steps = turn_steps(turns, cheapest_edits(turns)[1], EMPTY)
                rows += [(first + i, *step) for i, step in enumerate(steps)]
            names = ["place", "edits", "roles", "price"]
            kinds = [pa.int64(), pa.string(), pa.string(), pa.int32()]
            yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], k) for i, k in enumerate(kinds)], names)

    return blocks.select("first", "turns").mapInArrow(search, STEPS)


def chained(blocks: list[dict[tuple[int, int], tuple[float, str]]]) -> list[tuple[int, str]]:
    """The start state and edits of each block, for the cheapest way through all of them."""
    # From the last block back: the cheapest way to an end from each state.
    ways = [{end: (0, "", None) for end in ENDS}]
    for block in reversed(blocks):
        after, here = ways[-1], {}
        for (start, end), (price, edits) in block.items():
            if end in after:
                way = price + after[end][0], edits + after[end][1], end
                here[start] = min(here.get(start, way), way)
        ways.append(here)
    state, chosen = EMPTY, []
    for block, here in zip(blocks, reversed(ways[1:])):
        end = here[state][2]
        chosen.append((state, block[state, end][1]))
        state = end
    return chosen


def _repair_parts(blocks: DataFrame) -> DataFrame:
    """Conversations of several blocks: all blocks are searched first, then chained."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for row in batch.to_pylist():
                for start, end in product(STATES, STATES):
                    price, edits = cheapest_edits(row["turns"], start, (end,))
                    if price < inf:
                        rows.append(row | {"start": start, "end": end, "price": price, "edits": edits})
            yield pa.RecordBatch.from_pylist(rows, schema=pa.schema(searched))

    kind = blocks.schema["conv_id"].dataType
    searched = [("conv_id", to_arrow_type(kind)), ("first", pa.int64()), ("turns", pa.string()), ("start", pa.int32())]
    searched += [("end", pa.int32()), ("price", pa.int32()), ("edits", pa.string())]
    schema = f"conv_id {kind.simpleString()}, first long, turns string, start int, end int, price int, edits string"
    ways = blocks.select("conv_id", "first", "turns").mapInArrow(search, schema)

    def chain(rows: pd.DataFrame) -> pd.DataFrame:
        parts = [part for _, part in rows.sort_values("first").groupby("first")]
        tables = [{(r.start, r.end): (r.price, r.edits) for r in part.itertuples()} for part in parts]
        steps = [
            (first + i, *step)
            for part, (state, edits) in zip(parts, chained(tables))
            for first, turns in [(int(part["first"].iloc[0]), part["turns"].iloc[0])]
            for i, step in enumerate(turn_steps(turns, edits, state))
        ]
        return pd.DataFrame(steps, columns=["place", "edits", "roles", "price"])

    return ways.groupBy("conv_id").applyInPandas(chain, STEPS)


def repair_conversations(turns: DataFrame) -> DataFrame:
    """One row for each turn: conv_id, turn, role, text, place, fault, edits, price and ``repaired``.

    ``repaired`` lists the turns (role, text) that stand in its place, in the
    order of ``place``. Blank turns and those whose role and text came earlier
    always go. Null texts are blank, null roles can't be kept; rows without a
    conv_id form one conversation. Other columns are ignored, and an empty table
    gives no rows.
    """
    faults = staged(turn_faults(ordered_turns(turns)), "turn-faults")
    blocks = staged(_blocks(faults), "turn-blocks")
    steps = _repair_whole(blocks.where("blocks = 1")).unionByName(_repair_parts(blocks.where("blocks > 1")))
    # A turn's edits and the roles they leave run in parallel, but for a deletion.
    places = F.sequence(F.lit(1), F.length("roles"))
    kept = F.replace("edits", F.lit(DELETE), F.lit(""))
    role = lambda i: F.when(F.substr("roles", i, F.lit(1)) == "u", ROLES["u"]).otherwise(ROLES["a"])
    turn = lambda i: F.struct(
        F.when(F.substr(kept, i, F.lit(1)) == KEEP, F.col("role")).otherwise(role(i)).alias("role"),
        F.when(F.substr(kept, i, F.lit(1)) == INSERT, "").otherwise(F.col("text")).alias("text"),
    )
    repaired = F.when(F.length("roles") > 0, F.transform(places, turn)).otherwise(F.array())
    return faults.join(steps, "place").select(
        "conv_id", "turn", "role", "text", "place", "fault", "edits", "price", repaired.alias("repaired")
    )


def _digests(repaired: DataFrame) -> DataFrame:
    """conv_id, audit and repaired_sha256, from the turns of each conversation one after the other."""
    kind = repaired.schema["conv_id"].dataType
    arrow_kind = to_arrow_type(kind)

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def row() -> pa.RecordBatch:
            values = [pa.array([current], arrow_kind), pa.array(["".join(audit)]), pa.array([text.hexdigest()])]
            return pa.RecordBatch.from_arrays(values, ["conv_id", "audit", "repaired_sha256"])

        current, audit, text, begun = None, [], None, False
        for batch in batches:
            for conv_id, edits, lines in zip(*(batch.column(i).to_pylist() for i in range(3))):
                if text is None or conv_id != current:
                    if text is not None:
                        yield row()
                    current, audit, text, begun = conv_id, [], sha256(), False
                audit.append(edits)
                if lines is not None:
                    text.update((("\n" if begun else "") + lines).encode("utf-8", "surrogatepass"))
                    begun = True
        if text is not None:
            yield row()

    said = F.transform("repaired", lambda turn: F.concat(turn["role"], F.lit(":"), turn["text"]))
    lines = F.when(F.size("repaired") > 0, F.array_join(said, "\n")).alias("lines")
    sorted_rows = repaired.repartition("conv_id").sortWithinPartitions("conv_id", "place").select("conv_id", "edits", lines)
    return sorted_rows.mapInArrow(digest, f"conv_id {kind.simpleString()}, audit string, repaired_sha256 string")


def _illegal_neighbours(repaired: DataFrame) -> DataFrame:
    """conv_id and ``illegal``: neighbours before the repair whose roles can't follow one another."""
    initial = F.coalesce(F.substring("role", 1, 1), F.lit(""))
    blocks = (
        repaired.groupBy("conv_id", F.floor(F.col("place") / BLOCK_TURNS).alias("block"))
        .agg(F.sort_array(F.collect_list(F.struct("place", initial.alias("initial")))).alias("turns"))
        .select("conv_id", "block", F.col("turns.initial").alias("initials"))
    )
    before = F.lag(F.element_at("initials", -1)).over(Window.partitionBy("conv_id").orderBy("block"))
    joined = F.when(before.isNull(), F.col("initials")).otherwise(F.concat(F.array(before), "initials"))
    pairs = F.zip_with(F.slice("initials", 1, F.size("initials") - 1), F.slice("initials", 2, F.size("initials")), lambda a, b: F.concat(a, b))
    wrong = F.size(F.filter(pairs, lambda pair: ~F.coalesce(pair.isin("su", "ua", "au"), F.lit(False))))
    counted = blocks.select("conv_id", joined.alias("initials")).select("conv_id", wrong.alias("n"))
    return counted.groupBy("conv_id").agg(F.sum("n").alias("illegal"))


def repair_report(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """One row for each conv_id of ``conversations``: what was wrong, what the repair cost, and its result.

    gaps: turn numbers missing between the first and the last; blank, duplicate,
    truncated: faults; illegal: neighbours whose roles can't follow one another;
    cost and audit of the edits; repaired_sha256 of the lines ``role:text``.
    Conversations without turns get zeros and the hash of an empty text.
    """
    repaired = staged(repair_conversations(turns), "repaired-turns")
    count = lambda fault: F.count(F.when(F.col("fault") == fault, 1)).alias(fault)
    by_turn = repaired.groupBy("conv_id", "turn").agg(count("blank"), count("duplicate"), count("truncated"), F.sum("price").alias("cost"))
    total = lambda name: F.sum(name).alias(name)
    counts = by_turn.groupBy("conv_id").agg(
        (F.max("turn") - F.min("turn") + 1 - F.count("turn")).alias("gaps"), *map(total, ["blank", "duplicate", "truncated", "cost"])
    )
    # A union instead of joins also brings rows without a conv_id together.
    known = conversations.select("conv_id").distinct()
    for part in (counts, _illegal_neighbours(repaired), _digests(repaired)):
        known = known.unionByName(part, allowMissingColumns=True)
    numbers = [F.coalesce(F.max(c), F.lit(0)).cast("long").alias(c) for c in ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]]
    return known.groupBy("conv_id").agg(
        *numbers,
        F.coalesce(F.max("audit"), F.lit("")).alias("audit"),
        F.coalesce(F.max("repaired_sha256"), F.lit(sha256().hexdigest())).alias("repaired_sha256"),
    )
