"""Repair the turn structure of conversations with the cheapest edits.

A sound conversation is an optional system turn and then pairs of a user's and an
assistant's turn, or nothing at all. Turns are kept, deleted, given another role, or
inserted empty; a search finds the cheapest such edits for each conversation.

The search is iterative-deepening A*: depth first, edits in ASCII order of their letters,
under a cost bound that rises by the least amount that lets it go on. States that failed
are remembered with the budget they failed with. So the first accepting path is the
cheapest one and, among equals, the first in ASCII order.

Only one letter per turn is searched. Turns are sorted across all tasks, so a very long
conversation lies in several of them and is searched there in blocks, between every two
states that a block can begin and end in; the blocks are then chained by the same order.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import groupby, islice, pairwise
from operator import itemgetter

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: White space of a text: blank, tab, line feed, vertical tab, form feed, carriage return.
WHITE_SPACE = " \t\n\x0b\x0c\r"
DELETE, INSERT, KEEP, REROLE = "DIKR"
DELETE_COST, INSERT_COST, REROLE_COST, TRUNCATED_COST = 4, 3, 3, 3
#: Turns searched at once. Longer conversations are chained from such blocks.
BLOCK_TURNS = 16

# How far a conversation has come: nothing yet, after the system turn, after a user's, or
# after an assistant's turn. DONE is reached from the end of the last turn.
START, SYSTEM, USER, PAIR, DONE = range(5)
#: The turn that edits can add in each state, and the state after it.
ADDED = {START: ("user", USER), SYSTEM: ("user", USER), USER: ("assistant", PAIR), PAIR: ("user", USER)}
#: States after a kept turn, by state and first letter of its role.
KEPT = {(START, "s"): SYSTEM, (START, "u"): USER, (SYSTEM, "u"): USER, (USER, "a"): PAIR, (PAIR, "u"): USER}
#: States that a block can end in, by the state it begins in.
ENDS = {START: (START, SYSTEM, USER, PAIR), SYSTEM: (SYSTEM, USER, PAIR), USER: (USER, PAIR), PAIR: (USER, PAIR)}

# A turn's letter: its role's first letter, or "o" for any other, in lower case if it is
# sound, in upper case if truncated; blank and repeated turns are "-" and "=".
BLANK, DUPLICATE = "-", "="

BATCH_ROWS = 1000
WAYS = pa.list_(pa.struct([("begin", pa.int32()), ("end", pa.int32()), ("cost", pa.int64()), ("edits", pa.string())]))
BLOCKS = pa.schema([("id", pa.string()), ("block", pa.int64()), ("letters", pa.string()), ("initials", pa.string()), ("ways", WAYS)])
BLOCKS_SQL = "id string, block long, letters string, initials string, ways array<struct<begin int, end int, cost long, edits string>>"
REPORTS = pa.schema([("id", pa.string()), *((c, pa.int64()) for c in ("blank", "duplicate", "truncated", "illegal", "cost")), ("edits", pa.string())])
REPORTS_SQL = "id string, blank long, duplicate long, truncated long, illegal long, cost long, edits string"
REPAIRED = pa.schema([("id", pa.string()), ("position", pa.int64()), ("role", pa.string()), ("text", pa.string()), ("edit", pa.string())])
REPAIRED_SQL = "id string, position long, role string, text string, edit string"
HASHES = pa.schema([("id", pa.string()), ("sha256", pa.string())])


@lru_cache(maxsize=100_000)
def cheapest_edits(turns: str, begin: int = START, end: int = DONE) -> tuple[int, str] | None:
    """Cost and letters of the edits that lead over ``turns`` from one state to another.

    Turns are inserted before others, and after the last one only to reach ``DONE``. None
    if no edits lead there.
    """
    if begin == START and end == SYSTEM and not {"s", "S"} & set(turns):
        return None
    n = len(turns)
    unavoidable = [0] * (n + 1)
    for i in range(n - 1, -1, -1):
        turn = turns[i]
        unavoidable[i] = unavoidable[i + 1] + (DELETE_COST if turn in (BLANK, DUPLICATE) else TRUNCATED_COST * turn.isupper())

    def follow(i: int, state: int, budget: int) -> str | None:
        nonlocal excess
        if unavoidable[i] > budget:
            excess = min(excess, unavoidable[i] - budget)
            return None
        if i == n and (state == end or end == DONE and state in (START, PAIR)):
            return ""
        if failed.get((i, state), -1) >= budget:
            return None
        turn = turns[i] if i < n else ""
        steps = []
        if turn:
            steps.append((DELETE, DELETE_COST, i + 1, state))
        if turn or end == DONE:
            steps.append((INSERT, INSERT_COST, i, ADDED[state][1]))
        if turn and turn not in (BLANK, DUPLICATE):
            flaw = TRUNCATED_COST * turn.isupper()
            if (state, turn.lower()) in KEPT:
                steps.append((KEEP, flaw, i + 1, KEPT[state, turn.lower()]))
            steps.append((REROLE, REROLE_COST + flaw, i + 1, ADDED[state][1]))
        for letter, cost, after, reached in steps:
            rest = follow(after, reached, budget - cost)
            if rest is not None:
                return letter + rest
        failed[i, state] = budget
        return None

    bound = unavoidable[0]
    while True:
        excess, failed = float("inf"), {}
        edits = follow(0, begin, bound)
        if edits is not None:
            return bound, edits
        bound += excess


def chained(blocks: list[dict[tuple[int, int], tuple[int, str]]]) -> tuple[int, str]:
    """The cheapest edits over blocks, each given by its edits between states.

    Two ways over a block that cost the same differ before either ends, so the block's
    own letters decide which way comes first.
    """
    # Cost from here on, and the edits and next state that lead there, for each state.
    last = {state: cheapest_edits("", state) for state in ENDS}
    cost = {state: found[0] for state, found in last.items()} | {DONE: 0}
    ways = []
    for block in reversed(blocks):
        best: dict[int, tuple[int, str, int]] = {}
        for (begin, end), (c, edits) in block.items():
            way = (c + cost[end], edits, end)
            best[begin] = min(best.get(begin, way), way)
        ways.append(best)
        cost = {state: way[0] for state, way in best.items()}
    state, letters = START, []
    for best in reversed(ways):
        _, edits, state = best[state]
        letters.append(edits)
    if state != DONE:
        letters.append(last[state][1])
    return cost[START], "".join(letters)


def _rows(batches: Iterator[pa.RecordBatch], *columns: str) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(batch.column(c).to_pylist() for c in columns), strict=True)


def _batches(rows: Iterator[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    while chunk := list(islice(rows, BATCH_ROWS)):
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*chunk, strict=True), schema.types, strict=True)], schema=schema)


def _search_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The edits of each block. A task may see only a part of its first and last conversation."""
    task = TaskContext.get().partitionId() << 40

    def blocks(name: str, letters: str, initials: str, opens: bool, closes: bool) -> Iterator[tuple]:
        for i in range(0, len(letters), BLOCK_TURNS):
            part = slice(i, i + BLOCK_TURNS)
            begins = (START,) if opens and i == 0 else tuple(ENDS)
            is_last = closes and i + BLOCK_TURNS >= len(letters)
            ways = [(b, e, cheapest_edits(letters[part], b, e)) for b in begins for e in ((DONE,) if is_last else ENDS[b])]
            yield letters[part], initials[part], [{"begin": b, "end": e, "cost": w[0], "edits": w[1]} for b, e, w in ways if w]

    def run() -> Iterator[tuple]:
        held, opens = None, False
        for name, turns in groupby(_rows(batches, "id", "letter", "initial"), key=itemgetter(0)):
            if held:
                yield from ((held[0], *block) for block in blocks(*held, opens, True))
                opens = True
            _, letters, initials = zip(*turns, strict=True)
            held = (name, "".join(letters), "".join(initials))
        if held:
            yield from ((held[0], *block) for block in blocks(*held, opens, False))

    return _batches(((name, task + i, *rest) for i, (name, *rest) in enumerate(run())), BLOCKS)


def _chain_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def run() -> Iterator[tuple]:
        for name, blocks in groupby(_rows(batches, *BLOCKS.names), key=itemgetter(0)):
            _, _, letters, initials, ways = zip(*blocks, strict=True)
            letters, initials = "".join(letters), "".join(initials)
            cost, edits = chained([{(w["begin"], w["end"]): (w["cost"], w["edits"]) for w in block} for block in ways])
            illegal = sum(a + b not in ("su", "ua", "au") for a, b in pairwise(initials))
            yield name, letters.count(BLANK), letters.count(DUPLICATE), sum(map(str.isupper, letters)), illegal, cost, edits

    return _batches(run(), REPORTS)


def _prepared(turns: DataFrame, id_column: str) -> DataFrame:
    """Turns with what orders them: NULL roles and texts are empty, equal turns sort by role and text."""
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    return turns.select(F.col(id_column).cast("string").alias("id"), "turn", role.alias("role"), text.alias("text"), F.md5(text).alias("digest"))


#: Order of a conversation's turns; NULL turns sort first.
ORDER = ("turn", "role", "digest")


def audit(turns: DataFrame, id_column: str = "conv_id") -> DataFrame:
    """What is wrong with each conversation, and the cheapest edits that repair it.

    Per conversation: ``gaps`` (turn numbers missing between the first and the last),
    the ``blank``, ``duplicate`` and ``truncated`` turns (each counted once, in this
    order), ``illegal`` (neighbours whose roles can't follow each other), the ``cost`` of the
    repair and its ``edits``, one letter each: Delete, Insert, Keep, Rerole.

    Turns are taken by number, NULL first, equal numbers by role and text. A NULL role or text
    is an empty one, a NULL conversation id is a conversation of its own, repeated rows
    are duplicate turns, other columns are ignored, and an empty table gives no rows.
    """
    id_type = turns.schema[id_column].dataType
    rows = _prepared(turns, id_column)
    end = F.right(F.rtrim("text", F.lit(WHITE_SPACE)), F.lit(1))
    initial = F.when(F.left("role", F.lit(1)).isin("s", "u", "a"), F.left("role", F.lit(1))).otherwise("o")
    light = rows.select("id", "turn", "role", "digest", end.alias("end"), initial.alias("initial"))
    copy = F.row_number().over(Window.partitionBy("id", "role", "digest").orderBy("turn"))
    letter = (
        F.when(F.col("end") == "", BLANK)
        .when(F.col("copy") > 1, DUPLICATE)
        .when(F.col("end").isin(".", "!", "?"), F.col("initial"))
        .otherwise(F.upper("initial"))
    )
    order = ["id", *ORDER, "copy"]
    lettered = light.withColumn("copy", copy).withColumn("letter", letter).repartitionByRange(*order).sortWithinPartitions(*order)
    blocks = lettered.select("id", "letter", "initial").mapInArrow(_search_blocks, BLOCKS_SQL)
    # A conversation's blocks take about as much room as its edits, which are one value anyway.
    reports = blocks.repartition("id").sortWithinPartitions("id", "block").mapInArrow(_chain_blocks, REPORTS_SQL)
    missing = F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).cast("long")
    gaps = turns.groupBy(F.col(id_column).cast("string").alias("name")).agg(missing.alias("gaps"))
    return reports.join(gaps, F.col("id").eqNullSafe(F.col("name"))).select(
        F.col("id").cast(id_type).alias(id_column), "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "edits"
    )


def _apply_edits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def run() -> Iterator[tuple]:
        for name, turns in groupby(_rows(batches, "id", "edits", "role", "text"), key=itemgetter(0)):
            state, position = START, 0
            _, edits, _, _ = next(turns)
            for edit in edits:
                role, text = (None, "") if edit == INSERT else next(turns)[2:]
                if edit == DELETE:
                    continue
                if edit == KEEP:
                    state = KEPT[state, role[0]]
                else:
                    role, state = ADDED[state]
                yield name, position, role, text, edit
                position += 1

    return _batches(run(), REPAIRED)


def repair(turns: DataFrame, audits: DataFrame, id_column: str = "conv_id") -> DataFrame:
    """The turns left or added by the edits of ``audit``: ``position`` (from 0), ``role``, ``text``, ``edit``.

    All turns of a conversation follow each other in one partition, in order. Odd values are
    treated as in ``audit``; a conversation whose turns are all deleted has no rows.
    """
    id_type = turns.schema[id_column].dataType
    edits = audits.select(F.col(id_column).cast("string").alias("id"), "edits")
    # Each conversation's edits come first and its turns after them, so a task streams both.
    both = edits.unionByName(_prepared(turns, id_column), allowMissingColumns=True)
    ordered = both.repartition("id").sortWithinPartitions("id", F.col("edits").isNull(), *ORDER)
    repaired = ordered.select("id", "edits", "role", "text").mapInArrow(_apply_edits, REPAIRED_SQL)
    return repaired.select(F.col("id").cast(id_type).alias(id_column), "position", "role", "text", "edit")


def _hash_turns(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def run() -> Iterator[tuple]:
        for name, turns in groupby(_rows(batches, "id", "role", "text"), key=itemgetter(0)):
            digest, between = hashlib.sha256(), b""
            for _, role, text in turns:
                digest.update(between + f"{role}:{text}".encode())
                between = b"\n"
            yield name, digest.hexdigest()

    return _batches(run(), HASHES)


def hash_conversations(repaired: DataFrame, id_column: str = "conv_id") -> DataFrame:
    """SHA-256 of each conversation of ``repair``: its turns as ``role:text``, one to a line.

    Turns are read as ``repair`` leaves them, a batch at a time, however many there are.
    """
    id_type = repaired.schema[id_column].dataType
    rows = repaired.select(F.col(id_column).cast("string").alias("id"), "role", "text")
    hashes = rows.mapInArrow(_hash_turns, "id string, sha256 string")
    return hashes.select(F.col("id").cast(id_type).alias(id_column), "sha256")
