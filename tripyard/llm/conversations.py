"""Repairing the structure of chat conversations at the least cost.

A repaired conversation is empty, or an optional system turn followed by user and
assistant turns in alternation, ending with an assistant. Turns can be kept (K, free),
given the role that is due (R, 2), deleted (D, 3) and inserted with an empty text (I, 2).
Blank turns and repeats must go; a truncated turn that stays adds 1.

Each way through a conversation is one integer. Its high digits are the cost. Below them
every turn has a slot of three letters: the insertions before it, then its own edit,
padded with zeros. A slot ends with the only letter that isn't an I, so none is the start
of another, and comparing slots compares the letters. The least integer is therefore the
cheapest repair and, among equals, the one whose letters come first.

Long conversations are solved in blocks of turns, each from every state to every other.
A second round of the same sums picks the way through the blocks, with the place of a
block's letters among its alternatives for a digit.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tripyard.llm.tables import stored
from tripyard.session import ship_package

BLOCK_BITS = 10  # a block holds 1,024 turns at most

START, SYSTEM, USER, ASSISTANT = range(4)  # what the conversation so far ends with
DUE = {START: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
INITIALS = "?sua"
LETTERS = " DIKR"  # in ASCII order; 0 is padding
SLOT_BITS, LETTER_BITS = 9, 3
DIGIT_BITS = 8
MUST_GO = 8  # kind of a blank or repeated turn; others are 2 x role + truncated
WHITE_SPACE = " \t\n\x0b\f\r"
LEGAL = {"su", "ua", "au"}


def _slot(letters: str) -> int:
    return sum(LETTERS.index(x) << LETTER_BITS * (2 - i) for i, x in enumerate(letters))


def _ways(kind: int) -> list[tuple[int, int, int, int]]:
    """(state before, state after, cost, slot) of the best edits of one turn between any two states."""
    found = {}
    for before in DUE:
        state = before
        for inserted in range(3):
            edits = [("D", state, 3)]
            if kind < MUST_GO:
                role, truncated = kind >> 1, kind & 1
                edits.append(("R", DUE[state], 2 + truncated))
                if role and (role == DUE[state] or (role == SYSTEM and state == START)):
                    edits.append(("K", role, truncated))
            for letter, after, cost in edits:
                way = cost + 2 * inserted, _slot("I" * inserted + letter)
                found[before, after] = min(found.get((before, after), way), way)
            state = DUE[state]
    return [(*states, *way) for states, way in found.items()]


WAYS = {kind: _ways(kind) for kind in range(MUST_GO + 1)}


def _spelled(weight: int, turns: int) -> str:
    letters = "".join(LETTERS[weight >> LETTER_BITS * i & 7] for i in reversed(range(3 * turns)))
    return letters.replace(" ", "")


@lru_cache(maxsize=20_000)
def solve_block(kinds: bytes) -> list[tuple[int, int, int, str]]:
    """(entry, cost, rank, letters) between all states that a block of turns can join; entry is 4 x before + after."""
    found = []
    for start in DUE:
        least = {start: 0}
        for i, kind in enumerate(kinds, 1):
            after: dict[int, int] = {}
            for x, y, cost, slot in WAYS[kind]:
                if x in least:
                    weight = (least[x] << SLOT_BITS) + (cost << SLOT_BITS * i) + slot
                    if y not in after or weight < after[y]:
                        after[y] = weight
            least = after
        found += [(4 * start + end, w >> SLOT_BITS * len(kinds), _spelled(w, len(kinds))) for end, w in least.items()]
    ranks = {letters: i for i, letters in enumerate(sorted({x[2] for x in found}))}
    return [(entry, cost, ranks[letters], letters) for entry, cost, letters in found]


def choose_blocks(blocks: list[list[tuple[int, int, int]]]) -> tuple[list[int], str]:
    """The entry to take in each block, given (entry, cost, rank) of all, and the insertions at the end."""
    least = {START: 0}
    for i, entries in enumerate(blocks, 1):
        after: dict[int, int] = {}
        for entry, cost, rank in entries:
            x, y = divmod(entry, 4)
            if x in least:
                weight = (least[x] << DIGIT_BITS) + (cost << DIGIT_BITS * i) + (rank << 4) + entry
                after[y] = min(after.get(y, weight), weight)
        least = after
    n = len(blocks)
    missing = {START: 0, ASSISTANT: 0, USER: 1, SYSTEM: 2}
    best = min((w << DIGIT_BITS) + (2 * missing[end] << DIGIT_BITS * (n + 1)) + missing[end] for end, w in least.items())
    digits = (best & ((1 << DIGIT_BITS * (n + 1)) - 1)).to_bytes(n + 1, "big")
    return [d & 15 for d in digits[:-1]], "I" * digits[-1]


def _turns(rows: DataFrame) -> DataFrame:
    """conv_id, turn, role and text, NULL roles and texts read as one space, with the text's digest."""
    clean = rows.select("conv_id", F.col("turn").cast("long").alias("turn"), *[F.coalesce(F.col(c), F.lit(" ")).alias(c) for c in ("role", "text")])
    return clean.withColumn("mark", F.md5(F.col("text").cast("binary")))


def _fault(first_seen: Column) -> Column:
    return F.when(F.col("end") == "", "blank").when(~first_seen, "duplicate").when(~F.col("end").isin(".", "!", "?"), "truncated")


def _blocks(turns: DataFrame) -> DataFrame:
    """Blocks of consecutive turns of a conversation: conv_id, at (the place of the first) and turns (array)."""
    order = ["conv_id", "turn", "role", "mark"]
    end = F.substring(F.rtrim(F.col("text"), F.lit(WHITE_SPACE)), -1, 1).alias("end")
    narrow = turns.select(*order, end).repartitionByRange(*order).sortWithinPartitions(*order)
    placed = stored(narrow.withColumn("place", F.monotonically_increasing_id()), "conversation-turns")
    # One place per distinct turn: matching on it spreads a turn with many copies over all tasks.
    firsts = placed.groupBy("conv_id", "role", "mark").agg(F.min("place").alias("place")).select("place", F.lit(True).alias("first"))
    marked = placed.join(firsts, "place", "left").withColumn("fault", _fault(F.col("first").isNotNull()))
    role = F.instr(F.lit(INITIALS), F.substring("role", 1, 1)) - 1
    role = F.when(F.col("role") == "", 0).otherwise(F.greatest(role, F.lit(0)))
    kind = F.when(F.col("fault").isin("blank", "duplicate"), MUST_GO).otherwise(2 * role + F.col("fault").isNotNull().cast("int"))
    turn = F.struct("place", "turn", "role", "mark", "fault", kind.cast("int").alias("kind"))
    blocks = marked.groupBy("conv_id", F.shiftright("place", BLOCK_BITS).alias("block"))
    return blocks.agg(F.min("place").alias("at"), F.sort_array(F.collect_list(turn)).alias("turns"))


def _solved(blocks: DataFrame) -> DataFrame:
    """Blocks with their `entries`: the best way between each two states."""
    schema = StructType.fromDDL("at long, entries array<struct<entry: int, cost: long, rank: int, letters: string>>")

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            yield pd.DataFrame({"at": frame["at"], "entries": [solve_block(bytes(k.tolist())) for k in frame["kinds"]]})

    blocks = stored(blocks, "conversation-blocks")
    return blocks.join(blocks.select("at", F.col("turns.kind").alias("kinds")).mapInPandas(run, schema), "at")


def _chosen(solved: DataFrame) -> DataFrame:
    """Per block: at, the entry taken and the insertions behind it."""
    entries = F.transform("entries", lambda e: F.struct(e["entry"].alias("entry"), e["cost"].alias("cost"), e["rank"].alias("rank")))
    lists = solved.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("at", entries.alias("entries")))).alias("blocks"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows: dict[str, list] = {"at": [], "taken": [], "behind": []}
            for at, blocks in zip(*[c.to_pylist() for c in batch.columns], strict=True):
                taken, end = choose_blocks([[tuple(e.values()) for e in entries] for entries in blocks])
                rows["at"] += at
                rows["taken"] += taken
                rows["behind"] += [""] * (len(at) - 1) + [end]
            yield pa.RecordBatch.from_pydict(rows, pa.schema({"at": pa.int64(), "taken": pa.int32(), "behind": pa.string()}))

    return lists.select("blocks.at", "blocks.entries").mapInArrow(run, "at long, taken int, behind string")


def repair(rows: DataFrame) -> DataFrame:
    """Every edit of the cheapest repair, in the order of the conversation.

    `rows` has conv_id, turn, role and text; other columns are ignored. Turns are taken
    by turn (NULL first), then role, then digest of the text; a NULL conv_id is a
    conversation of its own. Returns conv_id, turn, fault ('blank', 'duplicate',
    'truncated' or NULL), old_role, edit, and role and text after it (NULL for deleted
    turns). Insertions have no turn, fault and old_role. A conversation's edits follow
    each other in one partition: texts pass through a task as a stream, none is held
    longer than its own turn.
    """
    ship_package(rows.sparkSession)
    turns = _turns(rows)
    solved = stored(_solved(_blocks(turns)), "conversation-ways")
    letters = F.filter("entries", lambda e: e["entry"] == F.col("taken"))[0]["letters"]
    edits = F.regexp_extract_all(letters, F.lit("(I*[DKR])"))
    decided = solved.join(_chosen(solved), "at").select("conv_id", "at", "behind", F.size("turns").alias("n"), F.posexplode(F.arrays_zip("turns", edits.alias("edits"))).alias("i", "one"))
    turn = F.col("one.turns")
    decided = decided.select(
        "conv_id", turn["turn"].alias("turn"), turn["role"].alias("role"), turn["mark"].alias("mark"), turn["place"].alias("place"), turn["fault"].alias("fault"),
        F.concat("one.edits", F.when(F.col("i") == F.col("n") - 1, F.col("behind")).otherwise("")).alias("edits"), F.lit(None).cast("string").alias("text"),
    )
    nothing = [F.lit(None).cast(t).alias(c) for c, t in (("place", "long"), ("fault", "string"), ("edits", "string"))]
    texts = turns.select("conv_id", "turn", "role", "mark", *nothing, "text")
    both = decided.unionByName(texts).repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "mark", "place")
    schema = StructType([both.schema["conv_id"]])
    for field in StructType.fromDDL("turn long, fault string, old_role string, edit string, role string, text string"):
        schema = schema.add(field)
    arrow = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conversation, state, known = object(), START, ""
        for batch in batches:
            out = []
            for r in batch.to_pylist():
                if r["edits"] is None:  # a text comes right before the turns that have it
                    known = r["text"]
                    continue
                if r["conv_id"] != conversation:
                    conversation, state = r["conv_id"], START
                for edit in r["edits"]:
                    own = (None, None, None) if edit == "I" else (r["turn"], r["fault"], r["role"])
                    if edit == "D":
                        out.append((conversation, *own, edit, None, None))
                        continue
                    state = INITIALS.index(r["role"][0]) if edit == "K" else DUE[state]
                    role = r["role"] if edit == "K" else ("user" if state == USER else "assistant")
                    out.append((conversation, *own, edit, role, "" if edit == "I" else known))
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(v, f.type) for v, f in zip(zip(*out, strict=True), arrow, strict=True)], schema=arrow)

    return both.mapInArrow(run, schema)


class _Summary:
    """Running figures of one conversation."""

    def __init__(self, conversation):
        self.conversation, self.before = conversation, None
        self.faults = {"blank": 0, "duplicate": 0, "truncated": 0}
        self.low = self.high = None
        self.distinct = self.illegal = self.cost = 0
        self.letters: list[str] = []
        self.digest = hashlib.sha256()
        self.empty = True

    def add(self, turn, fault, old_role, edit, role, text) -> None:
        if edit != "I":
            if self.before is not None and self.before + old_role[:1] not in LEGAL:
                self.illegal += 1
            self.before = old_role[:1]
            if fault:
                self.faults[fault] += 1
            if turn is not None and turn != self.high:
                self.low, self.high = turn if self.low is None else self.low, turn
                self.distinct += 1
        self.letters.append(edit)
        self.cost += {"K": 0, "R": 2, "D": 3, "I": 2}[edit] + (fault == "truncated" and edit != "D")
        if edit != "D":
            self.digest.update(f"{'' if self.empty else chr(10)}{role}:{text}".encode())
            self.empty = False

    def row(self) -> tuple:
        gaps = 0 if self.low is None else self.high - self.low + 1 - self.distinct
        return (self.conversation, gaps, *self.faults.values(), self.illegal, self.cost, "".join(self.letters), self.digest.hexdigest())


def summarise(edits: DataFrame) -> DataFrame:
    """One row per conversation of `repair`: faults found, cost, edits and digest of the result.

    gaps counts the turn numbers missing between the first and the last, illegal the
    neighbouring roles that may not follow each other, audit is the edits' letters and
    repaired_sha256 the digest of the repaired `role:text` lines. Takes the rows of
    `repair` as they come, since a digest has to read a conversation in order.
    """
    schema = StructType([edits.schema["conv_id"]])
    for field in StructType.fromDDL("gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired_sha256 string"):
        schema = schema.add(field)
    arrow = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def made(rows: list[tuple]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(v, f.type) for v, f in zip(zip(*rows, strict=True), arrow, strict=True)], schema=arrow)

        current, done = None, []
        for batch in batches:
            for conversation, *edit in zip(*[c.to_pylist() for c in batch.columns], strict=True):
                if current is None or current.conversation != conversation:
                    done += [current.row()] if current else []
                    current = _Summary(conversation)
                current.add(*edit)
            if done:
                yield made(done)
                done = []
        if current:
            yield made([current.row()])

    return edits.mapInArrow(run, schema)
