"""Cheapest repair of chat conversations, solved once per recurring pattern of roles and faults.

A conversation should read: one system turn or none, then user and assistant in
turn, ending with the assistant. What a repair costs depends on each turn's role and
fault alone, so a conversation is written as a string with one letter per turn. Pairs of
letters that are frequent over all conversations become letters of their own, round by
round, as in Re-Pair compression. Every letter has one transfer matrix: for each state
before and after it, the least cost and the edits that reach it. The matrix of a pair is the
min-plus product of those of its parts, so shared patterns are evaluated once.
"""

from __future__ import annotations

import hashlib
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from order_lake.llm.frames import saved

#: Rounds of pairing, and pairs that become letters in each.
ROUNDS = 5
ROUND_PAIRS = 200
#: Turns whose letters are joined in one step.
BLOCK_BITS = 12

#: What follows the start, a system, a user and an assistant turn; repairs may end at the start or behind an assistant.
_NEXT = {0: 2, 1: 2, 2: 3, 3: 2}
_ENDS = (0, 3)
_ROLE = {2: "user", 3: "assistant"}
_FIRST_PAIR = 0xE000

_DIAGNOSIS = (
    "conv_id long, turns long, blank long, duplicate long, truncated long, illegal long, cost long, audit string"
)
_REPAIRED = "conv_id long, place long, edit string, turn long, role string, text string"

#: Least cost and edits between two states. Edits are a string, or a pair of such edits (a rope).
Matrix = dict[tuple[int, int], tuple[int, object]]


def flatten(rope) -> Iterator[str]:
    """The strings of a rope from left to right."""
    stack = [rope]
    while stack:
        part = stack.pop()
        if isinstance(part, str):
            yield part
        else:
            stack += (part[1], part[0])


def _comes_first(one, two) -> bool:
    letters = zip((c for part in flatten(one) for c in part), (c for part in flatten(two) for c in part))
    return next((a < b for a, b in letters if a != b), False)


def product(left: Matrix, right: Matrix) -> Matrix:
    """Least costs over ``left`` and then ``right``; of equal costs the edits that sort first.

    Between two states no edits of equal cost continue one another, so their order stays
    whatever follows them.
    """
    best: Matrix = {}
    for (start, middle), (cost, edits) in left.items():
        for (other, end), (more, later) in right.items():
            if other == middle:
                found = cost + more, (edits, later)
                old = best.get((start, end))
                if old is None or found[0] < old[0] or found[0] == old[0] and _comes_first(found[1], old[1]):
                    best[start, end] = found
    return best


def _inserts() -> Matrix:
    """Inserted turns that lead from one state to another."""
    found: Matrix = {}
    for start in range(4):
        state = start
        for n in range(3):
            found.setdefault((start, state), (2 * n, "I" * n))
            state = _NEXT[state]
    return found


def _letter_matrix(code: int) -> Matrix:
    """Edits of one turn, with inserted turns before it.

    ``code`` is four times the role (system, user, assistant, another) plus the fault
    (none, truncated, duplicate, blank).
    """
    role, fault = divmod(code, 4)
    edits: Matrix = {(state, state): (3, "D") for state in range(4)}
    if fault < 2:
        for state in range(4):
            if role == 0 and state == 0:
                edits[0, 1] = (fault, "K")
            follows = _NEXT[state]
            edits[state, follows] = (fault, "K") if role + 1 == follows else (fault + 2, "R")
    return product(_inserts(), edits)


class Grammar:
    """Letters, the pairs that were made letters, and the matrices of all of them."""

    def __init__(self, pairs: list[str]):
        self.pairs = pairs
        self.matrices = {chr(97 + code): _letter_matrix(code) for code in range(16)}
        for i, (left, right) in enumerate(pairs):
            self.matrices[chr(_FIRST_PAIR + i)] = product(self.matrices[left], self.matrices[right])

    def compress(self, letters: str) -> str:
        for i, pair in enumerate(self.pairs):
            letters = letters.replace(pair, chr(_FIRST_PAIR + i))
        return letters

    def solve(self, letters: str) -> tuple[int, str]:
        """Cost and edits of the cheapest repair."""
        parts = [self.matrices[c] for c in self.compress(letters)] + [_inserts()]
        while len(parts) > 1:
            joined = [product(a, b) for a, b in zip(parts[::2], parts[1::2])]
            parts = joined + parts[len(parts) - len(parts) % 2 :]
        found = [(cost, "".join(flatten(rope))) for (start, end), (cost, rope) in parts[0].items() if start == 0 and end in _ENDS]
        return min(found)


def _count_pairs(batches: Iterator[pa.RecordBatch], pairs: list[str]) -> Iterator[pa.RecordBatch]:
    grammar = Grammar(pairs)
    for batch in batches:
        times: Counter = Counter()
        for letters, count in zip(batch.column("letters").to_pylist(), batch.column("count").to_pylist()):
            letters = grammar.compress(letters)
            for pair in zip(letters, letters[1:]):
                times[pair[0] + pair[1]] += count
        yield pa.RecordBatch.from_arrays([pa.array(list(times), pa.string()), pa.array(list(times.values()), pa.int64())], ["pair", "times"])


def learn_pairs(letters: DataFrame) -> list[str]:
    """The pairs that are made letters, from the counts over all rows of ``letters``.

    They speed the search up and do not change its result.
    """
    kinds = saved(letters.groupBy("letters").count(), "patterns")
    pairs: list[str] = []
    for _ in range(ROUNDS):
        known = list(pairs)
        times = kinds.mapInArrow(lambda rows: _count_pairs(rows, known), "pair string, times long")
        frequent = times.groupBy("pair").agg(F.sum("times").alias("times")).where("times > 1")
        found = frequent.orderBy(F.desc("times"), "pair").limit(ROUND_PAIRS).collect()
        if not found:
            break
        pairs += [r["pair"] for r in found]
    return pairs


def _diagnose(batches: Iterator[pa.RecordBatch], pairs: list[str]) -> Iterator[pa.RecordBatch]:
    solve = lru_cache(maxsize=20_000)(Grammar(pairs).solve)
    for batch in batches:
        rows = []
        for letters in batch.column("letters").to_pylist():
            codes = letters.encode()
            faults = Counter((code - 97) % 4 for code in codes)
            roles = [(code - 97) // 4 for code in codes]
            legal = sum(pair in ((0, 1), (1, 2), (2, 1)) for pair in zip(roles, roles[1:]))
            cost, audit = solve(letters)
            rows.append((len(codes), faults[3], faults[2], faults[1], len(codes) - 1 - legal, cost, audit))
        names = ["turns", "blank", "duplicate", "truncated", "illegal", "cost", "audit"]
        columns = zip(*rows) if rows else [()] * len(names)
        kinds = [pa.int64()] * 6 + [pa.string()]
        yield pa.RecordBatch.from_arrays(
            [batch.column("conv_id"), *(pa.array(c, k) for c, k in zip(columns, kinds))], ["conv_id", *names]
        )


def _order() -> list:
    """Turns in order; those of one number by role and text."""
    return [F.col("conv_id"), F.col("turn"), F.col("role"), F.substring("text", 1, 64).alias("head"), F.xxhash64("text").alias("text_key")]


def diagnose(turns: DataFrame) -> DataFrame:
    """Faults and the cheapest repair of every conversation.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored. Turns
    are taken by number, null first, and those of one number by role and text. A turn is
    ``blank`` without a visible character, a ``duplicate`` if role and text occurred before, or
    ``truncated`` if its last visible character is not one of ``.!?``; the first that fits
    counts. ``illegal`` counts neighbours other than system-user, user-assistant and
    assistant-user, by the first letter of the role. ``audit`` has one letter per edit: K
    keeps a turn (cost 0), R gives it the role that is due (2), D deletes it (3), I inserts
    an empty turn (2); a truncated turn that stays adds 1. Blank and duplicate turns are
    always deleted. Of equally cheap repairs the one whose audit sorts first is taken. Rows
    with a null ``conv_id`` are one conversation; an empty table gives an empty result.
    """
    last = F.right(F.rtrim(F.coalesce("text", F.lit("")), F.lit(" \t\n\x0b\x0c\r")), F.lit(1))
    initial = F.substring("role", 1, 1)
    role = F.when(initial == "s", 0).when(initial == "u", 1).when(initial == "a", 2).otherwise(3)
    short = turns.select(*_order(), role.alias("code"), last.alias("last"))
    seen = F.row_number().over(Window.partitionBy("conv_id", "role", "text_key").orderBy("turn"))
    fault = F.when(F.col("last") == "", 3).when(seen > 1, 2).when(~F.col("last").isin(".", "!", "?"), 1).otherwise(0)
    keys = ["conv_id", "turn", "role", "head", "text_key"]
    marked = short.withColumn("letter", F.char(97 + 4 * F.col("code") + fault)).select(*keys, "letter")
    # Ranges also split a conversation that is longer than a task should sort.
    ordered = saved(
        marked.repartitionByRange(*keys).sortWithinPartitions(*keys)
        .select("conv_id", "letter", F.monotonically_increasing_id().alias("at")), "turns",
    )

    def joined(rows: DataFrame, by: list, piece: str) -> DataFrame:
        pieces = F.array_sort(F.collect_list(F.struct("at", piece)))
        letters = F.array_join(F.transform(pieces, lambda p: p[piece]), "")
        return rows.groupBy("conv_id", *by).agg(F.min("at").alias("at"), letters.alias("letters"))

    blocks = joined(ordered, [F.shiftright("at", BLOCK_BITS).alias("block")], "letter")
    whole = saved(joined(blocks, [], "letters").select("conv_id", "letters"), "letters")
    pairs = learn_pairs(whole)
    return whole.mapInArrow(lambda rows: _diagnose(rows, pairs), _DIAGNOSIS)


class _Editor:
    """Applies the edits of one conversation after the other to the turns that stream by."""

    def __init__(self):
        self.rows: list[tuple] = []
        self.begin(None, "")

    def begin(self, conversation, audit: str) -> None:
        self.conversation, self.audit, self.at, self.state, self.place = conversation, audit, 0, 0, 0

    def _put(self, edit: str, turn, role, text) -> None:
        self.rows.append((self.conversation, self.place, edit, turn, role, text))
        self.place += 1

    def insert(self) -> None:
        while self.audit[self.at : self.at + 1] == "I":
            self.state = _NEXT[self.state]
            self._put("I", None, _ROLE[self.state], "")
            self.at += 1

    def edit(self, turn, role, text) -> None:
        self.insert()
        edit = self.audit[self.at]
        self.at += 1
        if edit != "D":
            self.state = 1 if edit == "K" and role[0] == "s" else _NEXT[self.state]
            self._put(edit, turn, role if edit == "K" else _ROLE[self.state], text)

    def batch(self) -> pa.RecordBatch:
        kinds = [("conv_id", pa.int64()), ("place", pa.int64()), ("edit", pa.string()), ("turn", pa.int64()), ("role", pa.string()), ("text", pa.string())]
        columns = zip(*self.rows) if self.rows else [()] * len(kinds)
        batch = pa.RecordBatch.from_arrays([pa.array(c, k) for c, (_, k) in zip(columns, kinds)], [n for n, _ in kinds])
        self.rows = []
        return batch


def _apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    editor = _Editor()
    for batch in batches:
        names = ("conv_id", "audit", "turn", "role", "text")
        for conversation, audit, *turn in zip(*(batch.column(name).to_pylist() for name in names)):
            if audit is None:
                editor.edit(*turn)
            else:
                editor.insert()
                editor.begin(conversation, audit)
        yield editor.batch()
    editor.insert()
    yield editor.batch()


def repair(turns: DataFrame, diagnosis: DataFrame) -> DataFrame:
    """The turns after the edits of ``diagnosis``, which :func:`diagnose` made from the same ``turns``.

    Returns ``conv_id``, ``place`` (from 0), ``edit`` (K, R or I), ``turn`` (null where inserted),
    ``role`` and ``text``. A conversation streams through one task in order, of which only its
    audit is held in memory; one of which nothing is left has no rows.
    """
    rows = turns.select(*_order(), "text", F.lit(None).cast("string").alias("audit"))
    plans = diagnosis.select("conv_id", "audit")
    by = [F.col("conv_id"), F.col("audit").isNull(), F.col("turn"), F.col("role"), F.col("head"), F.col("text_key")]
    return (
        rows.unionByName(plans, allowMissingColumns=True).repartition("conv_id").sortWithinPartitions(*by)
        .select("conv_id", "audit", "turn", "role", "text").mapInArrow(_apply, _REPAIRED)
    )


def _digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def row():
        return pa.RecordBatch.from_arrays([pa.array([conversation], pa.int64()), pa.array([digest.hexdigest()])], ["of", "sha256"])

    digest = conversation = None
    for batch in batches:
        for place, *line in zip(*(batch.column(name).to_pylist() for name in ("place", "conv_id", "role", "text"))):
            if place == 0:
                if digest:
                    yield row()
                digest, conversation = hashlib.sha256(), line[0]
            else:
                digest.update(b"\n")
            digest.update(f"{line[1]}:{line[2]}".encode())
    if digest:
        yield row()


def repair_report(turns: DataFrame) -> DataFrame:
    """Per conversation: missing turn numbers, faults, the cheapest repair and a digest of the repaired turns.

    ``gaps`` counts the numbers missing between the least and the greatest; without any
    number it is 0. ``repaired_sha256`` is taken over one line ``role:text`` per turn.
    """
    found = saved(diagnose(turns), "diagnosis")
    lines = repair(turns, found).repartition("conv_id").sortWithinPartitions("conv_id", "place")
    digests = lines.mapInArrow(_digest, "of long, sha256 string")
    span = F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn")
    gaps = turns.groupBy(F.col("conv_id").alias("in")).agg(F.coalesce(span, F.lit(0)).cast("long").alias("gaps"))
    return (
        found.join(gaps, F.col("conv_id").eqNullSafe(F.col("in")))
        .join(digests, F.col("conv_id").eqNullSafe(F.col("of")), "left")
        .select(
            "conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit",
            F.coalesce("sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256"),
        )
    )
