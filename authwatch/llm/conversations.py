"""Repairing the structure of chat conversations.

A conversation should be an optional system message and then questions and
answers in turn, ending with an answer. Logs hold blank messages, repeated ones,
cut-off ones and gaps. The repair keeps, relabels, deletes and inserts messages
at the least total cost, and reports what it did as one letter an edit.

The cheapest repair is a shortest path over the rows and the roles that may come
next. Each path has one integer as its length: the cost in the high digits and
below them the edits, each row's in a place of its own that zeros fill up. The
smaller integer is the cheaper repair and, of equally cheap ones, the one whose
letters come first, so the search only adds and compares integers. No row's
edits begin with those of another choice for that row, so comparing place by
place is comparing the letters as one text.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from authwatch.llm.common import BLANKS, stored

KEEP, RELABEL, DELETE, INSERT = "K", "R", "D", "I"
COSTS = {KEEP: 0, RELABEL: 2, DELETE: 3, INSERT: 2}
TRUNCATED_COST = 1

# From each state, the initials that may come next and the states they lead to.
_NEXT = {"start": {"s": "system", "u": "asked"}, "system": {"u": "asked"}, "asked": {"a": "answered"}, "answered": {"u": "asked"}}
_STATES = tuple(_NEXT)
# States in which a conversation may end, with the edits that end it there.
_ENDINGS = {"start": "", "answered": "", "asked": INSERT}
_ROLES = {"u": "user", "a": "assistant"}

# A row's place in the integer: an insertion before it and its own edit, as two
# octal digits. Rows are searched in blocks; of the blocks before, the integer
# keeps only the order of the best paths to each state.
_DIGITS = {"": 0, DELETE: 1, INSERT: 2, KEEP: 3, RELABEL: 4}
_LETTERS = {digit: letter for letter, digit in _DIGITS.items()}
_BLOCK = 64
_COST_SHIFT = 6 * _BLOCK + 2

_MUST_GO = "x"


def _place(edits: str) -> int:
    first, second = (*edits, "", "")[:2]
    return _DIGITS[first] * 8 + _DIGITS[second]


def _choices(mark: str) -> list[tuple[int, int, int, int]]:
    """(state before, state after, cost, place) of every way to treat a row."""
    initial, extra = mark.lower(), TRUNCATED_COST * mark.isupper()

    def own(state: str) -> Iterator[tuple[str, int, str]]:
        yield state, COSTS[DELETE], DELETE
        if mark == _MUST_GO:
            return
        for role, after in _NEXT[state].items():
            if role == initial:
                yield after, COSTS[KEEP] + extra, KEEP
            if role in _ROLES:
                yield after, COSTS[RELABEL] + extra, RELABEL

    found = []
    for state in _STATES:
        ways = [(state, 0, "")] + [(after, COSTS[INSERT], INSERT) for role, after in _NEXT[state].items() if role in _ROLES]
        for between, paid, inserted in ways:
            for after, cost, edit in own(between):
                found.append((_STATES.index(state), _STATES.index(after), (paid + cost) << _COST_SHIFT, _place(inserted + edit)))
    return found


_CHOICES = {mark: _choices(mark) for mark in "xsuaoSUAO"}


def cheapest_repair(marks: str) -> tuple[int, list[tuple[int | None, str, str | None]]]:
    """Cost and edits of the cheapest repair.

    marks: a letter for each message: x if it has to go, else the initial of its
        role, s, u, a or o for any other; as a capital if the text is cut off.
    Edits are (place of the message from 1, letter, new role); an inserted
    message has no place, and one kept or deleted no new role.
    """
    best: list[int | None] = [0, None, None, None]
    order = {0: 0}
    blocks = []
    for start in range(0, len(marks), _BLOCK):
        shift = 6 * _BLOCK
        for mark in marks[start : start + _BLOCK]:
            shift -= 6
            following: list[int | None] = [None] * len(_STATES)
            for state, after, cost, place in _CHOICES[mark]:
                length = best[state]
                if length is not None:
                    length += cost + (place << shift)
                    if following[after] is None or length < following[after]:
                        following[after] = length
            best = following
        low = {state: length % (1 << _COST_SHIFT) for state, length in enumerate(best) if length is not None}
        blocks.append({state: (order[digits >> 6 * _BLOCK], digits % (1 << 6 * _BLOCK)) for state, digits in low.items()})
        order = dict(enumerate(sorted(low, key=low.__getitem__)))
        for rank, state in order.items():
            best[state] = (best[state] >> _COST_SHIFT << _COST_SHIFT) + (rank << 6 * _BLOCK)

    ends = {}
    for name, edits in _ENDINGS.items():
        length = best[_STATES.index(name)]
        if length is not None:
            ends[length + (sum(COSTS[e] for e in edits) << _COST_SHIFT) + _place(edits)] = name
    length = min(ends)
    closing, state = _ENDINGS[ends[length]], _STATES.index(ends[length])
    chosen = []
    for block in reversed(blocks):
        state, digits = block[state]
        chosen.append(digits)

    edits, at = [], "start"
    for number in range(len(marks) + 1):
        if number == len(marks):
            letters = closing
        else:
            place = chosen[-1 - number // _BLOCK] >> 6 * (_BLOCK - 1 - number % _BLOCK) & 63
            letters = _LETTERS[place >> 3] + _LETTERS[place & 7]
        for letter in letters:
            role = None
            if letter == KEEP:
                at = _NEXT[at][marks[number].lower()]
            elif letter != DELETE:
                role = next(r for r in _NEXT[at] if r in _ROLES)
                at, role = _NEXT[at][role], _ROLES[role]
            edits.append((None if letter == INSERT else number + 1, letter, role))
    return length >> _COST_SHIFT, edits


def marked_messages(messages: DataFrame) -> DataFrame:
    """conv_id, turn, role, text, place (from 1), fault and illegal.

    Messages go by turn, those without one first, then by role and text. fault
    is the first that holds: `blank`, `duplicate` (role and text came before) or
    `truncated` (the last visible character ends no sentence); else null.
    illegal: the role may not follow the one before. A null role or text reads
    as one space.
    """
    space = F.lit(" ")
    rows = messages.select("conv_id", "turn", F.coalesce("role", space).alias("role"), F.coalesce("text", space).alias("text"))
    in_turn = Window.partitionBy("conv_id").orderBy(F.asc_nulls_first("turn"), "role", "text")
    same = Window.partitionBy("conv_id", "role", "text").orderBy("place")
    initial = F.substring("role", 1, 1)
    visible = F.rtrim("text", F.lit(BLANKS))
    fault = (
        F.when(visible == "", "blank")
        .when(F.row_number().over(same) > 1, "duplicate")
        .when(~F.substring(visible, -1, 1).isin(".", "!", "?"), "truncated")
    )
    pair = F.concat(F.lag(initial).over(in_turn), initial)
    return (
        rows.withColumns({"place": F.row_number().over(in_turn), "illegal": F.coalesce(~pair.isin("su", "ua", "au"), F.lit(False))})
        .withColumn("fault", fault)
    )


def repair_plans(marked: DataFrame) -> DataFrame:
    """conv_id, cost, and the edits of the cheapest repair, from `marked_messages`.

    Only a letter for each message is gathered by conversation, not the texts.
    """
    known = F.when(F.substring("role", 1, 1).isin("s", "u", "a"), F.substring("role", 1, 1)).otherwise("o")
    mark = F.when(F.col("fault").isin("blank", "duplicate"), _MUST_GO).when(F.col("fault") == "truncated", F.upper(known)).otherwise(known)
    repair = F.udf(cheapest_repair, "cost long, edits array<struct<place:int,edit:string,role:string>>", useArrow=True)
    letters = F.array_sort(F.collect_list(F.struct("place", mark.alias("mark"))))
    gathered = marked.groupBy("conv_id").agg(F.array_join(F.transform(letters, lambda x: x["mark"]), "").alias("marks"))
    return gathered.select("conv_id", repair("marks").alias("plan")).select("conv_id", "plan.*")


def repaired_messages(marked: DataFrame, plans: DataFrame) -> DataFrame:
    """conv_id, position, role and text of the messages after the repair."""
    steps = plans.select("conv_id", F.posexplode("edits").alias("position", "step")).where(F.col("step.edit") != DELETE)
    steps = steps.select(F.struct("conv_id").alias("_conv"), "position", F.col("step.place").alias("place"), F.col("step.role").alias("new_role"))
    texts = marked.select(F.struct("conv_id").alias("_conv"), "place", "role", "text")
    return steps.join(texts, ["_conv", "place"], "left").select(
        "_conv.conv_id", "position", F.coalesce("new_role", "role").alias("role"), F.coalesce("text", F.lit("")).alias("text")
    )


def conversation_digests(messages: DataFrame) -> DataFrame:
    """conv_id and the SHA-256 of its `role:text` lines, joined by line breaks.

    Messages stream through in order, so a conversation may be of any length.
    """

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        running, current = None, None
        for batch in batches:
            ids, digests = [], []
            for conv, line in zip(batch["conv_id"].to_pylist(), batch["line"].to_pylist()):
                if running is None or conv != current:
                    if running is not None:
                        ids.append(current)
                        digests.append(running.hexdigest())
                    running, current = hashlib.sha256(line.encode()), conv
                else:
                    running.update(b"\n" + line.encode())
            yield pa.record_batch([pa.array(ids, pa.int64()), pa.array(digests, pa.string())], ["conv_id", "sha256"])
        if running is not None:
            yield pa.record_batch([pa.array([current], pa.int64()), pa.array([running.hexdigest()])], ["conv_id", "sha256"])

    lines = messages.select(F.col("conv_id").cast("long"), "position", F.concat_ws(":", "role", "text").alias("line"))
    return lines.repartition("conv_id").sortWithinPartitions("conv_id", "position").mapInArrow(digest, "conv_id long, sha256 string")


def repair_report(messages: DataFrame) -> DataFrame:
    """What is wrong with each conversation, and its cheapest repair.

    messages: conv_id, turn (integers), role, text; other columns are ignored.
    Returns conv_id, gaps (turns missing between the first and the last), the
    numbers of blank, duplicate, truncated and illegal messages, cost, audit (a
    letter for each edit) and repaired_sha256. A null conv_id is a conversation
    of its own. Without messages there are no rows.
    """
    marked = stored(marked_messages(messages), "messages")
    plans = stored(repair_plans(marked), "repairs")
    turns = F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn")
    faults = [F.count_if(F.col("fault") == name).alias(name) for name in ("blank", "duplicate", "truncated")]
    counts = marked.groupBy("conv_id").agg(F.coalesce(turns, F.lit(0)).cast("long").alias("gaps"), *faults, F.count_if("illegal").alias("illegal"))
    audit = F.array_join(F.transform("edits", lambda x: x["edit"]), "")
    edits = plans.select(F.struct("conv_id").alias("_conv"), "cost", audit.alias("audit"))
    digests = conversation_digests(repaired_messages(marked, plans)).select(F.struct("conv_id").alias("_conv"), "sha256")
    return (
        counts.withColumn("_conv", F.struct("conv_id"))
        .join(edits, "_conv")
        .join(digests, "_conv", "left")
        .select(*counts.columns, "cost", "audit", F.coalesce("sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256"))
    )
