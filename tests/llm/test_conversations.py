"""Repair of conversations, against trying every repair. All messages are made up for the tests."""

import hashlib
import random
import re

import pytest

from authwatch.llm.conversations import cheapest_repair, marked_messages, repair_plans, repair_report, repaired_messages

LEGAL = re.compile("(s?(ua)+)?")
MESSAGES = "conv_id long, turn long, role string, text string, place string, fault int, position int"


def every_repair(marks: str) -> tuple[int, str]:
    """The least (cost, letters) of all repairs with up to two insertions at a place."""
    found = []

    def go(number: int, roles: str, cost: int, letters: str) -> None:
        for added in ("", "u", "a", "ua", "au"):
            r, c, e = roles + added, cost + 2 * len(added), letters + "I" * len(added)
            if number == len(marks):
                if LEGAL.fullmatch(r):
                    found.append((c, e))
                continue
            go(number + 1, r, c + 3, e + "D")
            mark = marks[number]
            if mark != "x":
                c += mark.isupper()
                go(number + 1, r + mark.lower(), c, e + "K")
                go(number + 1, r + "u", c + 2, e + "R")
                go(number + 1, r + "a", c + 2, e + "R")

    go(0, "", 0, "")
    return min(found)


def test_cheapest_repair_equals_trying_every_one():
    rng = random.Random(5)
    for length in (0, 1, 1, 1, 2, 2, 3, 3, 3, 3):
        for _ in range(25):
            marks = "".join(rng.choices("uaxsoUASO", k=length))
            cost, edits = cheapest_repair(marks)
            assert (cost, "".join(e for _, e, _ in edits)) == every_repair(marks), marks


@pytest.mark.parametrize("length", [63, 64, 65, 1000])
def test_long_conversations_go_block_by_block(length):
    cost, edits = cheapest_repair("ua" * length + "x" + "ua")
    assert cost == 3 and "".join(e for _, e, _ in edits) == "K" * 2 * length + "DKK"
    cost, edits = cheapest_repair("u" * length)
    assert cost == 2 * (length // 2) + 2 * (length % 2)
    assert [role for _, letter, role in edits if letter == "R"] == ["assistant"] * (length // 2)


def sha(*lines: str) -> str:
    return hashlib.sha256("\n".join(lines).encode()).hexdigest()


ROWS = [
    (1, 0, "user", "Is it late?"), (1, 1, "assistant", "Yes."),
    (2, 0, "user", "Hello."), (2, 4, "user", "Hello."), (2, 3, "assistant", "I am cut off in the"),
    (3, None, None, None), (3, None, "user", " \t\n"),
    (None, 7, "system", "Be kind."), (None, 8, "user", "Why?"),
    (4, 1, "", "A role without a name."),
    (5, 1, "user", "x" * 300_000 + "."), (5, 2, "assistant", "Done!  \n"),
]
EXPECTED = {
    1: (0, 0, 0, 0, 0, 0, "KK", sha("user:Is it late?", "assistant:Yes.")),
    2: (2, 0, 1, 1, 0, 4, "KKD", sha("user:Hello.", "assistant:I am cut off in the")),
    3: (0, 2, 0, 0, 1, 6, "DD", sha("")),
    None: (0, 0, 0, 0, 0, 2, "KKI", sha("system:Be kind.", "user:Why?", "assistant:")),
    4: (0, 0, 0, 0, 0, 3, "D", sha("")),
    5: (0, 0, 0, 0, 0, 0, "KK", sha("user:" + "x" * 300_000 + ".", "assistant:Done!  \n")),
}


def test_report_of_odd_conversations(spark):
    rows = [(*r, "p", 3, 9) for r in ROWS]
    found = repair_report(spark.createDataFrame(rows, MESSAGES).repartition(3)).collect()
    assert {r[0]: tuple(r[1:]) for r in found} == EXPECTED
    assert len(found) == len(EXPECTED)


def test_repaired_messages_are_given_in_order(spark):
    marked = marked_messages(spark.createDataFrame([(*r, "p", 3, 9) for r in ROWS], MESSAGES))
    kept = repaired_messages(marked, repair_plans(marked)).where("conv_id is null").orderBy("position")
    assert [tuple(r)[2:] for r in kept.collect()] == [("system", "Be kind."), ("user", "Why?"), ("assistant", "")]


def test_no_messages_no_rows(spark):
    assert repair_report(spark.createDataFrame([], MESSAGES)).collect() == []
