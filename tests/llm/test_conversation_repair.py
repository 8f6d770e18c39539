"""Conversation repairs against a trial of all edits. All chat turns are made up for the test."""

import hashlib
import re
from itertools import product as every

from hypothesis import given, settings
from hypothesis import strategies as st

from order_lake.llm.conversation_repair import Grammar, diagnose, repair, repair_report

TURNS = "conv_id long, turn long, role string, text string"


def plain_repair(codes):
    """The cheapest of all edits of at most four turns, with up to two turns inserted in each gap."""
    best = None
    for edits in every("DKR", repeat=len(codes)):
        for gaps in every(range(3), repeat=len(codes) + 1):
            roles, audit, cost = "", "", 0
            for code, edit, gap in zip([*codes, None], [*edits, ""], gaps):
                for _ in range(gap):
                    roles += "a" if roles[-1:] == "u" else "u"
                audit, cost = audit + "I" * gap + edit, cost + 2 * gap
                if edit == "D":
                    cost += 3
                elif edit:
                    cost += code % 4 + 2 * (edit == "R") + 99 * (code % 4 > 1)
                    roles += "suax"[code // 4] if edit == "K" else "a" if roles[-1:] == "u" else "u"
            if re.fullmatch("(s?(ua)+)?", roles) and (best is None or (cost, audit) < best):
                best = cost, audit
    return best


LETTERS = st.lists(st.integers(0, 15), max_size=4)


@settings(max_examples=150, deadline=None)
@given(LETTERS)
def test_repairs_equal_a_trial_of_all_edits(codes):
    assert Grammar([]).solve("".join(chr(97 + c) for c in codes)) == plain_repair(codes)


@settings(max_examples=150, deadline=None)
@given(st.text("aefijmbh", max_size=60), st.lists(st.sampled_from(["ei", "ie", "ae", "ee", "fi", "hh"]), unique=True, max_size=6))
def test_pairs_do_not_change_the_result(letters, pairs):
    nested = pairs + [chr(0xE000) * 2] if pairs else []
    assert Grammar(nested).solve(letters) == Grammar([]).solve(letters)


def test_faults_edits_and_repaired_turns(spark):
    rows = [
        (1, 0, "system", "Be kind."), (1, 1, "user", "Hello?"), (1, 1, "user", "Hello?"), (1, 4, "assistant", "Hi"), (1, 5, "user", " "),
        (2, None, "assistant", "First."), (2, 3, "assistant", "Second."), (3, 7, "user", ""), (4, None, None, None),
    ]
    turns = spark.createDataFrame(rows, TURNS)
    found = diagnose(turns)
    got = {r["conv_id"]: tuple(r)[1:] for r in found.collect()}
    assert got[1] == (5, 1, 1, 1, 1, 7, "KKDKD") and got[2] == (2, 0, 0, 0, 1, 2, "RK")
    assert got[3] == (1, 1, 0, 0, 0, 3, "D") and got[4] == (1, 1, 0, 0, 0, 3, "D")
    fixed = sorted(tuple(r) for r in repair(turns, found).collect())
    assert fixed == [
        (1, 0, "K", 0, "system", "Be kind."), (1, 1, "K", 1, "user", "Hello?"), (1, 2, "K", 4, "assistant", "Hi"),
        (2, 0, "R", None, "user", "First."), (2, 1, "K", 3, "assistant", "Second."),
    ]
    report = {r["conv_id"]: r for r in repair_report(turns).collect()}
    assert {i: r["gaps"] for i, r in report.items()} == {1: 2, 2: 0, 3: 0, 4: 0}
    digests = {2: "user:First.\nassistant:Second.", 3: "", 4: ""}
    assert all(report[i]["repaired_sha256"] == hashlib.sha256(text.encode()).hexdigest() for i, text in digests.items())


def test_inserted_turns_long_conversations_and_odd_rows(spark):
    long = [(5, i, "user", f"Question {i}?") for i in range(9000)]
    rows = [*long, (6, 1, "user", "Only one."), (None, 1, "tool", "x" * 100_000), (None, 2, "tool", "y.")]
    turns = spark.createDataFrame(rows, TURNS).repartition(7)
    found = {r["conv_id"]: r for r in diagnose(turns).collect()}
    assert found[5]["cost"] == 9000 and found[5]["audit"] == "KR" * 4500 and found[5]["illegal"] == 8999
    assert found[6]["audit"] == "KI" and found[None]["cost"] == 5 and found[None]["audit"] == "RR"
    empty = spark.createDataFrame([], TURNS)
    assert diagnose(empty).collect() == repair_report(empty).collect() == []
