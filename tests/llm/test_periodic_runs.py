"""Repeating stretches against a search of every start and period."""

import hashlib

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from order_lake.llm.periodic_runs import collapse_runs, find_runs, run_report

from .samples import documents, odd_rows, prose


def plain_runs(words):
    """Every stretch that cannot be continued, by comparing all words one period apart."""
    extents = {}
    for period in range(1, len(words)):
        start = None
        for i in range(len(words) - period + 1):
            if i + period < len(words) and words[i] == words[i + period]:
                start = i if start is None else start
            elif start is not None:
                if i + period - start >= max(6, 4 * period):
                    extents.setdefault((start, i + period), period)
                start = None
    return sorted((start, end - start, period) for (start, end), period in extents.items())


@settings(max_examples=400, deadline=None)
@given(st.data())
def test_runs_equal_a_plain_search(data):
    letters = st.lists(st.integers(0, data.draw(st.integers(1, 4))), max_size=40)
    words = []
    for _ in range(data.draw(st.integers(1, 4))):
        block = data.draw(letters)
        words += block * data.draw(st.integers(1, 7)) + block[: data.draw(st.integers(0, 40))]
    assert find_runs(np.array(words, dtype=np.int64)) == plain_runs(words)


def test_nested_and_long_periods():
    inner = [1, 2] * 20 + [3]
    words = (inner * 9 + list(range(100, 400))) * 5 + inner
    assert find_runs(np.array(words, dtype=np.int64)) == plain_runs(words)


def test_texts_are_searched_apart_and_collapsed(spark):
    phrase = prose(5, 70)
    rows = [(1, f"start {' '.join([phrase] * 6)} end"), (2, "a b a b a b a b"), (3, "a b a b a b a b"), (4, "A a A a A a"), (5, "x " * 6)]
    found = {r["doc_id"]: r for r in collapse_runs(documents(spark, rows, clashing=True)).collect()}
    assert found[1]["text"] == f"start {phrase} end" and [tuple(r) for r in found[1]["runs"]] == [(1, 420, 70)]
    assert all(found[i]["text"] == "a b" and [tuple(r) for r in found[i]["runs"]] == [(0, 8, 2)] for i in (2, 3))
    assert found[4]["text"] == "A a A a A a" and found[4]["runs"] == []
    assert found[5]["text"] == "x" and [tuple(r) for r in found[5]["runs"]] == [(0, 6, 1)]


def test_report_on_odd_rows_and_empty_tables(spark):
    nothing = hashlib.sha256(b"").hexdigest()
    found = run_report(documents(spark, odd_rows(), clashing=True)).collect()
    assert len(found) == len(odd_rows())
    by_id = {r["doc_id"]: r for r in found}
    for blank in (1, 2, 3):
        assert tuple(by_id[blank]) == (blank, 0, None, None, None, None, nothing, nothing)
    assert tuple(by_id[9])[:6] == (9, 1, 0, 1500, 1, 1_500_000)
    assert by_id[9]["runs_sha256"] == hashlib.sha256(b"0,1500,1\n").hexdigest()
    assert by_id[9]["collapsed_sha256"] == hashlib.sha256(b"same").hexdigest()
    assert by_id[5]["n_runs"] == 0 and by_id[5]["collapsed_sha256"] == hashlib.sha256(prose(1, 60_000).encode()).hexdigest()
    assert run_report(documents(spark, [])).collect() == []


def test_the_longest_run_is_reported(spark):
    text = "a a a a a a b c b c b c b c x y x y x y x y"
    row = run_report(documents(spark, [(1, text)])).first()
    assert tuple(row)[:6] == (1, 3, 6, 8, 2, 4000)
