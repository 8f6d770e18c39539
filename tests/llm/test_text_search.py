"""Near duplicates, repeated passages and benchmark items against brute-force versions."""

import random
from collections import Counter
from itertools import combinations

import pytest

from order_lake.llm import decontamination
from order_lake.llm import repeated_passages as passages
from order_lake.llm.components import connected_components
from order_lake.llm.decontamination import ItemIndex, _shingles, benchmark_matches
from order_lake.llm.near_duplicates import near_duplicates
from order_lake.llm.repeated_passages import repeated_passages

from .samples import changed, documents, prose


def shingles(text, n):
    words = (text or "").lower().split()
    return {tuple(words[i : i + n]) for i in range(max(1, len(words) - n + 1))} if words else set()


def smallest_reachable(nodes, links):
    root = {n: n for n in nodes}
    for _ in nodes:
        for a, b in links:
            root[a] = root[b] = min(root[a], root[b])
    return root


def test_components_of_a_long_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(100, 160)] + [(7, i) for i in range(200, 300)] + [(5, 5), (None, 3)]
    found = connected_components(spark.createDataFrame(links, "a long, b long"), "a", "b").collect()
    want = {i: 100 for i in range(101, 161)} | {i: 7 for i in range(200, 300)}
    assert {r["node"]: r["root"] for r in found if r["node"] != r["root"]} == want


@pytest.mark.parametrize("words,percent", [(3, 85), (5, 80)])
def test_near_duplicates_equal_all_pairs(spark, words, percent):
    rows, pick = [], random.Random(4)
    for group, size in enumerate((12, 30, 80, 400)):
        base = prose(group, size)
        rows += [changed(base, 1000 * group + i, pick.randrange(0, 1 + size // 25)) for i in range(40)]
        rows += [base, base, base + " end"]
    rows = list(enumerate([*rows, *(prose(500 + i, 50) for i in range(50)), None, "", "a b", "A  b"]))
    sets = {i: shingles(text, words) for i, text in rows}
    links = [
        (a, b) for a, b in combinations(sets, 2)
        if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])
    ]
    want = smallest_reachable(sets, links)
    found = near_duplicates(documents(spark, rows), words, percent).collect()
    assert {r["doc_id"]: (r["component_id"], r["n_shingles"]) for r in found} == {i: (want[i], len(sets[i])) for i in sets}
    assert all(r["kept"] == (r["doc_id"] == r["component_id"]) for r in found)


def repeated_words(rows, least=50):
    """Every word of a run of ``least`` words that another text holds too, by a search of all runs."""
    windows = {i: [tuple(text.split()[k : k + least]) for k in range(len(text.split()) - least + 1)] for i, text in rows}
    holders = Counter(w for found in windows.values() for w in set(found))
    return {(i, k + j) for i, found in windows.items() for k, w in enumerate(found) if holders[w] > 1 for j in range(least)}


@pytest.mark.parametrize("seed_docs", (5000, 3))
def test_overlapping_stretches_and_endless_repeats_equal_a_search_of_all_windows(spark, monkeypatch, seed_docs):
    monkeypatch.setattr(passages, "SEED_DOCS", seed_docs)
    monkeypatch.setattr(passages, "CELL_ROWS", 20 * seed_docs)
    pick, rows = random.Random(3), []
    bases = [prose(i, 90).split() for i in range(12)] + [(prose(50 + n, n, 9).split() * 400)[:400] for n in (1, 2, 3, 7, 13, 16, 17, 40)]
    for i in range(400):
        words = []
        for _ in range(pick.randrange(1, 5)):
            base = pick.choice(bases)
            size = pick.randrange(46, 56) if pick.random() < 0.8 else pick.randrange(60, 400)
            start = pick.randrange(max(1, len(base) - size))
            words += [*base[start : start + size], *prose(pick.randrange(10**6), pick.randrange(3), 5).split()]
        rows.append((i, " ".join(words)))
    rows = list({text: (i, text) for i, text in rows}.values())
    found = repeated_passages(documents(spark, rows)).collect()
    assert {(r["doc_id"], r["first_word"] + j) for r in found for j in range(r["n_words"])} == repeated_words(rows)


def test_a_match_longer_on_both_sides_than_on_either_is_found(spark):
    left, middle, right = prose(1, 8).split(), prose(2, 35).split(), prose(3, 7).split()
    whole = [*left, *middle, *right]
    rows = [(i, " ".join([*prose(10 + i, 30).split(), *whole, *prose(20 + i, 30).split()])) for i in range(2)]
    rows += [(2 + i, " ".join([*prose(30 + i, 30).split(), *whole[1:], *prose(40 + i, 30).split()])) for i in range(2)]
    rows += [(4 + i, " ".join([*prose(50 + i, 30).split(), *whole[:-1], *prose(60 + i, 30).split()])) for i in range(2)]
    found = repeated_passages(documents(spark, rows)).collect()
    assert sorted((r["doc_id"], r["first_word"], r["n_words"]) for r in found) == [(0, 30, 50), (1, 30, 50)]


def test_repeated_passages_cover_all_shared_windows(spark):
    shared = [prose(900 + i, n) for i, n in enumerate((49, 50, 51, 75, 300))]
    rows = [(i, prose(i, 200)) for i in range(20)]
    for i, passage in enumerate(shared):
        rows += [(100 * (i + 1) + k, f"{prose(2000 + 10 * i + k, 37 * k)} {passage}\n{prose(3000 + 10 * i + k, 60)}") for k in range(3)]
    rows += [(900, prose(5, 200)), (901, f"{prose(6001, 60)} " * 2), (902, "again " * 300)]
    found = repeated_passages(documents(spark, rows)).collect()
    assert {(r["doc_id"], r["first_word"] + j) for r in found for j in range(r["n_words"])} == repeated_words(rows)
    texts = dict(rows)
    for r in found:
        words = texts[r["doc_id"]].split()[r["first_word"] : r["first_word"] + r["n_words"]]
        assert texts[r["doc_id"]][r["start"] : r["end"]].split() == words


def test_longer_matches_around_a_frequent_seed_are_found(spark, monkeypatch):
    monkeypatch.setattr(passages, "SEED_DOCS", 20)
    monkeypatch.setattr(passages, "CELL_ROWS", 50)
    common = prose(1, 48)
    rows = [(i, f"{prose(1000 + i, 30)} {common} {prose(5000 + i // 2 if i < 60 else 7000 + i, 4)} {prose(9000 + i, 30)}") for i in range(300)]
    found = repeated_passages(documents(spark, rows)).collect()
    assert sorted((r["doc_id"], r["first_word"], r["n_words"]) for r in found) == [(i, 30, 52) for i in range(60)]


@pytest.mark.parametrize("pass_bytes", (decontamination.PASS_BYTES, 3000))
def test_benchmark_items_are_found_inside_long_documents(spark, monkeypatch, pass_bytes):
    monkeypatch.setattr(decontamination, "PASS_BYTES", pass_bytes)
    items = [(i, prose(700 + i, n)) for i, n in enumerate((5, 6, 9, 15, 33, 64, 65, 200))]
    rows = [(i, f"{prose(i, 3000)} {text}, {prose(50 + i, 40 * i)}") for i, text in items]
    rows += [(20, changed(items[7][1], 1, 4)), (21, changed(items[7][1], 2, 60)), (22, items[5][1][: len(items[5][1]) // 2]), (23, None)]
    sets = {i: shingles(text, 5) for i, text in rows}
    want = {
        (d, i): len(shingles(text, 5) & sets[d])
        for i, text in items for d in sets if len(shingles(text, 5) & sets[d]) >= 0.8 * len(shingles(text, 5))
    }
    found = benchmark_matches(documents(spark, rows), spark.createDataFrame(items, "item_id long, text string")).collect()
    assert {(r["doc_id"], r["item_id"]): r["n_shared"] for r in found} == want
    assert len(want) > len(items) - 2


def test_items_of_one_or_two_shingles_are_never_overlooked():
    items = [(i, prose(i, 5 + i % 2).encode()) for i in range(300)]
    index = ItemIndex(items, 5)
    for i, text in items:
        assert i in index.candidates(_shingles(f"{prose(1000 + i, 300)} {text.decode()} {prose(2000 + i, 300)}".encode(), 5))
