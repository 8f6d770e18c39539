"""Personal data, address rules, languages, quality, line rules, shards and packing."""

import random
import re
from collections import Counter
from math import comb
from time import perf_counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from order_lake.llm import url_rules
from order_lake.llm.language import identify_languages, visible_text
from order_lake.llm.line_rules import judge_documents
from order_lake.llm.packing import best_fit, pack, packed_documents
from order_lake.llm.personal_data import find_spans, luhn, redact_text
from order_lake.llm.quality_model import fit, main_axes, quality_scores
from order_lake.llm.sharding import communication_matrix, draw_good, shuffle_into_shards
from order_lake.llm.url_rules import PAGE_RULES, Rule, judge_urls, site_rule, split_url, unwanted_rules, word_rule

from .samples import changed, documents, prose

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def plain_spans(text):
    """The basic kinds by scanning the whole text with each pattern."""
    found = []
    for kind, pattern in PLAIN.items():
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m[0])
            good = {
                "email": True,
                "ip": all(int(part) <= 255 for part in m[0].split(".")) if kind == "ip" else False,
                "card": 12 <= len(digits) <= 19 and luhn(digits),
                "phone": 9 <= len(digits) <= 15,
            }[kind]
            if good:
                found.append((kind, *m.span()))
    return sorted(found, key=lambda s: (s[1], list(PLAIN).index(s[0])))


@settings(max_examples=1500, deadline=None)
@given(st.text(alphabet="aZé1234567890+-. ()@@..%_\n", max_size=60))
def test_spans_equal_a_plain_scan(text):
    assert [s for s in find_spans(text) if s[0] in PLAIN] == plain_spans(text)


def test_spans_of_every_kind_and_redaction():
    # All personal data here is made up for the test.
    text = (
        "é ann.lee@mail.example.com at 10.0.0.255 or 10.0.0.256, card 4539 1488 0343 6467, call +1 (415) 555-0100; "
        'token = "abcdef0123456789abcd" ftp://bob:pw@files.example.org IBAN GB82 WEST 1234 5698 7654 32.'
    )
    kinds = Counter(kind for kind, _, _ in find_spans(text))
    assert {"email", "ip", "card", "phone", "login", "secret", "account"} <= set(kinds) and kinds["ip"] == 1
    assert redact_text("write to ann@example.com now") == "write to <email> now"
    assert redact_text(None) is None and redact_text("") == ""


def test_long_logins_short_passwords_tokens_and_accounts_are_redacted_whole():
    # All names, passwords, tokens and accounts here are made up for the test.
    long = "u" * 80
    cases = {
        "IBAN DE89 3704 0044 0532 0130 00 BIC COBADEFFXXX": "IBAN <account> BIC COBADEFFXXX",
        "IBAN DE89 3704 0044 0532 0130 01 BIC": "IBAN DE89 3704 0044 0532 0130 01 BIC",
        "password: hi!7, then": "password: <secret>, then",
        "The secret: never give up. Password : see the manual": "The secret: never give up. Password : see the manual",
        "SECRET: KEEP OUT! The token: it's lost": "SECRET: KEEP OUT! The token: it's lost",
        "password=hunter apiKey: x7Gq api-key = 'abc'": "password=<secret> apiKey: <secret> api-key = '<secret>'",
        "iban: DE89 3704 0044 0532 0130 00": "iban: <account>",
        'password="two words" x': 'password="<secret>" x',
        '{"token":"eyJh.eyJz.c2ln","n":1}': '{"token":"<secret>","n":1}',
        "token: Bearer eyJh.eyJz.c2ln.": "token: Bearer <secret>.",
        f"ftp://{long}:{long}@/x": "ftp://<login>@/x",
    }
    assert {text: redact_text(text) for text in cases} == cases


def test_address_rules(spark):
    urls = {
        "http://a.net/x": ("net/", "block"), "https://www.Example.NET/en/1?q": ("example.net/en/", "allow"),
        "http://example.com/de/": ("example.com/de/", "block"), "http://notexample.com/de/": (None, "allow"),
        "http://x.org/fr/a#b": ("org/fr/", "allow"), "http://a.net": (None, "allow"), "http://a.net?x=/": (None, "allow"),
        "https://casino-win.example.com/en": (None, "block"), "http://occasinos.example.com/": (None, "allow"),
        "no address": (None, "allow"), None: (None, "allow"),
    }
    rules = [*(site_rule(*rule) for rule in PAGE_RULES), word_rule("casino")]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    found = {r["page_id"]: (r["rule"], r["verdict"]) for r in judge_urls(pages, rules).collect()}
    assert found == dict(enumerate(urls.values()))


def test_general_rules_block_unwanted_hosts_and_word_forms(spark):
    # The addresses are made up for the test.
    bad = ["free-bets.com/a", "best-casinos.org/", "mycasino24.com/", "cheap-pills.net/", "spam-farm.com/x", "ads-track.io/p", "a.com/torrents/1"]
    good = ["news.example.com/adult-education", "alphabet.com/", "specialist.org/", "shadows.com/", "a.com/pills-and-health", "middlesex.ac.uk/"]
    pages = spark.createDataFrame(list(enumerate(f"http://{url}" for url in bad + good)), "page_id long, url string")
    found = {r["page_id"]: r["verdict"] for r in judge_urls(pages, unwanted_rules()).collect()}
    assert [found[i] for i in range(len(found))] == ["block"] * len(bad) + ["allow"] * len(good)


@pytest.mark.parametrize("held,token_rows", ((100_000, 100_000), (0, 100_000), (0, 20)))
def test_indexed_rules_equal_a_trial_of_all_rules(spark, monkeypatch, held, token_rows):
    monkeypatch.setattr(url_rules, "HELD_RULES", held)
    monkeypatch.setattr(url_rules, "TOKEN_ROWS", token_rows)
    pick = random.Random(5)
    rules = [*(site_rule(*rule) for rule in PAGE_RULES), *unwanted_rules(), Rule("digits", "block", "[0-9]{5}", ())]
    names = ["my", "best", "www", "-", ".", "24", "12345", "example", *(re.sub("[^a-z-]", "", rule.name) for rule in unwanted_rules())]
    # The addresses are made up for the test.
    urls = [
        f"http://{''.join(pick.choices(names, k=pick.randrange(1, 4)))}.{pick.choice(('com', 'NET', 'org'))}/"
        f"{pick.choice(('en/', 'fr/', 'de/', 'Casino', ''))}{pick.choice(names)}?q"
        for _ in range(600)
    ]
    urls += [None, "", "no address", "http://", urls[0]]

    def verdict(url):
        host, path = split_url(url)
        hits = [r for r in rules if re.search(r.pattern, host + path)]
        best = max(hits, key=lambda r: (r.publisher, len(r.name), r.verdict == "block", r.name), default=None)
        return (host, path, best.name if best and best.publisher else None, best.verdict if best else "allow", best and best.name)

    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    found = judge_urls(pages, rules).collect()
    assert {r["page_id"]: tuple(r)[1:] for r in found} == {i: verdict(url) for i, url in enumerate(urls)}
    assert len(found) == len(urls)
    assert all(rule.tokens for rule in unwanted_rules())


def test_rules_of_a_table(spark):
    table = spark.createDataFrame(
        [("a.com", "block", "^a[.]com", ["com", "a"], None), (None, "block", "", [], True), ("all", "allow", "b", None, True)],
        "name string, verdict string, pattern string, tokens array<string>, publisher boolean",
    )
    pages = spark.createDataFrame([(1, "http://a.com/"), (2, "http://a.com/b"), (3, None)], "page_id long, url string")
    found = {r["page_id"]: (r["rule"], r["verdict"], r["pattern"]) for r in judge_urls(pages, table).collect()}
    assert found == {1: (None, "block", "a.com"), 2: ("all", "allow", "all"), 3: (None, "allow", None)}


def test_language_leans_on_markup_and_host_when_the_text_is_silent(spark):
    words = {"en": "the house and the tree with water ", "de": "das haus und der baum mit wasser "}
    docs = spark.createDataFrame([(text * 20, lang) for lang, text in words.items()], "text string, lang string")
    pages = [(i, f"http://{lang}.example.org/{i}", f"<html lang='{lang}'><p>{words[lang] * 5}</p>") for i, lang in enumerate(["en"] * 9 + ["de"] * 9)]
    pages += [(90, "http://de.example.org/x", "<html><p></p>"), (91, "http://new.example.org/x", "<html lang='de'>"), (92, None, None)]
    found = identify_languages(spark.createDataFrame(pages, "page_id long, url string, html string"), docs).collect()
    lang = {r["page_id"]: r["lang"] for r in found}
    assert [lang[i] for i in range(18)] == ["en"] * 9 + ["de"] * 9 and lang[90] == lang[91] == "de" and lang[92]


def test_quality_of_documents_outside_the_sample(spark):
    rows = [(i, prose(i, 80) if i % 2 else " ".join(f"{w}###" for w in prose(i, 80).split())) for i in range(400)]
    docs = documents(spark, rows)
    labels = docs.where("doc_id < 300").select("doc_id", (F.col("doc_id") % 2).cast("int").alias("label"))
    found = quality_scores(docs, fit(docs, labels, max_examples=200)).where("doc_id >= 300").collect()
    assert all((r["score"] >= 0.7) == (r["doc_id"] % 2 == 1) for r in found)


def plain_measures(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    seen = Counter(windows)
    lines = [line for line in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return (
        len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)),
        len({i + k for i, w in enumerate(windows) if seen[w] > 1 for k in range(5)}),
    )


def test_line_rules_measure_and_reject_boilerplate(spark):
    cases = [None, "", " \n", "a b\na b\n\nA b", "x " * 40, "é# ü| a b c d e é# ü| a b c d e", f"{prose(1, 30)} {prose(1, 30)}"]
    banner = prose(5, 40)
    rows = list(enumerate(cases)) + [(100 + i, f"{banner}\n{prose(100 + i, 12)}") for i in range(40)]
    rows += [(200 + i, f"{banner}\n{prose(200 + i, 90)}") for i in range(40)] + [(300 + i, prose(9, 50)) for i in range(40)]
    found = {r["doc_id"]: r for r in judge_documents(documents(spark, rows)).collect()}
    for i, text in rows:
        r = found[i]
        assert (r["n_words"], r["word_chars"], r["n_symbols"], r["n_dup_lines"], r["n_repeat_words"]) == plain_measures(text)
    assert [found[i]["kept"] for i in (100, 200, 300)] == [False, True, True]


def test_boilerplate_lines_are_removed_from_the_text(spark):
    banner = "Read more: 17 comments"
    rows = [(i, f"{banner.replace('17', str(i))}\n\n{prose(i, 30)}\n{banner.upper()} ") for i in range(30)]
    rows += [(3, rows[3][1]), (50, f"{prose(50, 30)}\n"), (51, f"{prose(51, 8)}\n{banner}"), (52, None)]
    found = sorted((r["doc_id"], r["clean_text"], r["kept"]) for r in judge_documents(documents(spark, rows)).collect() if r["doc_id"] != 52)
    want = [(i, f"\n{prose(i, 30)}", True) for i in [*range(30), 3]]
    assert found == sorted([*want, (50, f"{prose(50, 30)}\n", True), (51, prose(51, 8), False)])


def test_shards_are_exact_and_mixed(spark):
    matrix = communication_matrix([5, 0, 1000, 17], 8, seed=3)
    assert matrix.sum(axis=1).tolist() == [5, 0, 1000, 17] and np.ptp(matrix.sum(axis=0)) <= 1
    found = shuffle_into_shards(spark.range(10_003).toDF("doc_id"), 8).collect()
    slots = {s: sorted(r["slot"] for r in found if r["shard"] == s) for s in range(8)}
    assert all(x == list(range(len(x))) and len(x) in (1250, 1251) for x in slots.values())
    assert sorted(r["doc_id"] for r in found) == list(range(10_003))
    order = [r["doc_id"] for r in sorted(found, key=lambda r: (r["shard"], r["slot"]))]
    assert abs(np.corrcoef(order, range(len(order)))[0, 1]) < 0.05


def test_best_fit_takes_the_tightest_compatible_bin():
    pieces = [(70, 1, 1), (60, 2, 2), (30, 1, 4), (30, 4, 8), (100, 8, 16), (10, 1, 32)]
    assert best_fit(pieces, 100) == [(0, 0), (1, 0), (1, 1), (0, 1), (2, 0), (3, 0)]


def plain_best_fit(pieces, capacity):
    """Look at every open bin for each piece."""
    bins, placed = [], []
    for length, source, cluster in pieces:
        fits = [
            (left, i) for i, (left, sources, clusters, _) in enumerate(bins)
            if left >= length and left and not sources & source and not clusters & cluster
        ]
        at = min(fits)[1] if fits else len(bins)
        if not fits:
            bins.append((capacity, 0, 0, 0))
        left, sources, clusters, held = bins[at]
        placed.append((at, held))
        bins[at] = (left - length, sources | source, clusters | cluster, held + 1)
    return placed


@settings(max_examples=400, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 20), st.integers(0, 3), st.integers(0, 5)), max_size=60))
def test_best_fit_equals_a_linear_search(rows):
    pieces = [(length, 1 << source, 1 << cluster) for length, source, cluster in rows]
    assert best_fit(pieces, 20) == plain_best_fit(pieces, 20)


def test_packing_holds_every_word_and_keeps_like_texts_apart(spark):
    rows = [(i, prose(i % 150, 20 + 7 * (i % 90)), f"s{i % 7}") for i in range(300)] + [(900, prose(900, 1234), "s0"), (901, "", "s1")]
    found = pack(documents(spark, rows), capacity=500).collect()
    words = {i: len(text.split()) for i, text, _ in rows}
    for i, n in words.items():
        own = sorted((r["first_word"], r["n_words"]) for r in found if r["doc_id"] == i)
        assert sum(n for _, n in own) == n and all(a + k == b for (a, k), (b, _) in zip(own, own[1:]))
    source, text = ({r[0]: r[k] for r in rows} for k in (2, 1))
    bins = {}
    for r in found:
        bins.setdefault(r["sequence_id"], []).append(r)
    for members in bins.values():
        assert sum(r["n_words"] for r in members) <= 500
        assert len({source[r["doc_id"]] for r in members}) == len(members) == len({text[r["doc_id"]] for r in members})


def test_packed_pieces_hold_the_whole_text(spark):
    rows = [(1, " a\tb\n\nc é  d\n"), (1, " a\tb\n\nc é  d\n"), (1, "other"), (2, ""), (3, None), (None, "x y z")]
    found = pack(documents(spark, rows), capacity=2).collect()
    assert all(len((r["text"] or "").split()) == r["n_words"] for r in found)
    texts = Counter((r["doc_id"], r["piece"], r["text"]) for r in found)
    cut = {(1, 0, " a\tb\n\n"): 2, (1, 1, "c é  "): 2, (1, 2, "d\n"): 2, (1, 0, "other"): 1}
    assert texts == cut | {(2, 0, ""): 1, (3, 0, None): 1, (None, 0, "x y "): 1, (None, 1, "z"): 1}


def test_near_copies_of_different_sources_never_share_a_sequence(spark, tmp_path):
    rows = [(10 * i + k, changed(prose(i, 100), k, k % 2), f"s{k}") for i in range(5) for k in range(6)]
    documents(spark, [*rows, (None, prose(1, 100), "s9")]).write.parquet(f"{tmp_path}/documents.parquet")
    found = [(r["sequence_id"], r["doc_id"] // 10) for r in packed_documents(spark, str(tmp_path)).collect() if r["doc_id"] is not None]
    assert len(found) == len(set(found)) == len(rows)


def test_draws_from_an_urn_follow_the_exact_chances():
    random = np.random.default_rng(4)
    for good, bad, draws in ((30, 50, 20), (3, 4000, 900), (5, 2, 6)):
        found = Counter(draw_good(random, good, bad, draws) for _ in range(20_000))
        for k in range(max(0, draws - bad), min(good, draws) + 1):
            chance = comb(good, k) * comb(bad, draws - k) / comb(good + bad, draws)
            assert abs(found[k] / 20_000 - chance) < 5 * (chance / 20_000) ** 0.5 + 1e-4


def test_draws_from_a_very_large_urn():
    good, bad, draws = 10**12, 7 * 10**12, 10**10
    found = np.array([draw_good(np.random.default_rng(seed), good, bad, draws) for seed in range(3000)], dtype=float)
    spread = (draws * (1 / 8) * (7 / 8) * (1 - draws / (good + bad))) ** 0.5
    assert abs(found.mean() - draws / 8) < 4 * spread / 3000**0.5 and abs(found.std() / spread - 1) < 0.06


@settings(max_examples=500, deadline=None)
@given(st.lists(st.sampled_from(["<", ">", "a", "<script", "</script >", "<!--", "-->", "<STYLE>", "</style>", " ", "scripts"]), max_size=25).map("".join))
def test_markup_is_removed_as_by_one_pattern(html):
    pattern = rb"(?is)<(script|style)\b.*?</\1\s*>|<!--.*?-->|<[^>]*>"
    assert visible_text(html.encode()) == re.sub(pattern, b" ", html.encode())


def test_damaged_markup_takes_linear_time():
    start = perf_counter()
    for part in (b"<", b"<script", b"<!--", b"<script>"):
        visible_text(part * 1_000_000)
    assert perf_counter() - start < 20


def test_main_axes_equal_the_leading_eigenvectors():
    random = np.random.default_rng(2)
    vectors = (random.standard_normal((300, 60)) * 0.8 ** np.arange(60)).astype(np.float32)
    values, exact = np.linalg.eigh(vectors.T @ vectors)
    found = main_axes(vectors, 8)
    assert np.allclose(np.abs(found.T @ exact[:, ::-1][:, :8]), np.eye(8), atol=1e-2)
