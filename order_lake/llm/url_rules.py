"""Allow and block rules for web addresses, indexed by their rarest literal token.

A rule is a regular expression with the literal tokens that every match contains:
whole words of an address, or four letters in a row of its host. An address fetches the
rules that are filed under one of its own tokens, and only those run. A rule is filed
under the token that fewest addresses hold.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import cache
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from order_lake.llm.frames import broadcast_if_small, saved, table

#: Publisher rules of the page report: verdict and host with path prefix.
PAGE_RULES = (("block", "net/"), ("allow", "example.net/en/"), ("block", "example.com/de/"), ("allow", "org/fr/"))

#: Words that mark unwanted sites, by subject: alone in a host or path, alone in a host, or anywhere in a host.
#: The first two also count in the plural.
UNWANTED = {
    "gambling": (
        "casino poker betting gambling roulette blackjack baccarat sportsbook bookmaker jackpot bingo",
        "bet gamble gambler wager slot lotto lottery", "casino sportsbet sportsbook pokerstar onlinepoker freebet",
    ),
    "adult": (
        "porn porno xxx escort hentai camgirl milf nsfw striptease hardcore-sex",
        "sex sexy nude erotic adult fetish hookup", "porno xxxvideo sexcam livesex hentai",
    ),
    "pharmacy": (
        "viagra cialis levitra tramadol xanax phentermine sildenafil tadalafil",
        "pill pharmacy pharmacies drugstore steroid meds", "viagra onlinepharmacy cheapmeds cheappills",
    ),
    "spam": (
        "spam spammer phishing malware spyware ransomware clickbait scam payday-loan",
        "backlink linkfarm giveaway replica doorway", "spamfarm linkfarm freemoney replicawatch paydayloan",
    ),
    "advertising": (
        "adserver adservice adclick adtracker popunder doubleclick clicktrack",
        "ad advert adx banner tracker tracking telemetry affiliate popup", "adserver adservice adtrack doubleclick clicktrack",
    ),
    "piracy": ("torrent warez keygen cracked-software", "crack nulled serialz", "torrent warez keygen"),
}

#: Rules that every task may hold, a few megabytes; more are joined to the addresses by their tokens.
HELD_RULES = 100_000
#: Addresses with one token that a single task takes in that join.
TOKEN_ROWS = 100_000
#: Letters in a row that index a rule for any part of a host name.
PART = 4

_TOKEN = re.compile("[a-z0-9]+")
_RULE = "name string, verdict string, pattern string, tokens array<string>, publisher boolean"
_RESULT = "page_id long, host string, path string, rule string, verdict string, pattern string"


class Rule(NamedTuple):
    """``pattern`` is searched in lower-cased host plus path; every match contains all ``tokens``."""

    name: str
    verdict: str
    pattern: str
    tokens: tuple[str, ...]
    publisher: bool = False


def _parts(name: str) -> list[str]:
    """All runs of ``PART`` letters or digits."""
    return [word[i : i + PART] for word in _TOKEN.findall(name) for i in range(len(word) - PART + 1)]


def site_rule(verdict: str, site: str) -> Rule:
    """A rule for a host with all its subdomains and the paths that start as given."""
    host, slash, path = site.partition("/")
    whole = path[: path.rfind("/") + 1]
    return Rule(
        site, verdict, rf"^(?:[^/]*\.)?{re.escape(host.lower())}{re.escape(slash + path)}",
        tuple(_TOKEN.findall(host.lower()) + _TOKEN.findall(whole.lower())), True,
    )


def word_rule(word: str) -> Rule:
    """A rule that blocks addresses in which ``word`` stands alone."""
    return Rule(word, "block", rf"(?i)(?<![a-z0-9]){re.escape(word)}(?![a-z0-9])", tuple(_TOKEN.findall(word.lower())))


def host_rule(word: str, part: bool = False) -> Rule:
    """A rule that blocks hosts in which ``word`` stands alone, or as any ``part`` of a name."""
    if part:
        return Rule(f"*{word}*/", "block", rf"^[^/]*{re.escape(word)}", tuple(_parts(word)))
    return Rule(f"{word}/", "block", rf"^(?:[^/]*[^a-z0-9/])?{re.escape(word)}(?![a-z0-9])", (word,))


def unwanted_rules() -> list[Rule]:
    """The general rules for unwanted sites of every subject."""
    rules = {}
    for anywhere, in_host, within in UNWANTED.values():
        for make, words in ((word_rule, anywhere), (host_rule, in_host)):
            for word in words.split():
                for form in (word, f"{word}s"):
                    rules[make(form).name] = make(form)
        rules |= {rule.name: rule for rule in (host_rule(word, part=True) for word in within.split())}
    return list(rules.values())


def split_url(url: str | None) -> tuple[str, str]:
    """Lower-cased host and path; both empty without ``://``."""
    _, mark, rest = (url or "").partition("://")
    host = re.match("[^/?#]*", rest)[0]
    path = re.match("[^?#]*", rest[len(host) :])[0]
    return re.sub("[A-Z]+", lambda m: m[0].lower(), host), path


def tokens(host: str, path: str) -> set[str]:
    """The tokens of an address; the empty one stands for rules that name none."""
    return {"", *_TOKEN.findall(f"{host}{path}".lower()), *_parts(host)}


def _tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for every token of every address."""
    for batch in batches:
        found = [tokens(*split_url(url)) for url in batch.column("url").to_pylist()]
        yield pa.RecordBatch.from_arrays([pa.array([t for some in found for t in some], pa.string())], ["token"])


def _addresses(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Host, path and tokens of every address."""
    for batch in batches:
        parts = [split_url(url) for url in batch.column("url").to_pylist()]
        columns = [pa.array([part[i] for part in parts], pa.string()) for i in (0, 1)]
        columns.append(pa.array([list(tokens(*part)) for part in parts], pa.list_(pa.string())))
        yield pa.RecordBatch.from_arrays([batch.column("row"), batch.column("page_id"), *columns], ["row", "page_id", "host", "path", "tokens"])


def _judge(batches: Iterator[pa.RecordBatch], filed: dict[str, list[Rule]]) -> Iterator[pa.RecordBatch]:
    compiled = cache(re.compile)
    for batch in batches:
        rows = []
        for url in batch.column("url").to_pylist():
            host, path = split_url(url)
            candidates = (rule for token in tokens(host, path) for rule in filed.get(token, ()))
            hits = [rule for rule in candidates if compiled(rule.pattern).search(host + path)]
            best = max(hits, key=lambda r: (r.publisher, len(r.name), r.verdict == "block", r.name), default=None)
            rows.append((
                host, path, best.name if best and best.publisher else None,
                best.verdict if best else "allow", best.name if best else None,
            ))
        columns = [pa.array(c, pa.string()) for c in zip(*rows)] or [pa.array([], pa.string())] * 5
        yield pa.RecordBatch.from_arrays([batch.column("page_id"), *columns], ["page_id", "host", "path", "rule", "verdict", "pattern"])


def _matching(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The candidate rows whose rule matches their address."""
    for batch in batches:
        compiled = cache(re.compile)
        columns = (batch.column(name).to_pylist() for name in ("pattern", "host", "path"))
        yield batch.filter(pa.array([bool(compiled(rule).search(host + path)) for rule, host, path in zip(*columns)], pa.bool_()))


def _filed(pages: DataFrame, rules: DataFrame) -> DataFrame:
    """Rules with the ``token`` that fewest addresses hold, without those whose token no address holds."""
    rule = ["name", "verdict", "pattern", "publisher"]
    named = rules.where("name is not null and verdict is not null and pattern is not null").select(
        "name", "verdict", "pattern", F.coalesce("publisher", F.lit(False)).alias("publisher"),
        F.explode(F.when(F.size("tokens") > 0, F.col("tokens")).otherwise(F.array(F.lit("")))).alias("token"),
    )
    seen = (
        pages.mapInArrow(_tokens, "token string")
        .join(broadcast_if_small(named.select("token").distinct()), "token")
        .groupBy("token").agg(F.count("*").alias("times"))
    )
    rarest = F.min(F.struct(F.coalesce("times", F.lit(0)).alias("times"), "token")).alias("rarest")
    return named.join(seen, "token", "left").groupBy(*rule).agg(rarest).select(*rule, "rarest.*").where("times > 0")


def _joined(pages: DataFrame, filed: DataFrame) -> DataFrame:
    """Verdicts by any number of rules: addresses and rules meet by a join on the token."""
    numbered = pages.withColumn("row", F.monotonically_increasing_id())
    parts = "row long, page_id long, host string, path string, tokens array<string>"
    addresses = saved(numbered.mapInArrow(_addresses, parts), "addresses")
    rows = addresses.select("row", "host", "path", F.explode("tokens").alias("token"))
    often = F.col("times") > TOKEN_ROWS
    common = filed.where(often)
    candidates = rows.join(broadcast_if_small(common), "token").unionByName(
        rows.join(broadcast_if_small(common.select("token").distinct()), "token", "left_anti").join(filed.where(~often), "token")
    )
    hits = candidates.select("row", "host", "path", "name", "verdict", "pattern", "publisher")
    order = F.struct("publisher", F.length("name").alias("size"), (F.col("verdict") == "block").alias("blocks"), "name", "verdict")
    best = hits.mapInArrow(_matching, hits.schema).groupBy("row").agg(F.max(order).alias("best"))
    return addresses.join(best, "row", "left").select(
        "page_id", "host", "path", F.when(F.col("best.publisher"), F.col("best.name")).alias("rule"),
        F.coalesce("best.verdict", F.lit("allow")).alias("verdict"), F.col("best.name").alias("pattern"),
    )


def judge_urls(pages: DataFrame, rules: Iterable[Rule] | DataFrame) -> DataFrame:
    """A verdict for every row of ``pages`` (``page_id``, ``url``; other columns are ignored).

    ``rules`` are ``Rule`` objects or a table with their fields as columns, of any number;
    rows without name, verdict or pattern are ignored. Publisher rules come before general
    ones; among them the longest name wins, and of two equally long ones the blocking one.
    Without a match the verdict is ``allow``. ``rule`` names the publisher rule that decided,
    ``pattern`` any rule that did. A null address, or one without ``://``, has empty parts
    and is allowed.
    """
    pages = pages.select("page_id", "url")
    if not isinstance(rules, DataFrame):
        rules = pages.sparkSession.createDataFrame(list(rules), _RULE)
    filed = saved(_filed(pages, rules), "rules")
    if filed.count() > HELD_RULES:
        return _joined(pages, filed)
    held = defaultdict(list)
    for row in filed.collect():
        held[row["token"]].append(Rule(row["name"], row["verdict"], row["pattern"], (row["token"],), row["publisher"]))
    return pages.mapInArrow(lambda batches: _judge(batches, dict(held)), _RESULT)


def page_verdicts(spark, tables_dir: str) -> DataFrame:
    """Verdicts for the addresses of all pages by the publisher rules and the general rules."""
    rules = [*(site_rule(*rule) for rule in PAGE_RULES), *unwanted_rules()]
    return judge_urls(table(spark, tables_dir, "pages"), rules)
