"""Page language by Bayesian fusion of text, markup, address and host evidence.

The text likelihood is a naive Bayes model over byte trigrams, counted over all
documents of known language. What a page declares in its markup and its address,
and what is known of its host, are weighed by how well they agree with the text over
all pages. A host's prior leans on that of its domain, and this on that of all pages.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from order_lake.llm.bytegrams import TERMS, counts
from order_lake.llm.frames import saved, table, texts

#: Trigrams that count as independent evidence; longer texts are scaled down to it.
FULL_EVIDENCE = 60
#: Pages that a prior of the level above weighs.
PRIOR_PAGES = 5.0

_OPENING = re.compile(rb"(?i)<(?:(script|style)\b|(!--))?")
_CLOSING = {b"script": re.compile(rb"(?i)</script\s*>"), b"style": re.compile(rb"(?i)</style\s*>"), b"!--": re.compile(rb"-->")}
_PARTIAL = "lang string, term int, n long"


def _partial_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Trigram counts by language over all rows of a task."""
    total: dict[str, np.ndarray] = {}
    for batch in batches:
        for lang, text in zip(batch.column("lang").to_pylist(), texts(batch)):
            total[lang] = total.get(lang, 0) + counts((text or b"").lower())
    for lang, n in total.items():
        yield pa.RecordBatch.from_pydict({
            "lang": pa.array([lang] * TERMS), "term": pa.array(np.arange(TERMS, dtype=np.int32)), "n": pa.array(n)
        })


def train(docs: DataFrame) -> tuple[list[str], np.ndarray]:
    """Languages of ``docs`` (``text``, ``lang``) and the log-likelihood of each term in each.

    All rows with a language are counted. The driver receives one number per language and term.
    """
    found = docs.where("lang is not null").select("lang", "text").mapInArrow(_partial_counts, _PARTIAL)
    found = saved(found.groupBy("lang", "term").agg(F.sum("n").alias("n")), "trigrams")
    languages = sorted(row["lang"] for row in found.select("lang").distinct().collect())
    likelihood = np.full((len(languages), TERMS), 0.5)
    number = {lang: i for i, lang in enumerate(languages)}
    for row in found.collect():
        likelihood[number[row["lang"]], row["term"]] += row["n"]
    return languages, np.log(likelihood / likelihood.sum(axis=1, keepdims=True))


def visible_text(html: bytes | None) -> bytes:
    """A page without scripts, styles, comments and tags; what is never closed stays as text."""
    html = html or b""
    parts, at, unclosed = [], 0, set()
    while opening := _OPENING.search(html, at):
        kind = (opening[1] or opening[2] or b"").lower()
        end = None
        if kind and kind not in unclosed:
            closing = _CLOSING[kind].search(html, opening.end())
            end = closing.end() if closing else unclosed.add(kind)
        if end is None:
            end = html.find(b">", opening.start()) + 1
            if not end:
                break
        parts.append(html[at : opening.start()])
        at = end
    return b" ".join([*parts, html[at:]])


def _likelihoods(batches: Iterator[pa.RecordBatch], model: np.ndarray) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for html in texts(batch, "html"):
            n = counts(visible_text(html).lower())
            evidence = model @ n * min(1.0, FULL_EVIDENCE / max(1, n.sum()))
            rows.append(evidence - evidence.max(initial=-np.inf) if len(model) else evidence)
        column = pa.array(rows, pa.list_(pa.float64()))
        yield batch.drop_columns(["html"]).append_column("text", column)


def _counts_by_language(guess: str, languages: list[str]) -> Column:
    return F.array(*(F.count_if(F.col(guess) == lang).cast("double") for lang in languages))


def _less(counts_: Column, own: Column) -> Column:
    """Counts of pages by language without the page itself, whose text is judged already."""
    return F.zip_with(counts_, own, lambda n, one: n - one)


def _smoothed(own: Column, above: Column) -> Column:
    """Shares of the languages in ``own`` counts, leaning on the shares of the level above."""
    total = F.aggregate(own, F.lit(0.0), lambda total, n: total + n) + PRIOR_PAGES
    return F.zip_with(own, above, lambda n, share: (n + PRIOR_PAGES * share) / total)


def identify_languages(pages: DataFrame, docs: DataFrame) -> DataFrame:
    """The most likely language of every row of ``pages``.

    ``pages`` has ``page_id``, ``url`` and ``html``, ``docs`` has ``text`` and ``lang``;
    other columns are ignored. Returns ``page_id``, ``lang``, its ``probability``,
    ``text_lang`` (by the text alone), ``declared`` (``lang`` of the markup),
    ``address`` (language code in the path, else the last part of the host) and
    ``host``. Missing parts are no evidence, so an empty page gets its host's usual
    language. Without documents of known language ``lang`` is null.
    """
    languages, model = train(docs)
    host = F.lower(F.regexp_extract("url", r"://([^/?#:]*)", 1))
    code = F.regexp_extract(F.lower("url"), r"://[^/?#]*/([a-z]{2})(?:[/?#-]|$)", 1)
    blank = F.lit("")
    read = pages.select(
        "page_id",
        F.coalesce(host, blank).alias("host"),
        F.nullif(F.lower(F.regexp_extract("html", r"(?i)<html[^>]*\blang\s*=\s*[\"']?([a-z]{2,3})", 1)), blank).alias("declared"),
        F.nullif(F.coalesce(F.nullif(code, blank), F.regexp_extract(host, r"\.([a-z]+)$", 1)), blank).alias("address"),
        "html",
    )
    if not languages:
        empty = F.lit(None).cast("string")
        return read.select("page_id", empty.alias("lang"), F.lit(None).cast("double").alias("probability"), empty.alias("text_lang"), "declared", "address", "host")
    names = F.array(*map(F.lit, languages))

    def best(scores: str) -> Column:
        return F.get(names, (F.array_position(scores, F.array_max(scores)) - 1).cast("int"))

    schema = "page_id long, host string, declared string, address string, text array<double>"
    judged = saved(
        read.mapInArrow(lambda rows: _likelihoods(rows, model), schema)
        .withColumn("guess", best("text"))
        .withColumn("domain", F.regexp_extract("host", r"([^.]+\.[^.]+)$", 1)),
        "likelihoods",
    )
    overall = judged.agg(_counts_by_language("guess", languages).alias("n")).first()["n"]
    every = F.array(*(F.lit((n + 1) / (sum(overall) + len(languages))) for n in overall))
    hosts = judged.groupBy("domain", "host").agg(_counts_by_language("guess", languages).alias("host_pages"))
    domains = hosts.groupBy("domain").agg(
        F.array(*(F.sum(F.get("host_pages", F.lit(i))) for i in range(len(languages)))).alias("domain_pages")
    )
    own = F.transform(names, lambda name: name.eqNullSafe(F.col("guess")).cast("double"))
    fused = judged.join(hosts.join(domains, "domain").select("host", "host_pages", "domain_pages"), "host").withColumn("own", own)
    prior = _smoothed(_less(F.col("host_pages"), F.col("own")), _smoothed(_less(F.col("domain_pages"), F.col("own")), every))
    total = F.zip_with("text", prior, lambda text, share: text + F.log(share))
    for key in ("declared", "address"):
        # Likelihood of the value given the language, from the text's verdicts on all other pages.
        pages_with = judged.where(F.col(key).isNotNull()).groupBy(key).agg(_counts_by_language("guess", languages).alias(f"{key}_pages"))
        values = judged.agg(F.count_distinct(key)).first()[0]
        others = _less(F.array(*map(F.lit, overall)), F.col("own"))
        evidence = F.zip_with(
            _less(F.col(f"{key}_pages"), F.col("own")), others, lambda n, all_: F.log((n + 0.5) / (all_ + 0.5 * (values + 1)))
        )
        fused = fused.join(pages_with, key, "left")
        total = F.zip_with(total, F.coalesce(evidence, F.array_repeat(F.lit(0.0), len(languages))), lambda a, b: a + b)
    odds = F.aggregate("total", F.lit(0.0), lambda sum_, score: sum_ + F.exp(score - F.array_max("total")))
    return fused.withColumn("total", total).select(
        "page_id", best("total").alias("lang"), (1 / odds).alias("probability"), F.col("guess").alias("text_lang"),
        "declared", "address", "host",
    )


def page_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every page, with the text model counted over all documents."""
    return identify_languages(table(spark, tables_dir, "pages"), table(spark, tables_dir, "documents"))
