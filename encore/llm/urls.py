"""Which web addresses to keep: listed rules first, a classifier of the words in the address for the rest.

Host names run words together.  A unigram model, counted over the words of the pages, splits each name into
its most probable words (Viterbi).  A multinomial naive Bayes over the host's and the path's words, taught
by the addresses that the rules decide, then judges the others.
"""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.llm.tables import table, written

#: (verdict, host and start of the path); the longest that fits decides.
RULES = (("allow", "org/"), ("block", "example.org/es/"), ("block", "example.org/en/1"), ("allow", "com/fr/"), ("block", "com/de/"))
LONGEST_WORD = 20
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host in lower case and path; both empty if the address is null or has no ``://``."""
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    part = lambda i: F.coalesce(F.regexp_extract(url, pattern, i), F.lit(""))
    return F.translate(part(1), _UPPER, _LOWER), part(2)


def fitting_rule(host: Column, path: Column, rules: tuple[tuple[str, str], ...]) -> tuple[Column, Column]:
    """Verdict and text of the longest rule that fits the host or a domain above it; null if none does."""
    verdict = rule = F.lit(None).cast("string")
    for decision, text in sorted(rules, key=lambda r: len(r[1])):
        domain, start = text.split("/", 1)
        fits = ((host == domain) | host.endswith("." + domain)) & path.startswith("/" + start)
        verdict, rule = F.when(fits, decision).otherwise(verdict), F.when(fits, text).otherwise(rule)
    return verdict, rule


def _words(text: Column) -> Column:
    return F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}]+|[0-9]+"), F.lit(0))


def split_names(names: DataFrame, counts: DataFrame) -> DataFrame:
    """``(name, words)``: the most probable words that ``names (name)`` consist of, by ``counts (word, n)``.

    A part that is no known word costs more with each letter.  Ties go to the longer first word.
    """
    total = counts.agg(F.sum("n")).first()[0] or 1
    size = F.length("name")
    ends = lambda i: F.sequence(F.lit(1), F.least(size - i + 1, F.lit(LONGEST_WORD)))
    parts = F.flatten(F.transform(F.sequence(F.lit(1), size), lambda i: F.transform(ends(i), lambda n: F.substring("name", i, n))))
    names = names.where("name != ''").distinct()
    known = (
        names.select("name", F.explode(F.array_distinct(parts)).alias("word")).join(counts, "word")
        .groupBy("name").agg(F.map_from_entries(F.collect_list(F.struct("word", "n"))).alias("known"))
    )

    @F.pandas_udf("array<string>")
    def best(names: pd.Series, known: pd.Series) -> pd.Series:
        def split(name: str, counts: dict[str, int]) -> list[str]:
            found: list[tuple[float, int]] = [(0.0, 0)]  # for each end: log probability and start of the last word
            for end in range(1, len(name) + 1):
                found.append(max(
                    (found[start][0] + (math.log(n / total) if (n := counts.get(name[start:end])) else -math.log(total) - 2.3 * (end - start)), -start)
                    for start in range(max(0, end - LONGEST_WORD), end)
                ))
            words, end = [], len(name)
            while end:
                start = -found[end][1]
                words.append(name[start:end])
                end = start
            return words[::-1]

        return pd.Series([split(n, dict(k) if k is not None else {}) for n, k in zip(names, known)], dtype=object)

    return names.join(known, "name", "left").select("name", best("name", "known").alias("words"))


def judge_urls(pages: DataFrame, rules: tuple[tuple[str, str], ...] = RULES) -> DataFrame:
    """``(page_id, host, path, rule, verdict)`` for each row of ``pages (page_id, url, html)``.

    Where the rules decide nothing, or only ever one way, all other addresses are allowed.  So are ties.
    """
    host, path = url_parts(F.col("url"))
    verdict, rule = fitting_rule(F.col("host"), F.col("path"), rules)
    judged = written(
        pages.select("page_id", host.alias("host"), path.alias("path")).withColumns({"rule": rule, "decided": verdict, "row": F.monotonically_increasing_id()}), "urls"
    )
    counts = pages.select(F.explode(_words(F.regexp_replace("html", "<[^>]*>", " "))).alias("word")).where(F.length("word").between(2, LONGEST_WORD)).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    hosts = judged.groupBy("host").agg(F.count("rule").alias("n")).select("host")
    named = hosts.select("host", F.explode(_words(F.col("host"))).alias("name"))
    host_words = named.join(split_names(named.select("name"), counts), "name").select("host", F.explode("words").alias("word"))
    host_words = written(host_words.groupBy("host", "word").agg(F.count(F.lit(1)).alias("times")), "host_words")
    # A host's words count once for each of its pages, so its pages are counted first.
    by_host = judged.where("decided is not null").groupBy("host", "decided").agg(F.count(F.lit(1)).alias("pages"))
    of_hosts = by_host.join(host_words, "host").select("decided", F.concat(F.lit("host "), "word").alias("word"), (F.col("pages") * F.col("times")).alias("n"))
    path_words = judged.select("row", "decided", F.explode(_words(F.col("path"))).alias("word")).withColumn("word", F.concat(F.lit("path "), "word"))
    taught = of_hosts.union(path_words.where("decided is not null").groupBy("decided", "word").agg(F.count(F.lit(1)).alias("n")))
    side = lambda v, x: F.coalesce(F.sum(F.when(F.col("decided") == v, F.col(x))), F.lit(0))
    seen = written(taught.groupBy("word").agg(side("block", "n").alias("block"), side("allow", "n").alias("allow")), "url_words")
    size, block, allow = seen.agg(F.count("word"), F.sum("block"), F.sum("allow")).first()
    blocked, allowed = by_host.agg(side("block", "pages"), side("allow", "pages")).first()
    if not blocked or not allowed:
        return judged.select("page_id", "host", "path", "rule", F.coalesce("decided", F.lit("allow")).alias("verdict"))
    unknown = math.log((allow + size) / (block + size))
    weights = seen.select("word", (F.log((F.col("block") + 1) / (F.col("allow") + 1)) + unknown).alias("w"))
    weigh = lambda words: words.join(weights, "word", "left").withColumn("w", F.coalesce("w", F.lit(unknown)))
    host_score = weigh(host_words.withColumn("word", F.concat(F.lit("host "), "word"))).groupBy("host").agg(F.sum(F.col("w") * F.col("times")).alias("host_w"))
    path_score = weigh(path_words.where("decided is null").select("row", "word")).groupBy("row").agg(F.sum("w").alias("path_w"))
    score = F.lit(math.log(blocked / allowed)) + F.coalesce("host_w", F.lit(0.0)) + F.coalesce("path_w", F.lit(0.0))
    return judged.join(host_score, "host", "left").join(path_score, "row", "left").select(
        "page_id", "host", "path", "rule", F.coalesce("decided", F.when(score > 0, "block").otherwise("allow")).alias("verdict")
    )


def page_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Judge the address of every page."""
    return judge_urls(table(spark, source_dir, "pages"))
