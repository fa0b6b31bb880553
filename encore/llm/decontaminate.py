"""Benchmark decontamination: find the test items' word n-grams in training text.

The n-grams of the benchmark, made of normalised words, form a set that is copied to
every task.  Each document's windows are looked up in it as whole strings, so a hit is
verified by the lookup itself.  Documents can then be dropped, or the hit words.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.llm.tables import table

WINDOW_WORDS = 10
MAX_COPIED_WINDOWS = 1_000_000  # a larger benchmark is joined by a shuffle instead
_CHUNK = 1000  # words whose windows are made at a time
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def normalised_words(text: Column) -> Column:
    """ASCII letters in lower case, digits and all non-ASCII characters form words; a null text has none."""
    words = F.regexp_extract_all(F.translate(text, _UPPER, _LOWER), F.lit(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"), F.lit(0))
    return F.coalesce(words, F.array().cast("array<string>"))


def benchmark_windows(items: DataFrame, size: int = WINDOW_WORDS) -> DataFrame:
    """Distinct ``(window, n, item_id)`` of ``items (item_id, text)``; an item of fewer than ``size`` words is one window."""
    words = items.select("item_id", normalised_words(F.col("text")).alias("words")).where(F.size("words") > 0)
    n = F.least(F.size("words"), F.lit(size))
    windows = F.transform(F.sequence(F.lit(1), F.size("words") - n + 1), lambda i: F.array_join(F.slice("words", i, n), " "))
    return words.select("item_id", n.alias("n"), F.explode(windows).alias("window")).distinct()


def find_benchmark_words(docs: DataFrame, items: DataFrame, size: int = WINDOW_WORDS) -> DataFrame:
    """Documents that hold a window of ``items``: ``(key, n_hit, items, spans)``, one row for each key of ``docs (key, text)``.

    ``n_hit`` counts the words inside any hit, ``items`` lists the item ids found in order,
    and ``spans`` the hits' first word (from 0) and word count.  Rows with equal keys
    must have equal texts.
    """
    windows = benchmark_windows(items, size).cache()
    lengths = sorted(r.n for r in windows.select("n").distinct().collect())  # ``size`` numbers at most
    if windows.count() <= MAX_COPIED_WINDOWS:
        windows = F.broadcast(windows)
    # Long texts are cut into chunks that overlap by one window, so that a task holds few windows at a time.
    words = docs.select("key", normalised_words(F.col("text")).alias("words"))
    starts = F.sequence(F.lit(0), F.greatest(F.size("words") - 1, F.lit(0)), F.lit(_CHUNK))
    chunks = words.select("key", F.explode(F.transform(starts, lambda s: F.struct(s.alias("at"), F.slice("words", s + 1, _CHUNK + size - 1).alias("words")))).alias("c"))
    chunk, at = F.col("c.words"), F.col("c.at")

    def of_length(n: int) -> Column:
        last = F.least(F.size(chunk) - n, F.lit(_CHUNK - 1))
        made = F.transform(F.sequence(F.lit(0), last), lambda i: F.struct((at + i).alias("at"), F.lit(n).alias("n"), F.array_join(F.slice(chunk, i + 1, n), " ").alias("window")))
        return F.when(last >= 0, made).otherwise(F.array().cast("array<struct<at:int,n:int,window:string>>"))

    if not lengths:
        made = F.array().cast("array<struct<at:int,n:int,window:string>>")
    else:
        made = F.concat(*map(of_length, lengths))
    hits = chunks.select("key", F.explode(made).alias("w")).select("key", "w.at", "w.n", "w.window").join(windows, ["n", "window"])
    found = hits.groupBy("key").agg(
        F.array_sort(F.collect_set(F.struct("at", "n"))).alias("spans"), F.array_sort(F.collect_set("item_id")).alias("items")
    )
    covered = F.aggregate(
        "spans",
        F.struct(F.lit(0).alias("end"), F.lit(0).cast("long").alias("n")),
        lambda a, s: F.struct(
            F.greatest(a["end"], s["at"] + s["n"]).alias("end"),
            (a["n"] + F.greatest(s["at"] + s["n"] - F.greatest(a["end"], s["at"]), F.lit(0))).alias("n"),
        ),
        lambda a: a["n"],
    )
    return found.select("key", covered.alias("n_hit"), "items", "spans")


def _key() -> Column:
    """Rows with one ``doc_id`` but different texts are told apart; a null id is an id like others."""
    return F.struct("doc_id", F.xxhash64("text").alias("text"))


def document_contamination(spark: SparkSession, source_dir: str) -> DataFrame:
    """How much of each document stands in the benchmark, and in which items."""
    docs = table(spark, source_dir, "documents").select("doc_id", "text", _key().alias("key"))
    found = find_benchmark_words(docs, table(spark, source_dir, "benchmark"))
    ids = F.array_sort(F.transform("items", lambda i: i.cast("string")))
    return (
        docs.select("key", "doc_id", F.size(normalised_words(F.col("text"))).cast("long").alias("n_words"))
        .join(found, "key", "left")
        .select(
            "doc_id", "n_words",
            F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
            F.coalesce(F.size("items"), F.lit(0)).cast("long").alias("n_items"),
            F.sha2(F.coalesce(F.array_join(ids, ","), F.lit("")), 256).alias("items_sha256"),
            F.col("n_hit").isNotNull().alias("contaminated"),
        )
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """The documents that hold no window of the benchmark."""
    found = find_benchmark_words(docs.select(_key().alias("key"), "text"), table(spark, source_dir, "benchmark"))
    return docs.join(found.select("key"), _key() == found["key"], "left_anti")
