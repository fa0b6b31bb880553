"""Groups of spelling variants: each frequent word leads to the form that its writers most probably meant.

Words are near if one letter was inserted, deleted or replaced.  They are found with a dictionary of pairs of trie nodes: the
words form a forward trie of their beginnings and a reversed trie of their endings.  Cutting a word at each place
gives pairs of a beginning and an ending, and leaving out the letter at the cut gives pairs that skip it.  Words that skip
a letter between the same two nodes differ in that letter; a word cut between the nodes lacks it.  So equal pairs are exactly
the near words, and a pair has no more words than the alphabet has letters.

A node's number is a hash of its parent's number and its letter, so every task gives a node the same number without asking
others.  A pair has 128 bits.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.llm.tables import written

LETTERS = "A-Za-zÀ-ÿ"
MIN_LETTERS = 6
MIN_TIMES = 5  # occurrences of a word that counts as one
MORE_FREQUENT = 5  # how many times as frequent as a variant its form must be
_HELD = 500_000  # different words that a task counts before it hands them on
_UPPER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    find, counts = re.compile(f"[{LETTERS}]{{{MIN_LETTERS},}}").findall, Counter()

    def handed_on() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())], ["word", "n"])

    for batch in batches:
        for text in batch.column(0):
            counts.update(find((text.as_py() or "").translate(_UPPER)))
            if len(counts) > _HELD:
                yield handed_on()
                counts = Counter()
    yield handed_on()


def frequent_words(texts: DataFrame) -> DataFrame:
    """``(id, word, n)`` for the words of ``texts (text)``, ids in the order of their code points.  A null text has no words.

    Words are maximal runs of letters, with A-Z in lower case, that are long and frequent enough.
    """
    counted = texts.select("text").mapInArrow(_count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= MIN_TIMES)
    ordered = counted.repartitionByRange("word").sortWithinPartitions("word")
    return written(ordered.select(F.monotonically_increasing_id().alias("id"), "word", "n"), "words")


def _mixed(nodes: np.ndarray, letters: np.ndarray) -> np.ndarray:
    """Numbers of the children that ``letters`` lead to."""
    x = (nodes ^ letters.astype(np.uint64)) * np.uint64(0x9E3779B97F4A7C15)
    x = (x ^ x >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ x >> np.uint64(29)


def _pairs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Pairs of trie nodes for rows ``(id, word, n)``.

    ``skips`` tells whether a letter between the nodes is left out; ``first`` that it is the first of its run, as leaving out
    any letter of a run gives the same word.
    """
    for batch in batches:
        for length, rows in batch.groupby(batch["word"].str.len()):
            for part in np.array_split(rows, -(-len(rows) * int(length) // 1_000_000)):
                letters = np.frombuffer("".join(part["word"]).encode("utf-32-le"), np.uint32).reshape(len(part), int(length))
                starts = np.ones((length + 1, len(part)), np.uint64)
                ends = np.full((length + 1, len(part)), 2, np.uint64)
                for i in range(length):
                    starts[i + 1] = _mixed(starts[i], letters[:, i])
                    ends[length - i - 1] = _mixed(ends[length - i], letters[:, length - i - 1])
                first = np.vstack([np.ones(len(part), bool), (letters[:, 1:] != letters[:, :-1]).T])
                for skips, a, b, f in ((False, starts, ends, np.ones(starts.shape, bool)), (True, starts[:-1], ends[1:], first)):
                    times = len(a)
                    yield pd.DataFrame({
                        "start": a.ravel().view(np.int64), "end": b.ravel().view(np.int64), "skips": skips, "first": f.ravel(),
                        "id": np.tile(part["id"].to_numpy(), times), "n": np.tile(part["n"].to_numpy(), times),
                    })


def near_words(words: DataFrame) -> DataFrame:
    """``(id, n_near, best)`` for each of ``words (id, word, n)`` with near words: their number, and the most frequent one as ``struct(n, id)``.

    Of equally frequent ones the best is that with the smallest id.
    """
    pairs = words.mapInPandas(_pairs, "start long, end long, skips boolean, first boolean, id long, n long")
    member = F.struct((-F.col("n")).alias("less"), "id", "skips", "first")
    met = pairs.groupBy("start", "end").agg(F.sort_array(F.collect_list(member)).alias("all")).where(F.size("all") > 1)
    others = lambda m: F.filter("all", lambda o: (o["id"] != m["id"]) & (m["skips"] | o["skips"]) & (m["skips"] & o["skips"] | m["first"] & o["first"]))
    each = met.select(F.explode(F.transform("all", lambda m: F.struct(m["id"].alias("id"), others(m).alias("near")))).alias("m")).where(F.size("m.near") > 0)
    best = F.min(F.struct(F.col("m.near")[0]["less"].alias("less"), F.col("m.near")[0]["id"].alias("id")))
    found = each.groupBy("m.id").agg(F.sum(F.size("m.near")).alias("n_near"), best.alias("best"))
    return found.select("id", "n_near", F.struct((-F.col("best.less")).alias("n"), "best.id").alias("best"))


def group_variants(texts: DataFrame) -> DataFrame:
    """Every frequent word of ``texts (text)`` with its form and its root: ``(word, form, root, n, n_near, form_n)``.

    A word's form is its most frequent near word if that is ``MORE_FREQUENT`` times as frequent as the word itself, else null.  The
    root follows from form to form up to the last one.  Repeated rows count again; an empty table gives no words.
    """
    words = frequent_words(texts)
    near = near_words(words)
    known = words.join(near, "id", "left").withColumn("form", F.when(F.col("best.n") >= MORE_FREQUENT * F.col("n"), F.col("best")))
    known = written(known.select("id", "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), "form"), "near_words")
    # Each step doubles how many forms were followed; forms grow more frequent each time, so there are few.
    roots = known.where("form is not null").select("id", F.col("form.id").alias("root"))
    while True:
        ahead = roots.select(F.col("id").alias("root"), F.col("root").alias("next"))
        roots = written(roots.join(ahead, "root", "left").select("id", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "roots")
        if roots.where("moved").isEmpty():
            break
        roots = roots.drop("moved")
    names = known.select("id", "word")
    name = lambda of: names.select(F.col("id").alias(f"{of}_id"), F.col("word").alias(of))
    return (
        known.select("id", "word", "n", "n_near", F.col("form.n").alias("form_n"), F.col("form.id").alias("form_id"))
        .join(roots.select("id", F.col("root").alias("root_id")), "id", "left")
        .join(name("form"), "form_id", "left").join(name("root"), "root_id", "left")
        .select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
    )
