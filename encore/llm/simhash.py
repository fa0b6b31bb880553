"""Near-duplicate documents by SimHash, compared as bit planes.

A document's 64-bit fingerprint takes each bit by majority over the hashes of
its word shingles.  Fingerprints within a few bits of each other are linked, and
linked documents form groups, also through others.

Two fingerprints that differ in ``d`` bits agree wholly on two of any ``d + 2``
blocks of bits.  So every fingerprint is filed under each pair of its blocks, and
only fingerprints filed together are compared.  The comparison stores bit ``i`` of
all fingerprints side by side in one plane: one XOR then updates 64 distances, which
are kept in carry-save counters.  Words whose 64 distances all exceed the radius are
abandoned early.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.llm.tables import table, written
from encore.operators.graph import components

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
SEED = 42
FULL_CELL = 1024  # fingerprints of one key compared at once; more are compared cell by cell

_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1)
_ROW, _PRINT = "_simhash_row", "_simhash_print"


def _fingerprint(text: str | None, size: int) -> int:
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    shingles = map(b" ".join, zip(*(words[i:] for i in range(size)))) if len(words) > size else [b" ".join(words)]
    hashes = np.fromiter((xxhash.xxh64_intdigest(s, SEED) for s in shingles), dtype=">u8")
    # How often each byte value stands at each of the eight places gives the count of every bit.
    places = hashes.view(np.uint8).reshape(-1, 8) + np.arange(0, 2048, 256)
    counts = np.bincount(places.ravel(), minlength=2048).reshape(8, 256) @ _BITS
    return int.from_bytes(np.packbits(counts.ravel() * 2 > len(hashes)).tobytes(), "big", signed=True)


def simhash(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """The fingerprint as a signed long; 0 for a text that is null or has no word."""

    @F.pandas_udf("long")
    def fingerprint(texts: pd.Series) -> pd.Series:
        return pd.Series([_fingerprint(t, shingle_words) for t in texts], dtype="int64")

    return fingerprint(text)


def _within(prints: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Index pairs (both ways, each with itself too) of uint64 ``prints`` that differ in ``radius`` bits at most."""
    n, words = len(prints), -(-len(prints) // 64)
    bits = np.zeros((words * 64, 64), np.uint8)
    bits[:n] = np.unpackbits(prints.astype(">u8").view(np.uint8).reshape(n, 8), axis=1)
    planes = np.packbits(np.ascontiguousarray(bits.T), axis=1, bitorder="little").view("<u8")
    flip = np.where(bits[:n] == 1, np.uint64(2**64 - 1), np.uint64(0))
    query, word = (x.ravel() for x in np.indices((n, words)))
    counters = [np.zeros(n * words, np.uint64) for _ in range((radius + 1).bit_length())]
    over = np.zeros(n * words, np.uint64)
    for i in range(64):
        carry = planes[i][word] ^ flip[query, i]
        for k, counter in enumerate(counters):
            counters[k], carry = counter ^ carry, counter & carry
        # A count stays above the radius once it was there, also when its counter runs over.
        above = carry
        equal = ~np.zeros_like(carry)
        for k in reversed(range(len(counters))):
            if radius >> k & 1:
                equal = equal & counters[k]
            else:
                above, equal = above | equal & counters[k], equal & ~counters[k]
        over |= above
        if i % 8 == 7:
            alive = over != 2**64 - 1
            query, word, over, counters = query[alive], word[alive], over[alive], [c[alive] for c in counters]
    near = np.unpackbits((~over).astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    cell, lane = np.nonzero(near)
    other = word[cell] * 64 + lane
    return query[cell][other < n], other[other < n]


def _spanning_links(prints: np.ndarray, radius: int) -> pd.DataFrame:
    """Each print beside the smallest one that it reaches through others; only those that reach one."""
    prints = np.unique(prints)
    a, b = _within(prints.view(np.uint64), radius)
    root = np.arange(len(prints))
    while True:
        least = root.copy()
        np.minimum.at(least, a, root[b])
        least = least[least]
        if (least == root).all():
            moved = np.flatnonzero(root != np.arange(len(root)))
            return pd.DataFrame({"a": prints[moved], "b": prints[root[moved]]})
        root = least


def link_fingerprints(prints: DataFrame, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """``(a, b)`` links that connect all of the distinct ``prints (fingerprint)`` within ``max_distance`` bits.

    Links stand for connections, not for all pairs: a set of n prints near
    each other gives fewer than n rows for each key that they share.
    """
    edges = np.linspace(0, 64, max_distance + 3).astype(int)
    masks = [((1 << int(b)) - 1) ^ ((1 << int(a)) - 1) for a, b in zip(edges, edges[1:])]
    signed = [m - (m >> 63 << 64) for m in (x | y for x, y in combinations(masks, 2))]
    keys = F.explode(F.array(*[F.struct(F.lit(i).alias("i"), F.col("fingerprint").bitwiseAND(F.lit(m)).alias("key")) for i, m in enumerate(signed)]))
    filed = prints.select("fingerprint", keys.alias("at")).select("fingerprint", "at.i", "at.key")
    shared = filed.groupBy("i", "key").agg(F.ceil(F.count(F.lit(1)) / FULL_CELL).cast("int").alias("cells"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    # The prints of a full key are dealt into cells, and each two cells meet in a task of their own.
    own = F.pmod(F.xxhash64("fingerprint"), "cells")
    met = F.explode(F.transform(F.sequence(F.lit(0), F.col("cells") - 1), lambda c: F.struct(F.least(c, own).alias("x"), F.greatest(c, own).alias("y"))))
    dealt = filed.join(shared, ["i", "key"]).select("i", "key", "fingerprint", met.alias("cell"))

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Small neighbouring groups are compared in one go: a link between them is a link too."""
        rows = pd.DataFrame()
        for batch in batches:
            rows = pd.concat([rows, batch], ignore_index=True)
            at = rows.drop(columns="fingerprint")
            begin = 0
            for start in np.flatnonzero((at != at.shift()).any(axis=1)):
                if start - begin >= FULL_CELL:
                    yield _spanning_links(rows["fingerprint"].to_numpy()[begin:start], max_distance)
                    begin = start
            rows = rows.iloc[begin:]
        if len(rows):
            yield _spanning_links(rows["fingerprint"].to_numpy(), max_distance)

    cells = dealt.select("i", "key", "cell.x", "cell.y", "fingerprint")
    return cells.repartition("i", "key", "x", "y").sortWithinPartitions("i", "key", "x", "y").mapInPandas(compare, "a long, b long").distinct()


def group_fingerprints(rows: DataFrame, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """``(fingerprint, component_id)`` for each distinct fingerprint of ``rows (id, fingerprint)``.

    ``component_id`` is the smallest id reachable over fingerprints within
    ``max_distance`` bits.  Equal fingerprints are one node, however many rows
    have them.
    """
    spark = rows.sparkSession
    nodes = written(rows.groupBy("fingerprint").agg(F.min("id").alias("id")), "fingerprints")
    found = components(spark, link_fingerprints(nodes.select("fingerprint"), max_distance))
    named = nodes.join(found.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").withColumn("component", F.coalesce("component", "fingerprint"))
    smallest = named.groupBy("component").agg(F.min("id").alias("component_id"))
    return named.join(smallest, "component").select("fingerprint", "component_id")


def document_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's fingerprint and the smallest document it is linked to, itself included."""
    docs = table(spark, source_dir, "documents")
    rows = written(docs.select("doc_id", simhash(F.col("text")).alias("fingerprint")), "simhash")
    groups = group_fingerprints(rows.withColumnRenamed("doc_id", "id"))
    return rows.join(groups, "fingerprint").select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """One document of each group of near duplicates: the one with the smallest ``doc_id``.

    Rows are told apart by a number that is stored with them, so of repeated rows one stays too.
    """
    numbered = written(docs.withColumns({_ROW: F.monotonically_increasing_id(), _PRINT: simhash(F.col("text"))}), "simhash")
    at = F.struct(F.col("doc_id").isNull().alias("missing"), "doc_id", _ROW)
    rows = numbered.select(at.alias("id"), F.col(_PRINT).alias("fingerprint"))
    kept = group_fingerprints(rows).select(F.col("component_id")[_ROW].alias(_ROW)).distinct()
    return numbered.join(kept, _ROW, "left_semi").drop(_ROW, _PRINT)
