"""Removal of passages that occur more than once, byte by byte.

A byte goes if some string of ``LENGTH`` bytes that covers it also starts anywhere else in the corpus.

Every such window is filed under its smallest n-gram hash, so equal windows are filed together, and
neighbouring windows of a text with the same n-gram form one stretch.  A stretch that occurs again as a whole is settled by its
digest.  That leaves the edges of repeated passages.  Their windows are sorted as suffixes: prefix polynomial hashes tell
in one step whether two strings are equal, so binary search finds how far two suffixes agree, and a mergesort needs only a
logarithmic number of looks for each comparison.  Neighbours that agree over the whole window are then compared byte by byte.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from hashlib import blake2b

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from encore.llm.tables import table, written

LENGTH = 200
GRAM = 32  # bytes of the n-grams that windows are filed under
SORTED_TOGETHER = 10_000  # stretches of one n-gram, about 150 MB in a task; the windows of a more frequent one are counted one by one
_PIECE = 1 << 20  # bytes of a text that are hashed at a time
_BASE = 0x9E3779B97F4A7C15


@cache
def _powers(base: int, size: int) -> np.ndarray:
    steps = np.full(size, base, np.uint64)
    steps[0] = 1
    return np.multiply.accumulate(steps)


def _prefix_hashes(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``h`` and ``down``, with ``(h[b] - h[a]) * down[a]`` being the polynomial hash of ``data[a:b]``, modulo 2**64."""
    size = max(_PIECE * 2, 1 << len(data).bit_length())
    hashes = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data + np.uint64(1)) * _powers(_BASE, size)[: len(data)], out=hashes[1:])
    return hashes, _powers(pow(_BASE, -1, 2**64), size)


def _stretches(data: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """First window, number of windows, n-gram hash and place of the n-gram for each stretch of a text's piece."""
    h, down = _prefix_hashes(np.frombuffer(data, np.uint8))
    grams = (h[GRAM:] - h[:-GRAM]) * down[: len(h) - GRAM]
    grams ^= grams >> np.uint64(32)
    grams *= np.uint64(0xD6E8FEB86659FD93)
    grams ^= grams >> np.uint64(32)
    # The place in the low bits makes the leftmost of equal n-grams the smallest.
    least = grams & ~np.uint64(2 * _PIECE - 1) | np.arange(len(grams), dtype=np.uint64)
    wide, step = LENGTH - GRAM + 1, 1
    while step < wide:
        move = min(step, wide - step)
        least, step = np.minimum(least[:-move], least[move:]), step + move
    place = (least & np.uint64(2 * _PIECE - 1)).astype(np.int64)
    first = np.flatnonzero(np.diff(place, prepend=-1))
    return first, np.diff(first, append=len(place)), grams[place[first]].view(np.int64), place[first] - first


def _find_stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``(key, gram, digest, at, n, lead)`` for rows ``(key, text)``; shorter texts have no window."""
    names = ["key", "gram", "digest", "at", "n", "lead"]
    for batch in batches:
        found: list[tuple[np.ndarray, ...]] = []
        for key, text in zip(*(batch.column(i) for i in range(2))):
            data = (text.as_py() or "").encode("utf-8", "replace")
            for begin in range(0, len(data) - LENGTH + 1, _PIECE):
                piece = data[begin : begin + _PIECE + LENGTH - 1]
                first, n, grams, lead = _stretches(piece)
                digests = b"".join(blake2b(piece[a:b], digest_size=8).digest() for a, b in zip(first.tolist(), (first + n + LENGTH - 1).tolist()))
                found.append((np.full(len(n), key.as_py()), grams, np.frombuffer(digests, np.int64), first + begin, n.astype(np.int32), lead.astype(np.int32)))
                if len(found) >= 2000:
                    yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in zip(*found)], names)
                    found = []
        if found:
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in zip(*found)], names)


class _Suffixes:
    """The windows that start at ``starts`` in ``data``, in order within each group of equal ``groups`` (which must be sorted)."""

    def __init__(self, data: np.ndarray, starts: np.ndarray, groups: np.ndarray):
        self.data, self.starts = data, starts
        self.hashes, self.down = _prefix_hashes(data)
        begins = np.flatnonzero(np.diff(groups, prepend=groups[0] - 1))
        sizes = np.diff(begins, append=len(groups))
        self.begin, self.end = np.repeat(begins, sizes), np.repeat(begins + sizes, sizes)
        width = 1
        while width < sizes.max():
            self._merge(width)
            width *= 2

    def _equal(self, a: np.ndarray, b: np.ndarray, n: int) -> np.ndarray:
        h, down = self.hashes, self.down
        return (h[a + n] - h[a]) * down[a] == (h[b + n] - h[b]) * down[b]

    def _agreement(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """In how many first bytes, at most ``LENGTH``, the suffixes at ``a`` and ``b`` agree."""
        agree = np.where(self._equal(a, b, LENGTH), LENGTH, 0)
        rest = np.flatnonzero(agree == 0)
        a, b, found = a[rest], b[rest], np.zeros(len(rest), np.int64)
        for n in (128, 64, 32, 16, 8, 4, 2, 1):
            fits = found + n < LENGTH
            found += n * (fits & self._equal(a + found * fits, b + found * fits, n))
        agree[rest] = found
        return agree

    def _merge(self, width: int) -> None:
        """Merge neighbouring sorted runs of ``width``: each suffix moves by how many of the other run come before it."""
        at = np.flatnonzero(self.end - self.begin > width)
        begin, end = self.begin[at], self.end[at]
        run = (at - begin) // width
        low = np.minimum(begin + (run ^ 1) * width, end)
        other, high = low.copy(), np.minimum(low + width, end)
        own = self.starts[at]
        while (open_ := np.flatnonzero(low < high)).size:
            middle = (low[open_] + high[open_]) // 2
            a, b = own[open_], self.starts[middle]
            agree = self._agreement(a, b)
            full = agree == LENGTH
            # Of equal suffixes, those of the left run come first.
            before = np.where(full, run[open_] & 1 == 1, self.data[b + agree * ~full] < self.data[a + agree * ~full])
            low[open_] = np.where(before, middle + 1, low[open_])
            high[open_] = np.where(before, high[open_], middle)
        self.starts[begin + (run & ~1) * width + (at - begin) % width + low - other] = own

    def repeated(self) -> np.ndarray:
        """The starts whose window occurs twice or more in its group."""
        a, b = self.starts[:-1], self.starts[1:]
        pairs = np.flatnonzero((self.begin[:-1] == self.begin[1:]) & self._equal(a, b, LENGTH))
        # Hashes can collide, so the bytes decide.
        words = np.lib.stride_tricks.as_strided(self.data[:8].view(np.uint64), (len(self.data) - 7,), (1,))
        for k in range(0, LENGTH, 8):
            k = min(k, LENGTH - 8)
            pairs = pairs[words[a[pairs] + k] == words[b[pairs] + k]]
        return np.unique(np.concatenate([a[pairs], b[pairs]]))


def _sort_stretches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The repeated part of each stretch, for rows ``(gram, key, at, n, lead, data)`` that are sorted by ``gram``."""

    def spans(rows: pd.DataFrame) -> pd.DataFrame:
        n, sizes = rows["n"].to_numpy(), rows["data"].map(len).to_numpy()
        text = np.frombuffer(b"".join(rows["data"]), np.uint8)
        begins = np.cumsum(sizes) - sizes
        stretch = np.repeat(np.arange(len(rows)), n)
        window = np.arange(len(stretch)) - np.repeat(np.cumsum(n) - n, n)
        # Equal windows have their n-gram at the same distance from their start.
        groups = rows["gram"].factorize()[0][stretch] * LENGTH + rows["lead"].to_numpy()[stretch] - window
        order = np.argsort(groups, kind="stable")
        found = _Suffixes(text, (begins[stretch] + window)[order], groups[order]).repeated()
        of = np.searchsorted(begins, found, "right") - 1
        ends = pd.DataFrame({"of": of, "window": found - begins[of]}).groupby("of")["window"].agg(["min", "max"])
        hit = rows.iloc[ends.index]
        return pd.DataFrame({"key": hit["key"].to_numpy(), "start": hit["at"].to_numpy() + ends["min"].to_numpy(), "end": hit["at"].to_numpy() + ends["max"].to_numpy() + LENGTH})

    rows = pd.DataFrame()
    for batch in batches:
        rows = pd.concat([rows, batch], ignore_index=True)
        begin = 0
        for start in np.flatnonzero(rows["gram"] != rows["gram"].shift()):
            if start - begin >= 500:
                yield spans(rows.iloc[begin:start])
                begin = start
        rows = rows.iloc[begin:]
    if len(rows):
        yield spans(rows)


def repeated_spans(docs: DataFrame) -> DataFrame:
    """``(key, start, end)`` byte ranges of ``docs (key, text)`` that repeated windows cover; ranges can overlap.

    ``key`` is a long that tells the texts apart; repeated rows are copies of each other.
    Rows without a key take no part.
    """
    docs = docs.where("key is not null").select("key", "text")
    found = docs.mapInArrow(_find_stretches, "key long, gram long, digest long, at long, n int, lead int").repartition("gram")
    same = Window.partitionBy("gram", "digest", "n")
    filed = (
        found.withColumn("copies", F.count(F.lit(1)).over(same)).withColumn("nth", F.row_number().over(same.orderBy("key", "at")))
        .withColumn("stretches", F.sum((F.col("nth") == 1).cast("int")).over(Window.partitionBy("gram")))
        .where("copies > 1 or stretches > 1").drop("digest")
    )
    filed = written(filed, "stretches")
    whole = filed.where("copies > 1").select("key", F.col("at").alias("start"), (F.col("at") + F.col("n") + LENGTH - 1).alias("end"))
    # One of each different stretch under an n-gram is looked at more closely.
    wanted = filed.where("stretches > 1 and nth = 1").groupBy("key").agg(F.collect_list(F.struct("gram", "at", "n", "lead", "stretches")).alias("s"))
    data = F.col("text").cast("binary")
    cut = F.transform("s", lambda s: s.withField("data", F.substring(data, (s["at"] + 1).cast("int"), s["n"] + LENGTH - 1)))
    edges = written(docs.join(wanted, "key").dropDuplicates(["key"]).select("key", F.explode(cut).alias("s")).select("key", "s.*"), "edges")
    few = edges.where(F.col("stretches") <= SORTED_TOGETHER).select("gram", "key", "at", "n", "lead", "data")
    part = few.repartition("gram").sortWithinPartitions("gram").mapInPandas(_sort_stretches, "key long, start long, end long")
    windows = F.transform(F.sequence(F.lit(0), F.col("n") - 1), lambda i: F.struct((F.col("at") + i).alias("start"), F.sha2(F.substring(F.col("data"), i + 1, F.lit(LENGTH)), 256).alias("window")))
    many = edges.where(F.col("stretches") > SORTED_TOGETHER).select("key", F.explode(windows).alias("w")).select("key", "w.*")
    again = many.groupBy("window").agg(F.count(F.lit(1)).alias("times")).where("times > 1")
    single = many.join(again, "window").select("key", "start", (F.col("start") + LENGTH).alias("end"))
    return whole.union(part).union(single)


def cut_spans(text: Column, spans: Column) -> Column:
    """``struct(kept, n_bytes, n_removed, n_spans)``: a text's UTF-8 bytes without ``spans``, and how many runs went."""

    @F.pandas_udf("kept binary, n_bytes long, n_removed long, n_spans long")
    def cut(texts: pd.Series, ranges: pd.Series) -> pd.DataFrame:
        out = []
        for text, found in zip(texts, ranges):
            data, kept, at, runs = (text or "").encode("utf-8", "replace"), [], 0, 0
            for start, end in sorted((s["start"], s["end"]) for s in found) if found is not None else ():
                runs += start > at or not runs
                kept.append(data[at:start])
                at = max(at, end)
            kept.append(data[at:])
            rest = b"".join(kept)
            out.append((rest, len(data), len(data) - len(rest), runs))
        return pd.DataFrame(out, columns=["kept", "n_bytes", "n_removed", "n_spans"])

    return cut(text, spans)


def without_repeats(spark: SparkSession, source_dir: str) -> DataFrame:
    """How much of every document is repeated elsewhere, and a checksum of the rest."""
    docs = table(spark, source_dir, "documents").select("doc_id", "text")
    spans = repeated_spans(docs.withColumnRenamed("doc_id", "key")).groupBy("key").agg(F.collect_set(F.struct("start", "end")).alias("spans"))
    cut = docs.join(spans, docs["doc_id"] == spans["key"], "left").select("doc_id", cut_spans(F.col("text"), F.col("spans")).alias("c"))
    return cut.select("doc_id", "c.n_bytes", "c.n_removed", "c.n_spans", F.sha2("c.kept", 256).alias("kept_sha256"))
