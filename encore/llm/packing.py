"""Packing of tokenised documents into training sequences of a fixed length, by minimum bin slack.

Each sequence starts with the longest piece left, and a subset-sum over the lengths that are
still available finds the fullest feasible rest; the pieces used are then taken out.  The search needs
only how many pieces there are of each length, a table of at most ``capacity`` rows, and it uses a combination for
as many sequences as its lengths last.  The pieces themselves stay distributed: each finds its place by
its rank among those of its length.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from encore.llm.tables import table, written

CAPACITY = 1024
END_OF_TEXT = 2
TOKENIZER = "byte_bpe_50k.tiktoken"
_RANKED_TOGETHER = 1_000_000  # pieces of one length that one task puts in order

_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@cache
def _encoding(path: str) -> tiktoken.Encoding:
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding(TOKENIZER, pat_str=_SPLIT, mergeable_ranks=ranks, special_tokens={})


def token_pieces(text: Column, tokenizer_dir: str | None = None, capacity: int = CAPACITY) -> Column:
    """A text's token ids as ``array<struct(piece, start, length, ids)>``, ``ids`` being little-endian unsigned 32-bit numbers.

    The end-of-text id closes each text; a null text is empty and has that id alone.  A text longer
    than ``capacity`` is cut into full pieces, after a shorter first one if its length asks for it.
    Names of special tokens in a text are ordinary text.  ``tokenizer_dir`` is a folder on every
    machine, by default the one that ``TOKENIZER_DIR`` names there.
    """

    @F.pandas_udf("array<struct<piece:int,start:long,length:long,ids:binary>>")
    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encoding = _encoding(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER))

        def one(text: str | None) -> list[tuple[int, int, int, bytes]]:
            ids = np.array([*encoding.encode_ordinary(text or ""), END_OF_TEXT], dtype="<u4")
            cuts = [0, *range(len(ids) % capacity or capacity, len(ids), capacity), len(ids)] if len(ids) > capacity else [0, len(ids)]
            return [(i, a, b - a, ids[a:b].tobytes()) for i, (a, b) in enumerate(zip(cuts, cuts[1:]))]

        for texts in batches:
            yield pd.Series([one(t) for t in texts], dtype=object)

    return encode(text)


def _fullest(available: list[tuple[int, int]], room: int) -> dict[int, int]:
    """The combination of ``available (length, number)`` that fills most of ``room``, as number by length.

    Bit ``i`` of ``reached`` says whether some combination of the lengths seen so far sums to ``i``.
    """
    reached, steps, every = 1, [], (1 << room + 1) - 1
    for length, number in available:
        for _ in range(min(number, room // length)):
            more = (reached | reached << length) & every
            if more == reached:
                break
            steps.append((length, reached))
            reached = more
        if reached >> room:
            break
    left, used = reached.bit_length() - 1, {}
    for length, before in reversed(steps):
        if not before >> left & 1:
            left -= length
            used[length] = used.get(length, 0) + 1
    return used


def plan_sequences(numbers: dict[int, int], capacity: int = CAPACITY) -> list[tuple[dict[int, int], int]]:
    """Combinations of lengths that use up ``numbers`` (pieces by length), each with how many sequences take it."""
    left, plan = {length: n for length, n in sorted(numbers.items(), reverse=True) if n}, []
    while left:
        longest = next(iter(left))
        rest = [(length, n - (length == longest)) for length, n in left.items() if n > (length == longest)]
        used = _fullest(rest, capacity - longest)
        used[longest] = used.get(longest, 0) + 1
        times = min(left[length] // n for length, n in used.items())
        plan.append((used, times))
        for length, n in used.items():
            left[length] -= n * times
            if not left[length]:
                del left[length]
    return plan


def pack(pieces: DataFrame, order: list[str], capacity: int = CAPACITY) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to ``pieces``, whose ``length`` is from 1 to ``capacity``.

    ``order`` names the columns that tell the pieces apart; repeated rows get places of their own.  ``pieces``
    must be a stored table, as it is read twice.
    """
    spark = pieces.sparkSession
    numbers = {r.length: r["count"] for r in pieces.groupBy("length").count().collect()}
    slots, sequence, taken = [], 0, dict.fromkeys(numbers, 0)
    for used, times in plan_sequences(numbers, capacity):
        offset = 0
        for length, n in used.items():
            slots.append((length, taken[length], taken[length] + n * times, sequence, n, offset))
            taken[length] += n * times
            offset += n * length
        sequence += times
    places = spark.createDataFrame(slots, "length long, low long, high long, sequence long, n long, first long")
    # Pieces of one length are put in order in groups; each group starts where those before it end.
    groups = max(numbers.values(), default=0) // _RANKED_TOGETHER + 16
    dealt = pieces.withColumn("_group", F.pmod(F.xxhash64(*order), F.lit(groups)))
    sizes = dealt.groupBy("length", "_group").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy("length").orderBy("_group").rowsBetween(Window.unboundedPreceding, -1)
    begins = sizes.select("length", "_group", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_begin"))
    rank = F.row_number().over(Window.partitionBy("length", "_group").orderBy(*order)) - 1
    ranked = dealt.withColumn("_rank", rank).join(begins, ["length", "_group"]).withColumn("_rank", F.col("_rank") + F.col("_begin"))
    found = ranked.join(F.broadcast(places), (ranked["length"] == places["length"]) & F.col("_rank").between(places["low"], places["high"] - 1))
    index, n = F.col("_rank") - places["low"], places["n"]
    return found.select(
        *[ranked[c] for c in pieces.columns],
        (places["sequence"] + F.floor(index / n)).alias("sequence_id"),
        (places["first"] + index % n * ranked["length"]).alias("offset"),
    )


def _pack_documents(docs: DataFrame) -> DataFrame:
    pieces = docs.select("doc_id", F.explode(token_pieces(F.col("text"))).alias("p"))
    kept = pieces.select("doc_id", "p.piece", "p.start", "p.length", F.crc32("p.ids").alias("ids_crc32"))
    return pack(written(kept, "token_pieces"), ["doc_id", "piece"])


def packed_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """The place of every piece of every document, with a checksum of its token ids."""
    return _pack_documents(table(spark, source_dir, "documents"))


def pack_sequences(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """The same for the documents that earlier stages kept."""
    return _pack_documents(docs)
