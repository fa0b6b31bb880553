"""How probable a language model finds a text, over all ways to cut its words into subwords.

The subwords are an existing tokenizer's vocabulary.  A word's probability is the sum over all its
segmentations of the product of their subwords' probabilities, found by a forward recursion in log
space.  The vocabulary's own order gives the first probabilities; passes over the training words, each
weighting every segmentation by its share, then fit them to the corpus.

Words are looked at once for a block of documents, not once for each place, so that what is shuffled are the
distinct words of the blocks and never a row for each token.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
import sentencepiece
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.llm.tables import table, written

VOCABULARY = "piece_bpe_32k.model"
PASSES = 2  # over the training words
BLOCK_TOKENS = 2_000_000  # of documents whose words are looked at together
_CELLS = 1 << 16  # bytes of words that one step of the recursion works on

_BLOCK = "block string, doc_ids array<long>, held_out array<boolean>, lengths array<long>, ids binary, words binary, counts binary"
_ARROW_BLOCK = pa.schema([
    ("block", pa.string()), ("doc_ids", pa.list_(pa.int64())), ("held_out", pa.list_(pa.bool_())), ("lengths", pa.list_(pa.int64())),
    ("ids", pa.binary()), ("words", pa.binary()), ("counts", pa.binary()),
])


class _Ids(dict):
    """Numbers words in the order in which they are first asked for."""

    def __missing__(self, word: bytes) -> int:
        self[word] = number = len(self)
        return number


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows ``(doc_id, text, held_out)`` as blocks of word numbers, each block with its own word list."""
    part, made = TaskContext.get().partitionId(), 0
    ids, doc_ids, held, arrays, tokens = _Ids(), [], [], [], 0

    def block() -> pa.RecordBatch:
        taught = [a for a, h in zip(arrays, held) if not h] or [np.empty(0, np.int32)]
        counts = np.bincount(np.concatenate(taught), minlength=len(ids))
        row = {"block": f"{part}-{made}", "doc_ids": doc_ids, "held_out": held, "lengths": [len(a) for a in arrays], "ids": np.concatenate(arrays).tobytes(), "words": b" ".join(ids), "counts": counts.astype("<i8").tobytes()}
        return pa.RecordBatch.from_pylist([row], schema=_ARROW_BLOCK)

    for batch in batches:
        for doc_id, text, held_out in zip(*(batch.column(i) for i in range(3))):
            words = (text.as_py() or "").encode("utf-8", "replace").lower().split()
            doc_ids.append(doc_id.as_py())
            held.append(bool(held_out.as_py()))
            arrays.append(np.fromiter(map(ids.__getitem__, words), np.int32, len(words)))
            tokens += len(words) + 1
            if tokens >= BLOCK_TOKENS:
                yield block()
                made += 1
                ids, doc_ids, held, arrays, tokens = _Ids(), [], [], [], 0
    if doc_ids:
        yield block()


def _list_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each word of the blocks ``(block, words, counts)`` with its number there."""
    for batch in batches:
        for block, joined, counted in zip(*(batch.column(i) for i in range(3))):
            words, counts = joined.as_py().split(), np.frombuffer(counted.as_py(), "<i8")
            for i in range(0, len(words), 100_000):
                part = words[i : i + 100_000]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([block.as_py()] * len(part)), pa.array(np.arange(i, i + len(part), dtype=np.int32)), pa.array(part, pa.binary()), pa.array(counts[i : i + len(part)])],
                    ["of", "at", "word", "counts"],
                )


@cache
def vocabulary(tokenizer_dir: str) -> tuple[list[bytes], np.ndarray]:
    """The distinct pieces as bytes, a space standing for a word's start, and first log probabilities.

    The file's scores give the pieces' order by frequency, from which their share follows by Zipf's law.
    """
    model = sentencepiece.SentencePieceProcessor(model_file=os.path.join(tokenizer_dir, VOCABULARY))
    order: dict[bytes, float] = {}
    for i in range(model.get_piece_size()):
        piece = model.id_to_piece(i)
        data = bytes([int(piece[3:5], 16)]) if model.is_byte(i) else piece.replace("▁", " ").encode()
        rank = model.get_piece_size() if model.is_byte(i) else -model.get_score(i)
        if not model.is_control(i) and not model.is_unknown(i) and b" " not in data[1:]:
            order[data] = min(rank, order.get(data, rank))
    weights = 1 / (10 + np.fromiter(order.values(), float))
    return list(order), np.log(weights / weights.sum())


class _Lattice:
    """All segmentations of many words at once."""

    MIX = np.uint64(0x9E3779B97F4A7C15)

    def __init__(self, pieces: list[bytes], scores: np.ndarray):
        self.scores = np.append(scores, -np.inf)
        self.keys: list[tuple[np.ndarray, np.ndarray]] = []
        for length in range(1, max(map(len, pieces)) + 1):
            at = [i for i, p in enumerate(pieces) if len(p) == length]
            hashes = np.zeros(len(at), np.uint64)
            for column in np.frombuffer(b"".join(pieces[i] for i in at), np.uint8).reshape(-1, length).T:
                hashes = (hashes + column + np.uint64(1)) * self.MIX
            order = np.argsort(hashes)
            self.keys.append((np.append(hashes[order], np.uint64(2**64 - 1)), np.append(np.array(at, np.int64)[order], len(pieces))))

    def _edges(self, data: np.ndarray) -> list[np.ndarray]:
        """For each length, the piece that starts at each place of the ``(words, width)`` bytes; the last number for none."""
        edges, hashes = [], np.zeros(data.shape, np.uint64)
        for length, (keys, at) in enumerate(self.keys[: data.shape[1]], 1):
            hashes = (hashes[:, : data.shape[1] - length + 1] + data[:, length - 1 :] + np.uint64(1)) * self.MIX
            found = np.minimum(np.searchsorted(keys, hashes), len(keys) - 1)
            edges.append(np.where(keys[found] == hashes, at[found], len(self.scores) - 1))
        return edges

    @staticmethod
    def _log_sum(terms: list[np.ndarray]) -> np.ndarray:
        stacked = np.stack(terms)
        most = np.maximum(stacked.max(axis=0), -1e300)
        with np.errstate(divide="ignore"):
            return most + np.log(np.exp(stacked - most).sum(axis=0))

    def run(self, words: list[bytes], weights: np.ndarray | None = None) -> np.ndarray:
        """Log probability of each word; with ``weights``, how often each piece is expected in them instead."""
        lengths = np.fromiter(map(len, words), np.int64, len(words)) + 1
        order, result, begin = np.argsort(lengths, kind="stable"), np.zeros(len(words)), 0
        expected = np.zeros(len(self.scores))
        while begin < len(words):
            end = begin + max(1, int(_CELLS // lengths[order[begin]]))
            end = begin + max(1, int(np.searchsorted(lengths[order[begin:end]], lengths[order[begin]] + 2)))
            at = order[begin:end]
            width, size, begin = int(lengths[at[-1]]), lengths[at], end
            data = np.frombuffer(b"".join((b" " + words[i]).ljust(width, b"\0") for i in at), np.uint8).reshape(-1, width)
            edges = self._edges(data)
            scores = [self.scores[e] for e in edges]
            forward = [np.zeros(len(at))]
            for to in range(1, width + 1):
                forward.append(self._log_sum([forward[to - n] + scores[n - 1][:, to - n] for n in range(1, min(to, len(scores)) + 1)]))
            total = np.stack(forward)[size, np.arange(len(at))]
            result[at] = total
            if weights is None:
                continue
            backward = [np.where(size == width, 0.0, -np.inf)]
            for start in range(width - 1, -1, -1):
                rest = self._log_sum([scores[n - 1][:, start] + backward[width - start - n] for n in range(1, min(width - start, len(scores)) + 1)])
                backward.append(np.where(size == start, 0.0, rest))
            for n, (edge, score) in enumerate(zip(edges, scores), 1):
                for start in range(width - n + 1):
                    share = np.exp(forward[start] + score[:, start] + backward[width - start - n] - total)
                    expected += np.bincount(edge[:, start], share * weights[at], len(expected))
        return result if weights is None else expected


def _fit(words: DataFrame, ends: int, tokenizer_dir: str | None) -> np.ndarray:
    """Log probability of each piece, and last of a text's end, from ``words (word, c)``."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    scores = vocabulary(folder)[1]

    def expect(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        lattice, sums = _Lattice(vocabulary(tokenizer_dir or os.environ["TOKENIZER_DIR"])[0], scores), 0
        for batch in batches:
            sums = sums + lattice.run(batch["word"].tolist(), batch["c"].to_numpy(float))
        if not np.isscalar(sums):
            at = np.flatnonzero(sums[:-1])
            yield pd.DataFrame({"piece": at, "n": sums[at]})

    for _ in range(PASSES):
        expected = np.full(len(scores) + 1, 0.01)
        expected[-1] += ends
        for row in words.mapInPandas(expect, "piece int, n double").groupBy("piece").agg(F.sum("n").alias("n")).collect():  # one row for each piece at most
            expected[row.piece] += row.n
        fitted = np.log(expected / expected.sum())
        scores = fitted[:-1]
    return fitted


def score_texts(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Log10 probabilities of all ``docs (doc_id, text, held_out)``, learnt from those that are not held out.

    Words are what stands between ASCII white space, with A-Z in lower case; each text also has an end, which counts
    as a token.  A null text is empty.  ``base_score`` is that of a smoothed model of whole words, ``score``
    that of the subwords.  Repeated rows are repeated in the result and in what is learnt.
    """
    rows = docs.select("doc_id", "text", F.coalesce("held_out", F.lit(False)))
    blocks = written(rows.mapInArrow(_blocks, _BLOCK), "word_blocks")
    # A word is in a block's list once, so that even the most frequent word has few rows.
    listed = blocks.select("block", "words", "counts").mapInArrow(_list_words, "of string, at int, word binary, counts long")
    counted = written(listed.groupBy("word").agg(F.sum("counts").alias("c")), "counted_words")
    taught = counted.where("c > 0")
    ends = blocks.select(F.sum(F.size(F.filter("held_out", lambda h: ~h)))).first()[0] or 0
    distinct, total = taught.agg(F.count("c"), F.coalesce(F.sum("c"), F.lit(0))).first()
    distinct, total = distinct + (ends > 0), total + ends
    fitted = _fit(taught.select("word", "c"), ends, tokenizer_dir)

    def score_words(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        lattice = _Lattice(vocabulary(tokenizer_dir or os.environ["TOKENIZER_DIR"])[0], fitted[:-1])
        for batch in batches:
            yield batch.assign(score=lattice.run(batch["word"].tolist()) / np.log(10))

    def score_block(block: pd.DataFrame, words: pd.DataFrame) -> pd.DataFrame:
        place = words["at"].to_numpy()
        counts, scores = np.zeros(len(words)), np.zeros(len(words))
        counts[place], scores[place] = words["c"], words["score"]
        smooth = lambda c: np.log10((c + 0.5) / (total + 0.5 * (distinct + 1)))
        values = np.stack([counts > 0, smooth(counts), scores]) if len(words) else np.zeros((3, 0))
        out = []
        for row in block.itertuples():
            cuts = np.append(0, np.cumsum(row.lengths))
            sums = np.stack([np.append(0, np.cumsum(v[np.frombuffer(row.ids, np.int32)])) for v in values])
            sums = sums[:, cuts[1:]] - sums[:, cuts[:-1]]
            out.append(pd.DataFrame({
                "doc_id": pd.array([None if pd.isna(i) else int(i) for i in row.doc_ids], "Int64"), "held_out": row.held_out,
                "n_tokens": np.diff(cuts) + 1, "n_known": sums[0].astype(int) + (ends > 0), "train_tokens": total,
                "base_score": sums[1] + smooth(ends), "score": sums[2] + fitted[-1] / np.log(10),
            }))
        return pd.concat(out)

    # Each different word is scored once, then handed to the blocks that have it.
    scored = listed.select("of", "at", "word").join(counted.mapInPandas(score_words, "word binary, c long, score double"), "word").drop("word")
    documents = blocks.select("block", "doc_ids", "held_out", "lengths", "ids")
    return documents.groupBy("block").cogroup(scored.groupBy("of")).applyInPandas(
        score_block, "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    )


def document_likelihood(spark: SparkSession, source_dir: str) -> DataFrame:
    """Score every document; a fifth of the documents is held out from learning."""
    docs = table(spark, source_dir, "documents")
    return score_texts(docs.select("doc_id", "text", (F.crc32(F.col("doc_id").cast("string")) % 5 == 1).alias("held_out")))
