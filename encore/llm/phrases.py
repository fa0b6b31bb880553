"""Phrases whose words stand together more often than chance, for each language.

Each task counts the phrases of its texts and builds a weighted acyclic automaton from them in sorted order: a state for every
different beginning, with how often it occurs, and an arc for each word that can end the phrase, with how often
it does; all arcs end in one last state.  The automata are cut into ranges of beginnings, and those of
a range are united by adding their weights.  The frequent phrases are then composed with the united
counts to look up how often their parts occur.

Words are numbered by a 64-bit hash, so all tasks agree on them.  Two words with one number would stop the job
with an error; another ``seed`` then helps.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.llm.tables import table, written
from encore.operators.ranking import top_n_per_group

MIN_TIMES = 10
MOST_IN_LONGER = 50  # percent of a phrase's occurrences: from there on a longer phrase around it replaces it
TOP = 2000  # phrases of each language
UNKNOWN = "und"
_SHARD_WORDS = 3_000_000  # that a task counts before it hands on an automaton

_BREAK = b"\n"
_PLAIN = bytes.maketrans(b".,;:!?\x0b\x0c\r\t", _BREAK * 9 + b" ")
_FIND = re.compile(rb"[^ \n]+|\n").findall
_PARTS = ("first", "second", "n", "arcs", "third", "times")
_AUTOMATON = "lang string, part int, first binary, second binary, n binary, arcs binary, third binary, times binary, words binary"


def _mixed(*labels: np.ndarray) -> np.ndarray:
    x = np.zeros(len(labels[0]), np.uint64)
    for label in labels:
        x = (x ^ label) * np.uint64(0x9E3779B97F4A7C15)
        x ^= x >> np.uint64(32)
    return x


def _automaton(words: list[bytes], text: np.ndarray, parts: int, seed: int) -> Iterator[dict[str, object]]:
    """The automaton of ``text``, numbers of ``words`` with 0 for a break, cut into ``parts`` ranges."""
    labels = np.fromiter((xxhash.xxh64_intdigest(w, seed) for w in words[1:]), np.uint64, len(words) - 1)
    order = np.argsort(labels)
    rank = np.full(len(words), -1)
    rank[order + 1] = np.arange(len(order))
    text, labels = rank[text], labels[order]
    part_of = lambda *of: ((_mixed(*of) >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)).astype(np.int64)

    times = np.bincount(text[text >= 0], minlength=len(labels))
    part = part_of(labels)
    for p in np.unique(part):
        at = np.flatnonzero(part == p) if parts > 1 else np.arange(len(labels))
        yield {"part": p, "first": labels[at], "n": times[at], "words": _BREAK.join(words[order[i] + 1] for i in at)}

    pairs = np.flatnonzero((text[:-1] >= 0) & (text[1:] >= 0))
    if not len(pairs):
        return
    begins, state, n = np.unique(text[pairs] * len(labels) + text[pairs + 1], return_inverse=True, return_counts=True)
    longer = np.flatnonzero(np.diff(pairs) == 1)
    ends, times = np.unique(state[longer] * len(labels) + text[pairs[longer] + 2], return_counts=True)
    first, second = labels[begins // len(labels)], labels[begins % len(labels)]
    arcs = np.bincount(ends // len(labels), minlength=len(begins))
    part = part_of(first, second)
    states, arc_part = np.argsort(part, kind="stable"), np.repeat(part, arcs)
    along = np.argsort(arc_part, kind="stable")
    found = np.arange(parts + 1)
    cuts, arc_cuts = np.searchsorted(part[states], found), np.searchsorted(arc_part[along], found)
    for p in np.flatnonzero(np.diff(cuts)):
        at, on = states[cuts[p] : cuts[p + 1]], along[arc_cuts[p] : arc_cuts[p + 1]]
        yield {"part": p, "first": first[at], "second": second[at], "n": n[at], "arcs": arcs[at], "third": labels[ends[on] % len(labels)], "times": times[on]}


def _automata(parts: int, seed: int):
    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("lang", pa.string()), ("part", pa.int32()), *[(c, pa.binary()) for c in (*_PARTS, "words")]])
        known: dict[str, tuple[dict[bytes, int], list[int]]] = {}

        def handed_on() -> Iterator[pa.RecordBatch]:
            for lang, (words, text) in known.items():
                rows = []
                for found in _automaton(list(words), np.array(text), parts, seed):
                    rows.append({"lang": lang, **{k: v.tobytes() if isinstance(v, np.ndarray) else v for k, v in found.items()}})
                    if len(rows) == 64:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows = []
                yield pa.RecordBatch.from_pylist(rows, schema)
            known.clear()

        held = 0
        for batch in batches:
            for lang, value in zip(batch.column(0).to_pylist(), batch.column(1)):
                words, text = known.setdefault(lang, ({_BREAK: 0}, []))
                new = [words.setdefault(w, len(words)) for w in _FIND((value.as_py() or "").encode("utf-8", "replace").lower().translate(_PLAIN))]
                text += new
                text.append(0)
                held += len(new)
                if held > _SHARD_WORDS:
                    yield from handed_on()
                    held = 0
        yield from handed_on()

    return build


def _added(keys: list[np.ndarray], n: np.ndarray) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
    """Distinct ``keys`` with the sums of their ``n``, and the order with the start of each key in it."""
    hashes = _mixed(*keys)
    order = np.argsort(hashes, kind="stable")
    new = lambda: np.any([np.diff(k[order], prepend=~k[order[:1]]) != 0 for k in keys], axis=0)
    if np.any(new()[1:] & (np.diff(hashes[order]) == 0)):  # two keys with one hash
        order = np.lexsort(keys)
    starts = np.flatnonzero(new())
    return [k[order][starts] for k in keys], np.add.reduceat(n[order], starts) if len(starts) else n, order


def _unite(rows: pd.DataFrame) -> pd.DataFrame:
    """Frequent phrases of one range of a language, and a row without labels that holds its number of words."""
    whole = lambda c, dtype, of: np.frombuffer(b"".join(of[c]), dtype)
    single, more = rows[rows["words"].notna()], rows[rows["words"].isna()]
    out = []
    if len(single):
        labels, n = whole("first", np.uint64, single), whole("n", np.int64, single)
        words = np.array([w for joined in single["words"] for w in joined.split(_BREAK)] if len(labels) else [], object)
        (found,), sums, order = _added([labels], n)
        starts = np.flatnonzero(np.diff(labels[order], prepend=~labels[order[:1]]))
        if np.any((words[order][1:] != words[order][:-1]) & (np.diff(labels[order]) == 0)):
            raise ValueError("two words have the same hash; take another seed")
        kept = np.flatnonzero(sums >= MIN_TIMES)
        named = [w.decode() for w in words[order][starts[kept]]]
        out.append(pd.DataFrame({"first": found[kept].view(np.int64), "n": sums[kept], "word": named}))
        out.append(pd.DataFrame({"n": [n.sum()]}))
    if len(more):
        first, second = whole("first", np.uint64, more), whole("second", np.uint64, more)
        arcs = whole("arcs", np.int64, more)
        paths = [[first, second], [np.repeat(first, arcs), np.repeat(second, arcs), whole("third", np.uint64, more)]]
        for keys, n in zip(paths, (whole("n", np.int64, more), whole("times", np.int64, more))):
            found, sums, _ = _added(keys, n)
            kept = np.flatnonzero(sums >= MIN_TIMES)
            out.append(pd.DataFrame({"n": sums[kept], **{c: k[kept].view(np.int64) for c, k in zip(("first", "second", "third"), found)}}))
    united = pd.concat(out, ignore_index=True).reindex(columns=["first", "second", "third", "n", "word"])
    labels = {c: united[c].astype("Int64") for c in ("first", "second", "third")}
    return united.assign(lang=rows["lang"].iloc[0], word=united["word"].astype(object).where(united["word"].notna(), None), **labels)


def count_phrases(texts: DataFrame, seed: int = 0) -> tuple[DataFrame, DataFrame]:
    """``(lang, words, n)`` for each phrase of 1 to 3 words that occurs ``MIN_TIMES`` or more in ``texts (lang, text)``, and ``(lang, n)`` for all words.

    Words are what stands between spaces and tabs, with A-Z in lower case; no phrase goes past a punctuation mark or
    a line's end.  A text without a language is of the language ``und``, a null text is empty.
    """
    parts = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = texts.select(F.coalesce("lang", F.lit(UNKNOWN)).alias("lang"), "text")
    automata = rows.mapInArrow(_automata(parts, seed), _AUTOMATON)
    united = written(automata.groupBy("lang", "part").applyInPandas(_unite, "lang string, first long, second long, third long, n long, word string"), "phrase_counts")
    words = united.where("word is not null").select("lang", "first", "word")
    phrases = united.where("first is not null")
    for place in ("first", "second", "third"):
        named = words.select(F.col("lang").alias("_lang"), F.col("first").alias("_label"), F.col("word").alias(f"{place}_word"))
        phrases = phrases.join(named, (phrases["lang"] == named["_lang"]) & (phrases[place] == named["_label"]), "left").drop("_lang", "_label")
    spelled = F.array_compact(F.array(*[f"{place}_word" for place in ("first", "second", "third")]))
    total = united.where("first is null").groupBy("lang").agg(F.sum("n").alias("n"))
    return written(phrases.select("lang", spelled.alias("words"), "n"), "phrases"), total


def collocations(texts: DataFrame, top: int = TOP) -> DataFrame:
    """The best phrases of each language in ``texts (lang, text)``: ``(lang, rank, phrase, a, l, r, n, score)``.

    A phrase that occurs ``a`` times is cut where its parts, with ``l`` and ``r`` occurrences, explain it best; its score is
    a million times a * a / (l * r), without the fraction.  ``n`` is the number of words of the language.  A phrase that mostly
    occurs within one longer phrase is left out.  Repeated rows count again; an empty table has no phrases.
    """
    counts, total = count_phrases(texts)
    size = F.size("words")
    candidates = counts.where(size > 1).withColumnRenamed("n", "a")
    cut = lambda k: F.struct(k.alias("k"), F.slice("words", F.lit(1), k).alias("left"), F.slice("words", k + 1, size - k).alias("right"))
    cuts = candidates.select("lang", "words", "a", F.explode(F.transform(F.sequence(F.lit(1), size - 1), cut)).alias("c")).select("lang", "words", "a", "c.*")
    for part, n in (("left", "l"), ("right", "r")):
        found = counts.select(F.col("lang").alias("_lang"), F.col("words").alias("_words"), F.col("n").alias(n))
        cuts = cuts.join(found, (cuts["lang"] == found["_lang"]) & (cuts[part] == found["_words"])).drop("_lang", "_words")
    exact = {c: F.col(c).cast("decimal(19,0)") for c in "alr"}
    score = F.call_function("div", (exact["a"] * exact["a"]).cast("decimal(31,0)") * F.lit(1_000_000).cast("decimal(7,0)"), exact["l"] * exact["r"])
    scored = cuts.withColumn("score", score).groupBy("lang", "words", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("best"))
    inner = lambda k: F.slice("words", k, size - 1)
    around = candidates.where(size > 2).select("lang", F.explode(F.array(inner(F.lit(1)), inner(F.lit(2)))).alias("words"), "a").groupBy("lang", "words").agg(F.max("a").alias("longer"))
    kept = scored.join(around, ["lang", "words"], "left").where(F.coalesce(100 * F.col("longer") < MOST_IN_LONGER * F.col("a"), F.lit(True)))
    named = kept.select("lang", F.array_join("words", " ").alias("phrase"), "a", "best.l", "best.r", "best.score")
    ranked = top_n_per_group(named, ["lang"], top, [F.desc("score"), F.desc("a"), F.asc("phrase")], salt_cols=["phrase"])
    return ranked.join(total, "lang").select("lang", F.col("rank").cast("long"), "phrase", "a", "l", "r", "n", "score")


def document_phrases(spark: SparkSession, source_dir: str) -> DataFrame:
    """The best phrases of the documents."""
    return collocations(table(spark, source_dir, "documents").select("lang", "text"))
