"""Fingerprints from spot signatures: what follows a text's common words.

Common words are spread through the prose of a text but are rare in menus and lists.  Each of them
is an anchor, and the chain of the next content words after it forms a signature.  In a text with hardly any such chain, as in
another language, others start at any word.  The set of a text's signatures is its
fingerprint; two fingerprints are as alike as their sets (Jaccard).
"""

from __future__ import annotations

import re
from base64 import b64decode, b64encode
from collections.abc import Iterable, Iterator
from hashlib import sha256
from string import punctuation

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.llm.tables import table

CHAIN = 3  # content words after an anchor
#: Common words of English, French, German and Spanish.
ANCHORS = frozenset(
    b"a an and are as at be by for from in is it of on or that the this to was with "
    b"au avec dans de des du elle en est et la le les ne par pas pour que qui sur un une "
    b"auf das dem den der die ein eine ist mit nicht sich und von zu "
    b"con del el las lo los no por se su y".split()
)
WORDS_A_CHAIN = 20  # a text with fewer chains than one for so many words gets chains from other words too
#: ASCII punctuation, and the bytes of typographic quotes, dashes and dots; no letter is made of these bytes alone.
_PUNCTUATION = punctuation.encode() + "\u2010\u2011\u2012\u2013\u2014\u2015\u2018\u2019\u201a\u201c\u201d\u201e\u2026\u2039\u203a\u00a1\u00ab\u00bb\u00bf".encode()
#: Characters of scripts without spaces between words: Thai, Lao, Burmese, Khmer, Japanese and Chinese.
_UNSPACED = re.compile("[\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u9fff\U00020000-\U0003ffff]")
_PART_ROWS = 20_000  # documents in one ordered part


def _chains(words: list[bytes], starts: Iterable[int]) -> set[bytes]:
    return {b" ".join(words[i : i + CHAIN]) for i in starts if i + CHAIN <= len(words)}


def _hashes(chains: set[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh32_intdigest, chains), "<u4", len(chains))


def fingerprint(text: str | None) -> str:
    """The sorted 32-bit hashes of a text's signatures, in base64.

    Words are what stands between ASCII white space, with A-Z in lower case, and each character of a script
    without spaces.  Punctuation around a common word does not matter.  A text with too few words for a
    chain has one signature, made of all its words; a text without words has none.
    """
    text = text or ""
    words = (text if text.isascii() else _UNSPACED.sub(r" \g<0> ", text)).encode("utf-8", "replace").lower().split()
    content, after = [], []
    for word in words:
        if word in ANCHORS or word.strip(_PUNCTUATION) in ANCHORS:
            after.append(len(content))
        else:
            content.append(word)
    hashes = _hashes(_chains(content, after))
    # The fewer chains there are, the more of those from every word are added: a small edit changes this share little.
    missing = 1 - len(hashes) * WORDS_A_CHAIN / max(1, len(words))
    if missing > 0:
        every = _hashes(_chains(words, range(len(words))))
        hashes = np.concatenate([hashes, every[every < missing * 2**32]])
    if words and not len(hashes):
        hashes = _hashes({b" ".join(words)})
    return b64encode(np.unique(hashes).tobytes()).decode()


def likeness(a: str, b: str, least: float = 0.0) -> float:
    """Jaccard similarity of two fingerprints; 0 without a look at them if their sizes alone keep it under ``least``.

    Two empty fingerprints are alike.
    """
    if a == b:
        return 1.0
    if min(len(a), len(b)) < least * max(len(a), len(b)) - 4 or not a or not b:
        return 0.0
    x, y = (np.frombuffer(b64decode(s), "<u4") for s in (a, b))
    common = len(np.intersect1d(x, y, assume_unique=True))
    share = common / (len(x) + len(y) - common)
    return share if share >= least else 0.0


def beside_next(docs: DataFrame) -> DataFrame:
    """``docs (doc_id, text)`` in parts that are sorted by falling ``doc_id``, each part followed by the next one's first row.

    After the last part comes the first row of all.  Adds ``part`` and ``guest``, which marks the
    row that only visits.  Rows with equal ids are in order of their text; a null id comes last.
    """
    placed = docs.withColumn("o", F.coalesce(-F.col("doc_id"), F.lit(2**63 - 1)))
    parts = docs.count() // _PART_ROWS + 8
    cuts = placed.approxQuantile("o", [i / parts for i in range(1, parts)], 0.001)
    bounds = F.array(*[F.lit(int(c)) for c in sorted(set(cuts))]).cast("array<long>")
    placed = placed.withColumn("part", F.size(F.filter(bounds, lambda c: c <= F.col("o"))))
    heads = [(r.part, r.o) for r in placed.groupBy("part").agg(F.min("o").alias("o")).orderBy("part").collect()]  # one row for each part
    hosts = F.array(*[F.struct(F.lit(o).alias("o"), F.lit(heads[i - 1][0]).alias("to")) for i, (_, o) in enumerate(heads)]).cast("array<struct<o:long,to:int>>")
    guests = F.transform(F.filter(hosts, lambda h: h["o"] == F.col("o")), lambda h: F.struct(h["to"].alias("part"), F.lit(True).alias("guest")))
    at = F.explode(F.concat(F.array(F.struct("part", F.lit(False).alias("guest"))), guests))
    return (
        placed.select("doc_id", "text", "o", at.alias("at")).select("doc_id", "text", "o", "at.part", "at.guest")
        .repartition("part").sortWithinPartitions("part", "guest", "o", "text").drop("o")
    )


def document_fingerprints(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fingerprint every document and an edited copy, whose second half is the start of the next document.

    ``near_edited`` and ``near_next`` tell how alike a document's fingerprint is to that of its
    edited copy and of the next document.
    """
    columns = "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double"

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        last, own, closed = None, "", False
        for batch in batches:
            out = []
            for doc_id, text, part, guest in batch.itertuples(index=False):
                text = text or ""
                if last is not None and last[2] != part:
                    last, closed = None, False
                if closed:
                    continue
                new = fingerprint(text)
                if last is not None:
                    before = last[1]
                    half = len(before) // 2
                    edited = before[: len(before) - half] + text[:half]
                    changed = fingerprint(edited)
                    out.append((last[0], len(before), sha256(edited.encode()).hexdigest(), own, changed, likeness(own, changed), likeness(own, new)))
                last, own, closed = (doc_id, text, part), new, guest
            if out:
                rows = pd.DataFrame(out, columns=[c.split()[0] for c in columns.split(", ")])
                yield rows.astype({"doc_id": "Int64"})

    return beside_next(table(spark, source_dir, "documents").select("doc_id", "text")).mapInPandas(compare, columns)
