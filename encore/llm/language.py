"""Language identification by compression.

For each language a bounded sample of labelled text becomes a zstandard
raw-content dictionary.  A text is compressed once with each dictionary, and the
language whose dictionary gives the smallest output is its language.  A text
whose two best languages are nearly level is rejected.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.llm.tables import table

UNDETERMINED = "und"
SAMPLE_TEXTS = 256  # texts a language's dictionary is made of, at most
PIECES, PIECE_CHARS = 5, 80  # taken from each of them, spread evenly over the whole text
MIN_MARGIN = 0.002  # share by which the best language must beat the next
LEVEL = 6  # of compression; lower ones miss the short matches that tell languages apart
BLOCK = 4096  # bytes compressed at a time, so that a dictionary helps throughout a long text

_TO_SPACE = bytes(c if c >= 128 or chr(c).isalpha() else 32 for c in range(256))
_SYMBOLS = bytes(c for c in range(33, 127) if not chr(c).isalpha())


def _letters(text: str) -> bytes:
    """Lower-case letters and spaces of a text in UTF-8; digits and ASCII punctuation go."""
    return text.lower().encode("utf-8", "replace").translate(_TO_SPACE, _SYMBOLS)


def _spread(text: Column) -> Column:
    """Pieces from the start to the end of a long text; a short one whole."""
    step = (F.char_length(text) - PIECE_CHARS) / (PIECES - 1)
    pieces = F.array(*[F.substring(text, (step * i).cast("int") + 1, F.lit(PIECE_CHARS)) for i in range(PIECES)])
    return F.when(F.char_length(text) <= PIECES * PIECE_CHARS, text).otherwise(F.array_join(pieces, " "))


def learn_languages(labelled: DataFrame) -> dict[str, bytes]:
    """A dictionary per language from ``labelled (doc_id, text, lang)``.

    The sample is the same for any partitioning: the hashes of ``doc_id`` are
    dealt into ``SAMPLE_TEXTS`` slots per language, and the smallest hash of each
    slot is taken.  Rows without text or label teach nothing.
    """
    rows = labelled.where("text is not null and lang is not null").select("text", "lang", F.xxhash64("doc_id").alias("h"))
    slots = rows.groupBy("lang", F.pmod("h", F.lit(SAMPLE_TEXTS)).alias("slot")).agg(F.min("h").alias("h"))
    sample = rows.join(F.broadcast(slots), ["lang", "h"]).groupBy("lang", "h").agg(F.max(_spread(F.col("text"))).alias("text"))
    texts: dict[str, list[str]] = {}
    for row in sample.orderBy("lang", "h").collect():  # one text for each slot, however often its document is repeated
        texts.setdefault(row.lang, []).append(row.text)
    return {lang: b" ".join(map(_letters, found)) for lang, found in texts.items()}


def identify_language(text: Column, dictionaries: dict[str, bytes]) -> Column:
    """``struct(lang, score, rejected)`` of a text.

    ``score`` is the share by which the best language's output is smaller than
    the next one's (1 if only one language is known); equal sizes go to the
    language that sorts first.  A text that is null or has no letter is ``und``,
    with score 0, and rejected, as is every text when no language is known.
    """

    @F.pandas_udf("lang string, score double, rejected boolean")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        coders = {
            lang: zstandard.ZstdCompressor(
                level=LEVEL, write_content_size=False,
                dict_data=zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT),
            )
            for lang, content in sorted(dictionaries.items()) if content
        }

        def one(text: str | None) -> tuple[str, float, bool]:
            if text is None or not coders or not any(map(str.isalpha, text)):
                return UNDETERMINED, 0.0, True
            data = _letters(text)
            blocks = [data[i : i + BLOCK] for i in range(0, len(data), BLOCK)]
            sizes = sorted((sum(len(coder.compress(b)) for b in blocks), lang) for lang, coder in coders.items())
            score = 1 - sizes[0][0] / sizes[1][0] if len(sizes) > 1 else 1.0
            return sizes[0][1], score, score < MIN_MARGIN

        for texts in batches:
            yield pd.DataFrame([one(t) for t in texts], columns=["lang", "score", "rejected"])

    return predict(text)


def document_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Predict every document's language; a quarter of the documents is held out from learning."""
    docs = table(spark, source_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    dictionaries = learn_languages(docs.where(~held_out))
    return docs.select(
        "doc_id", held_out.alias("held_out"), identify_language(F.col("text"), dictionaries).alias("found")
    ).select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score", "found.rejected")


def keep_identified(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """The documents whose language is clear; the labels of all of them are learnt from."""
    return docs.where(~identify_language(F.col("text"), learn_languages(docs))["rejected"])
