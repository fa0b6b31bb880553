"""A folder of small text tables, made up for the tests, with odd rows among them."""

from __future__ import annotations

import random

import pytest

SYLLABLES = {"en": "th er on an re he in ed nd ha at", "fr": "eau oi que ai ou elle ment tre ez ce", "de": "sch ung ein ich keit ber ge tz pf au"}
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def prose(lang: str, words: int, seed: int) -> str:
    draw = random.Random(f"{lang}{seed}")
    parts = SYLLABLES[lang].split()
    return " ".join("".join(draw.choices(parts, k=draw.randint(1, 4))) for _ in range(words))


def rows_of(texts: list[str | None], langs: list[str | None] | None = None) -> list[tuple]:
    langs = langs or ["en"] * len(texts)
    return [(i, t, lang, "src", len(t) if t else None) for i, (t, lang) in enumerate(zip(texts, langs))]


@pytest.fixture
def folder(spark, tmp_path):
    """Writes tables and returns their folder: ``folder(documents=[...], benchmark=[...], pages=[...])``."""
    schemas = {"documents": SCHEMA, "benchmark": "item_id long, text string", "pages": "page_id long, url string, html string"}

    def write(**tables: list[tuple]) -> str:
        for name, rows in tables.items():
            spark.createDataFrame(rows, schemas[name]).write.parquet(str(tmp_path / f"{name}.parquet"))
        return str(tmp_path)

    return write
