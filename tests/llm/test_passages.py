import hashlib
import random
from collections import Counter

import numpy as np
import pytest

from encore.llm import passages
from tests.llm.conftest import prose, rows_of


def plain(texts, length=200):
    data = [(t or "").encode() for t in texts]
    seen = Counter(d[i : i + length] for d in data for i in range(len(d) - length + 1))
    for d in data:
        hit = np.zeros(len(d) + 1, int)
        for i in range(len(d) - length + 1):
            if seen[d[i : i + length]] > 1:
                hit[i : i + length] = 1
        kept = bytes(b for b, h in zip(d, hit) if not h)
        yield len(d), int(hit.sum()), int((np.diff(hit, prepend=0) == 1).sum()), hashlib.sha256(kept).hexdigest()


@pytest.mark.parametrize("together", [2_000, 3])
def test_every_repeated_byte_goes(spark, folder, monkeypatch, together):
    """Also where an n-gram is too frequent for its windows to be sorted together."""
    monkeypatch.setattr(passages, "SORTED_TOGETHER", together)
    draw = random.Random(together)
    shared = [prose("fr", 60 + 10 * i, i) for i in range(5)]
    texts = []
    for i in range(60):
        parts = [prose("en", draw.randint(1, 60), 100 * i + j) for j in range(3)]
        parts.insert(draw.randint(0, 3), draw.choice(shared)[draw.randint(0, 200) :])
        texts.append(" ".join(parts))
    texts += [texts[0], texts[1][:300] + "X" + texts[1][301:], "a" * 700, "ab" * 400, "é" * 150, None, "", "a" * 199, "b" * 200, "c" * 201, prose("de", 9000, 1)]
    rows = passages.without_repeats(spark, folder(documents=rows_of(texts))).collect()
    found = {r.doc_id: tuple(r)[1:] for r in rows}
    assert [found[i] for i in range(len(texts))] == list(plain(texts))


def test_passage_in_thousands_of_texts(spark, folder):
    """So many different surroundings that their stretches exceed the pieces in which texts are hashed."""
    shared = prose("fr", 80, 1)[:215]
    texts = [f"{i * 7919:09d}{shared}" for i in range(5000)]
    rows = passages.without_repeats(spark, folder(documents=rows_of(texts))).collect()
    assert {r.doc_id: tuple(r)[1:] for r in rows} == dict(enumerate(plain(texts)))


def test_repeated_rows(spark, folder):
    row = (1, prose("en", 90, 1), "en", "s", 1)
    rows = passages.without_repeats(spark, folder(documents=[row, row])).collect()
    assert [(r.n_removed, r.n_spans) for r in rows] == [(len(row[1]), 1)] * 2


def test_empty_table(spark, folder):
    assert passages.without_repeats(spark, folder(documents=[])).collect() == []
