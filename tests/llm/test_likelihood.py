import math
import os
from collections import Counter

import numpy as np
import pytest

from encore.llm.likelihood import _Lattice, score_texts, vocabulary
from tests.llm.conftest import prose


def test_lattice_sums_over_all_segmentations():
    pieces = [b" ", b" a", b"a", b"b", b"ab", b"ba", b" ab", b"aba"]
    scores = np.log(np.arange(1, 9) / 36)
    weight = dict(zip(pieces, scores))

    def plain(rest):
        return 1.0 if not rest else sum(math.exp(weight[p]) * plain(rest[len(p) :]) for p in pieces if rest.startswith(p))

    words = [b"a", b"ab", b"abab", b"bbbbbbb", b"ababababab", b"abx", b""]
    lattice = _Lattice(pieces, scores)
    found = np.exp(lattice.run(words))
    assert found == pytest.approx([plain(b" " + w) for w in words])
    # A piece's expected number is how fast the log probability grows with its score.
    expected = lattice.run(words[:5], np.ones(5))
    for i in range(len(pieces)):
        more = scores.copy()
        more[i] += 1e-6
        assert expected[i] == pytest.approx((_Lattice(pieces, more).run(words[:5]) - lattice.run(words[:5])).sum() / 1e-6, abs=1e-4)


def test_vocabulary_covers_every_byte():
    assert {bytes([b]) for b in range(256)} <= set(vocabulary(os.environ["TOKENIZER_DIR"])[0])


def test_scores(spark):
    texts = [prose("en", 30 + i, i) for i in range(40)] + [None, "", "A\u00a0b  a\u00a0B\x1cc", prose("en", 20_000, 3), "x" * 3000]
    rows = [(i, t, i % 5 == 1) for i, t in enumerate(texts)]
    words = {i: (t or "").encode().lower().split() + [None] for i, t, _ in rows}
    counts = Counter(w for i, _, held in rows if not held for w in words[i])
    total, distinct = sum(counts.values()), len(counts)
    found = {r.doc_id: r for r in score_texts(spark.createDataFrame(rows, "doc_id long, text string, held_out boolean")).collect()}
    for i, _, held in rows:
        r = found[i]
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == (held, len(words[i]), sum(counts[w] > 0 for w in words[i]), total)
        assert r.base_score == pytest.approx(sum(math.log10((counts[w] + 0.5) / (total + 0.5 * (distinct + 1))) for w in words[i]))
    # Text like the training text is more probable than as many letters of noise.
    noise = spark.createDataFrame([*rows, (99, "qxzv jkwq " * 15, True)], "doc_id long, text string, held_out boolean")
    again = {r.doc_id: r.score / r.n_tokens for r in score_texts(noise).collect()}
    assert again[99] < min(again[i] for i in range(40))


def test_empty_table(spark):
    assert score_texts(spark.createDataFrame([], "doc_id long, text string, held_out boolean")).collect() == []
