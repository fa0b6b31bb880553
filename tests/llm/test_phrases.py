import random
import re
from collections import Counter

import numpy as np

from encore.llm import phrases


def plain(rows, top):
    counts, total = Counter(), Counter()
    for lang, text in rows:
        lang, text = lang or "und", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", text):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang] += len(words)
            counts.update((lang, *words[i : i + n]) for n in (1, 2, 3) for i in range(len(words) - n + 1))
    found = []
    for (lang, *words), a in counts.items():
        if len(words) < 2 or a < 10:
            continue
        longer = [n for (other, *w), n in counts.items() if other == lang and len(w) == 3 > len(words) and words in (w[:2], w[1:]) and n >= 10]
        if any(100 * n >= 50 * a for n in longer):
            continue
        cuts = [(1_000_000 * a * a // (counts[lang, *words[:k]] * counts[lang, *words[k:]]), k) for k in range(1, len(words))]
        score, k = min(cuts)
        found.append((lang, -score, -a, " ".join(words).encode(), counts[lang, *words[:k]], counts[lang, *words[k:]]))
    out, rank = set(), Counter()
    for lang, score, a, phrase, left, right in sorted(found):
        rank[lang] += 1
        if rank[lang] <= top:
            out.add((lang, rank[lang], phrase.decode(), -a, left, right, total[lang], -score))
    return out


def test_phrases_equal_a_plain_count(spark, monkeypatch):
    """Also when a task hands on many automata."""
    monkeypatch.setattr(phrases, "_SHARD_WORDS", 2000)
    draw = random.Random(1)
    words = ["the", "New", "york", "Été", "of", "a", "x", "\x1c", "ÿ\x00", "city", "and"]
    rows = [(draw.choice(["en", "fr", None, "und", "a\nb"]), "".join(draw.choice(words) + draw.choice([" "] * 9 + ["\t", ". ", "\n", " \r ", ",", "  "]) for _ in range(40))) for _ in range(300)]
    rows += [("en", "left by itself " * 30), ("en", "one two three. " * 12), ("en", "one two. " * 13), ("de", "few words"), ("fr", None), ("fr", ""), ("es", "..;\n")]
    texts = spark.createDataFrame(rows, "lang string, text string").repartition(3)
    for top in (2000, 5):
        assert {tuple(r) for r in phrases.collocations(texts, top).collect()} == plain(rows, top)


def test_keys_with_one_hash_stay_apart(monkeypatch):
    monkeypatch.setattr(phrases, "_mixed", lambda *labels: np.zeros(len(labels[0]), np.uint64))
    keys = [np.array(k, np.uint64) for k in ([1, 2, 1, 2, 1], [5, 5, 5, 6, 6])]
    found, sums, _ = phrases._added(keys, np.arange(5))
    assert set(zip(found[0].tolist(), found[1].tolist(), sums.tolist())) == {(1, 5, 2), (2, 5, 1), (2, 6, 3), (1, 6, 4)}


def test_empty_table(spark):
    assert phrases.collocations(spark.createDataFrame([], "lang string, text string")).isEmpty()
