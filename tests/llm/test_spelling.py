"""Words with letters left out, put in or replaced are made up."""

import random
from collections import Counter

from encore.llm import spelling
from tests.llm.conftest import prose


def near(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(a) + 1 == len(b) and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def plain(counts):
    """Each word with its form, root, number of near words and the form's count, by comparing all pairs."""
    around = {w: sorted((-counts[o], o) for o in counts if near(w, o)) for w in counts}
    form = {w: o[0][1] if o and -o[0][0] >= 5 * counts[w] else None for w, o in around.items()}
    root = dict.fromkeys(counts)
    for w in counts:
        last = w
        while form[last]:
            last = form[last]
        root[w] = last
    return {(w, form[w], root[w], counts[w], len(around[w]), counts.get(form[w])) for w in counts}


def test_variants_equal_a_comparison_of_all_pairs(spark):
    draw = random.Random(3)
    words = Counter()
    for seed, word in enumerate(sorted({w for w in prose("en", 400, 5).split() if len(w) >= 7})):
        words[word] += draw.choice([5, 30, 200])
        for _ in range(4):
            i, letter = draw.randrange(len(word)), draw.choice("aezéß")
            words[draw.choice([word[:i] + word[i + 1 :], word[:i] + letter + word[i:], word[:i] + letter + word[i + 1 :]])] += draw.choice([1, 5, 6, 40])
    words |= Counter({"aaaaaaa": 5, "aaaaaa": 25, "aaaaaaaa": 1000, "short": 99, "x" * 3000: 5, "x" * 3001: 30, "Écolier": 6, "écolier": 40, "seldom": 4})
    texts = [((" " if i % 2 else "-").join([w.upper() if w.isascii() and i % 3 == 0 else w] * n),) for i, (w, n) in enumerate(words.items())]
    found = spelling.group_variants(spark.createDataFrame([*texts, (None,), ("",), ("1 2",)], "text string"))
    expected = plain({w: n for w, n in words.items() if len(w) >= 6 and n >= 5})
    assert {tuple(r) for r in found.select("word", "form", "root", "n", "n_near", "form_n").collect()} == expected
    assert max(n_near for *_, n_near, _ in expected) > 2 and any(root not in (word, form) for word, form, root, *_ in expected)


def test_no_words(spark):
    assert spelling.group_variants(spark.createDataFrame([(None,)], "text string")).isEmpty()
