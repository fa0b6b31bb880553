import hashlib
import random

import pytest

from encore.llm import spotsigs
from tests.llm.conftest import prose, rows_of


def story(seed):
    return " the ".join(prose("en", 4, seed * 1000 + i) for i in range(30))


def test_edited_copies_and_next_documents(spark, folder):
    texts = [story(i) for i in range(50)] + [None, "", "ñ the", story(3), story(3), "the " * 30_000]
    rows = rows_of(texts)
    found = {r.doc_id: r for r in spotsigs.document_fingerprints(spark, folder(documents=rows)).collect()}
    assert len(found) == len(texts)
    for i, text in enumerate(texts):
        own, following = text or "", texts[i - 1] or ""
        half = len(own) // 2
        edited = own[: len(own) - half] + following[:half]
        r = found[i]
        assert (r.n_chars, r.edited_sha256) == (len(own), hashlib.sha256(edited.encode()).hexdigest())
        assert (r.fingerprint, r.edited_fingerprint) == (spotsigs.fingerprint(own), spotsigs.fingerprint(edited))
        assert r.near_next == spotsigs.likeness(r.fingerprint, spotsigs.fingerprint(following))
    assert found[54].near_next == 1 and found[10].near_next < 0.1 < found[10].near_edited < 0.7


def test_likeness():
    a, b = spotsigs.fingerprint("the one two three the four five six"), spotsigs.fingerprint("the one two three the four five seven")
    assert spotsigs.likeness(a, b) == pytest.approx(1 / 3)
    assert spotsigs.likeness(a, b, least=0.5) == 0 == spotsigs.likeness(a, "")
    assert spotsigs.likeness("", spotsigs.fingerprint(None)) == 1


@pytest.mark.parametrize("text", [
    " ".join(f"слово{i}" for i in range(200)),
    " ".join(f"слово{i}" for i in range(200)) + " a x y z",
    " ".join(f"of, one{i} two{i} \u201cThe\u201d three{i} four{i}" for i in range(40)),
    "".join(map(chr, range(0x4E00, 0x4EC8))),
    " ".join(random.Random(1).choices(sorted(a.decode() for a in spotsigs.ANCHORS), k=200)),
], ids=["other language", "one common word", "punctuation", "no spaces", "common words only"])
def test_a_small_edit_leaves_most_of_a_fingerprint(text):
    half = len(text) // 2
    edited = text[:half] + "7" + text[half:]
    assert 0.7 < spotsigs.likeness(spotsigs.fingerprint(text), spotsigs.fingerprint(edited)) < 1


def test_punctuation_around_common_words_does_not_matter():
    assert spotsigs.fingerprint("x of, one two three \u201cthe\u201d four five six") == spotsigs.fingerprint("x of one two three the four five six")


def test_single_row(spark, folder):
    rows = spotsigs.document_fingerprints(spark, folder(documents=rows_of(["the only one here"]))).collect()
    assert [r.near_next for r in rows] == [1]


def test_empty_table(spark, folder):
    assert spotsigs.document_fingerprints(spark, folder(documents=[])).collect() == []
