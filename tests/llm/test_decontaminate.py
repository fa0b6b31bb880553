import hashlib
import re

from encore.llm.decontaminate import document_contamination, drop_contaminated
from encore.llm.tables import table
from tests.llm.conftest import prose, rows_of

ASCII_LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(ASCII_LOWER))


def plain(text, items):
    own, hit, found = words(text), set(), set()
    for item_id, item in items:
        w = words(item)
        n = min(10, len(w))
        windows = {tuple(w[i : i + n]) for i in range(len(w) - n + 1)} if w else set()
        for i in range(len(own) - n + 1) if windows else ():
            if tuple(own[i : i + n]) in windows:
                hit.update(range(i, i + n))
                found.add(str(item_id))
    return len(own), len(hit), len(found), hashlib.sha256(",".join(sorted(found)).encode()).hexdigest(), bool(hit)


def test_documents_equal_a_plain_scan(spark, folder):
    long_item, short_item, accents = prose("en", 25, 7), "Rare Pair", "élan Ünter " * 6
    items = [(2, long_item), (10, short_item), (3, None), (4, " - "), (5, accents), (6, long_item), (11, "solo")]
    texts = [
        prose("fr", 900, 1) + " " + prose("fr", 95, 2) + " " + long_item + " " + prose("fr", 1500, 3),
        long_item.upper().replace(" ", " -- "), " ".join(long_item.split()[:9]), "a rare, PAIR! rare pair", accents * 2, "ÉLAN solo",
        None, "", "...", prose("de", 1000, 4), "solo " * 2500, long_item,
    ]
    source = folder(documents=rows_of(texts), benchmark=items)
    found = {r.doc_id: tuple(r)[1:] for r in document_contamination(spark, source).collect()}
    assert found == {i: plain(t, items) for i, t in enumerate(texts)}
    docs = table(spark, source, "documents")
    kept = drop_contaminated(spark, docs.withColumn("key", docs.doc_id), source)
    assert kept.columns == [*docs.columns, "key"]
    assert {r.doc_id for r in kept.collect()} == {i for i, t in enumerate(texts) if not plain(t, items)[4]}


def test_empty_tables(spark, folder):
    source = folder(documents=rows_of(["some text", None]), benchmark=[])
    assert [r.contaminated for r in document_contamination(spark, source).collect()] == [False, False]
