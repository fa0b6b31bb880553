import random

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from encore.llm import simhash
from encore.llm.tables import table
from tests.llm.conftest import prose, rows_of


def plain_fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(prints, radius):
    root = {p: p for p in prints}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    ordered = sorted(root)
    for i, a in enumerate(ordered):
        for b in ordered[:i]:
            if (a ^ b).bit_count() <= radius:
                root[find(a)] = find(b)
    return {p: find(p) for p in prints}


def test_documents_equal_a_plain_comparison(spark, folder):
    texts = [prose("en", n, n) for n in range(1, 60)]
    texts += [t + " x" for t in texts[30:]] + [texts[40]] * 3 + [None, "", " \t", "A b", "a B", prose("de", 30_000, 1)]
    rows = simhash.document_groups(spark, folder(documents=rows_of(texts))).collect()
    prints = {i: plain_fingerprint(t) for i, t in enumerate(texts)}
    assert {r.doc_id: int(r.fingerprint, 16) for r in rows} == prints
    groups = plain_groups(list(prints.values()), 2)
    smallest = {}
    for i, p in prints.items():
        smallest.setdefault(groups[p], i)
    assert {r.doc_id: r.component_id for r in rows} == {i: smallest[groups[p]] for i, p in prints.items()}


@pytest.mark.parametrize("radius", [0, 2, 5])
def test_links_connect_what_is_near(spark, radius, monkeypatch):
    """Also where a key has more fingerprints than are compared at once."""
    monkeypatch.setattr(simhash, "FULL_CELL", 40)
    draw = random.Random(radius)
    centres = [draw.getrandbits(64) for _ in range(30)]
    prints = {c ^ sum({1 << draw.randrange(64) for _ in range(draw.randint(0, 4))}) for c in centres for _ in range(20)} | {0, 2**64 - 1}
    signed = [(int(np.uint64(p).view(np.int64)),) for p in prints]
    rows = simhash.group_fingerprints(spark.createDataFrame(signed, "fingerprint long").withColumn("id", F.col("fingerprint")), radius)
    found = {r.fingerprint % 2**64: r.component_id for r in rows.collect()}
    expected = plain_groups(list(prints), radius)
    assert len(set(expected.values())) == len(set(found.values())) == len({(expected[p], found[p]) for p in prints})


def test_one_document_of_each_group_stays(spark, folder):
    same = prose("en", 80, 1)
    texts = [same, prose("fr", 50, 2), same, same.upper(), None, ""]
    rows = rows_of(texts)
    docs = table(spark, folder(documents=[*rows, rows[0]]), "documents").withColumn("fingerprint", F.lit(1))
    kept = simhash.keep_one_of_each_group(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [0, 1, 4]


def test_rows_stay_when_the_table_is_split_anew(spark, folder):
    """As when the number of cores changes between two reads."""
    source = folder(documents=rows_of([prose("en", 60, i // 2) for i in range(80)]))
    table(spark, source, "documents").repartition(8, "doc_id").write.parquet(f"{source}/dealt.parquet")
    try:
        spark.conf.set("spark.sql.files.minPartitionNum", 1)
        kept = simhash.keep_one_of_each_group(spark, table(spark, source, "dealt"), source)
        spark.conf.set("spark.sql.files.minPartitionNum", 64)
        assert sorted(r.doc_id for r in kept.collect()) == list(range(0, 80, 2))
    finally:
        spark.conf.unset("spark.sql.files.minPartitionNum")


def test_empty_table(spark, folder):
    assert simhash.document_groups(spark, folder(documents=[])).collect() == []
