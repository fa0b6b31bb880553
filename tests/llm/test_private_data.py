"""All addresses and numbers here are made up."""

import hashlib
import re
import time

from pyspark.sql import functions as F

from encore.llm import private_data
from encore.llm.private_data import KINDS, document_private_data, redact
from encore.llm.tables import table
from tests.llm.conftest import prose, rows_of

RULES = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits):
    return sum(sum(divmod(int(d) * (i % 2 + 1), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0


def is_valid(kind, found):
    digits = re.sub("[^0-9]", "", found)
    return {
        "email": True, "ip": all(int(p) <= 255 for p in found.split(".")) if kind == "ip" else None,
        "card": 14 <= len(digits) <= 19 and luhn(digits), "phone": 10 <= len(digits) <= 15,
    }[kind]


def plain(text):
    found = [(m.start(), i, m.end()) for i, k in enumerate(KINDS) for m in re.finditer(RULES[k], text or "") if is_valid(k, m[0])]
    return [f"{KINDS[i]}:{a}:{b}" for a, i, b in sorted(found)]


def card(i):
    start = f"4{i * 7919:014d}"
    return next(start + str(d) for d in range(10) if luhn(start + str(d)))


TEXTS = [
    None, "", "ñandú a.b@c.d%e@f.g.h x@y @z.w 1.2.3.4.5.6.7.8 999.1.1.1 1.1.1.1.", "+1 (017) 555-7713 +12 +1--- +49 30 1234567 89-",
    "4111 1111 1111 1111 4111-1111-1111-1112 " + "1" * 30_000, "a" * 50_000 + "@b.c" + ".d" * 20_000, "+1" + " " * 50_000 + "2345678901", "1.2.3.400 0000255.1.1.1",
    *[f"{prose('en', 20, i)} u{i}@mail.example {prose('en', 3, i)} {card(i)} and +1 (0{i % 90 + 10}) 555-{i:04d}, 10.0.{i}.7" for i in range(100)],
    *[f"{prose('en', 20, i)} build {i * 7777777:010d} of {i}.{i}.{i}" for i in range(100)],
    f"{prose('en', 20, 5)} jane at mail dot example {prose('en', 3, 5)}",
]


def test_rules_equal_a_plain_search(spark, folder):
    source = folder(documents=rows_of(TEXTS))
    found = {r.doc_id: r for r in document_private_data(spark, source).collect()}
    for i, text in enumerate(TEXTS):
        spans = plain(text)
        assert found[i].base_sha256 == hashlib.sha256(",".join(spans).encode()).hexdigest(), text[:80]
        assert (found[i].n_email, found[i].n_ip, found[i].n_card, found[i].n_phone) == tuple(sum(s.startswith(k) for s in spans) for k in KINDS)
        assert set(spans) <= set(found[i].spans.split(",")) | {""}
    assert found[len(TEXTS) - 1].spans.startswith("email:")
    docs = table(spark, source, "documents").withColumn("spans", F.lit("x"))
    clean = redact(spark, docs, source)
    assert clean.columns == docs.columns
    texts = {r.doc_id: r for r in clean.collect()}
    assert texts[0].text is None and texts[3].text.startswith("<phone> +12") and texts[2].text.startswith("ñandú <email>")
    assert len(texts) == len(TEXTS) and all(not r.text or r.n_chars == len(r.text) for r in texts.values())
    assert not any(plain(r.text) for i, r in texts.items() if i >= 8)


def test_addresses_without_an_at_sign_are_found(spark, folder):
    spelled = ["jane at example.com", "jane[AT]example.com", "jane (at) example (dot) com"]
    texts = [f"{prose('en', 20, i)} {s} {prose('en', 3, i)}" for i, s in enumerate(spelled)]
    docs = spark.createDataFrame([(t,) for t in texts], "text string")
    assert [[s.found for s in r[0]] for r in docs.select(private_data.proposals(F.col("text"))).collect()] == [[s] for s in spelled]
    known = [f"{prose('en', 20, i)} {prose('en', 1, i)}@{prose('en', 1, i + 900)}.com {prose('en', 3, i)}" for i in range(800)]
    found = {r.doc_id: r.spans for r in document_private_data(spark, folder(documents=rows_of([*texts, *known, *TEXTS[8:]]))).collect()}
    assert [found[i][:6] for i in range(3)] == ["email:"] * 3


def test_repeated_proposals_do_not_crowd_out_the_others(spark, monkeypatch):
    taught = []

    class Trees(private_data.GBTClassifier):
        def fit(self, rows):
            taught.extend(rows.select("kind", "label").collect())
            return super().fit(rows)

    monkeypatch.setattr(private_data, "GBTClassifier", Trees)
    monkeypatch.setattr(private_data, "MAX_TAUGHT", 50)
    texts = [*TEXTS[8:], *[f"order x{i} 00000000000 " * 100 for i in range(200)]]
    docs = spark.createDataFrame(list(enumerate(texts)), "key long, text string")
    private_data.find_private_data(docs)
    numbers = {(KINDS.index(kind), label) for kind in ("card", "phone") for label in (0, 1)}
    assert {(r.kind, r.label) for r in taught} >= numbers | {(KINDS.index("email"), 1)}


def test_time_grows_with_the_text(spark):
    """Ten times the addresses take about ten times as long, not a hundred times."""
    took = []
    for n in (2_000, 20_000, 20_000, 200_000):
        docs = spark.createDataFrame([("é " + " ".join(f"u{i}@mail.example" for i in range(n)),)], "text string")
        start = time.time()
        spans = private_data.well_formed(F.col("text"))
        row = docs.select("text", spans.alias("spans")).select(F.size("spans").alias("n"), private_data._without(F.col("text"), F.col("spans")).alias("text")).first()
        took.append(time.time() - start)
        assert (row.n, row.text) == (n, "é " + " ".join(["<email>"] * n))
    assert took[3] < 25 * took[2] + 2


def test_without_anything_to_learn(spark, folder):
    rows = document_private_data(spark, folder(documents=rows_of(["one@two.three", None]))).collect()
    assert sorted(r.spans for r in rows) == ["", "email:0:13"]


def test_empty_table(spark, folder):
    assert document_private_data(spark, folder(documents=[])).collect() == []
