"""All passwords and keys here are made up."""

import hashlib
import random
import re

from pyspark.sql import functions as F

from encore.llm.secrets import _codes, document_secrets, learn_secrets
from tests.llm.conftest import prose, rows_of


def plain(text):
    found = [(m.start(), 0, m.end()) for m in re.finditer(r"""((?:[Pp][Aa][Ss][Ss][Ww][Oo][Rr][Dd]|[Pp][Aa][Ss][Ss][Ww][Dd]|[Ss][Ee][Cc][Rr][Ee][Tt]|[Tt][Oo][Kk][Ee][Nn]|[Aa][Pp][Ii]_?[Kk][Ee][Yy]))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", text) if len(m[2]) >= 6]
    found += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
    found += [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
    return [f"{('assign', 'access', 'hex')[k]}:{a}:{b}" for a, k, b in sorted(found)]


def test_rules_equal_a_plain_search_and_the_network_adds(spark, folder):
    draw = random.Random(1)
    key = lambda n: "".join(draw.choices("0123456789abcdef", k=n))
    texts = [
        None, "", "PassWord: 'abc' secret=abcdef apikey = \"A+/_.=-\" to\u212aen=abcdefgh pa\u017fsword=abcdefgh", "AKIA" + "Z9" * 9 + " AKIAAKIAAKIA",
        "é" * 30 + key(24) + "g" + key(23), "token" + " " * 60_000, "deadbeef" * 9000, "tokentoken=tokentoken=abcdef",
        *[f"{prose('en', 12, i)} token = \"{key(40)}\" {prose('en', 12, i + 500)}" for i in range(120)],
        *[f"{prose('en', 12, i)} order {draw.randrange(10**15):016d} of {prose('en', 12, i + 500)}" for i in range(120)],
        f"{prose('en', 12, 1)} \"{key(40).upper()}\" {prose('en', 12, 2)}",
    ]
    found = {r.doc_id: r for r in document_secrets(spark, folder(documents=rows_of(texts))).collect()}
    for i, text in enumerate(texts):
        spans = plain(text or "")
        assert found[i].base_sha256 == hashlib.sha256(",".join(spans).encode()).hexdigest(), (text or "")[:90]
        assert (found[i].n_assign, found[i].n_access, found[i].n_hex) == tuple(sum(s.startswith(k) for s in spans) for k in ("assign", "access", "hex"))
        assert found[i].spans.startswith(",".join(spans)) or len(spans) < found[i].spans.count(":") / 2
    assert found[len(texts) - 1].spans.startswith("model:")
    assert sum("model" in found[i].spans for i in range(128, 248)) <= 3


def test_a_secret_at_the_end_of_a_long_path_is_found(spark, folder):
    draw = random.Random(2)
    key = lambda n: "".join(draw.choices("0123456789abcdef", k=n))
    path = lambda i: f"/{prose('en', 25, i).replace(' ', '/')}/{i % 10}"
    texts = [f"{prose('en', 12, i)} token = \"{key(40)}\" {prose('en', 12, i + 500)}" for i in range(120)]
    texts += [f"{prose('en', 12, i)} {path(i)} {prose('en', 12, i + 500)}" for i in range(120)]
    texts += [f"{prose('en', 12, 1)} {path(1000)}/{key(40).upper()} {prose('en', 12, 2)}"]
    found = {r.doc_id: r.spans for r in document_secrets(spark, folder(documents=rows_of(texts))).collect()}
    assert found[240].startswith("model:")
    assert sum("model" in found[i] for i in range(120, 240)) <= 3


def test_the_network_learns_from_every_finding(spark):
    """Names with dashes are no secrets, however many other findings come before them in the order of hashes."""
    draw = random.Random(3)
    key = lambda n: "".join(draw.choices("0123456789abcdef", k=n))
    shown = lambda value: [f"{draw.choice(['see', 'from', 'with']):>23} {value}".ljust(72)]
    rows = [(shown(key(40)), 1, "key") for _ in range(600)]
    rows += [(shown(f"{draw.randrange(10**16):016d}"), 0, "number") for _ in range(9000)]
    rows += [(shown("-".join(key(4) for _ in range(8))), 0, "name") for _ in range(1600)]
    late = F.xxhash64("shown") > 2**62
    findings = spark.createDataFrame(rows, "shown array<string>, label int, kind string").where((F.col("label") == 1) | (late == (F.col("kind") == "name")))
    assert findings.where("kind = 'number'").count() > 4000
    net = learn_secrets(findings.select("shown", "label"))
    share = lambda value: (net.score(_codes([shown(value())[0] for _ in range(200)])) >= net.threshold).mean()
    assert share(lambda: key(40)) > 0.9 and share(lambda: "-".join(key(4) for _ in range(8))) < 0.1


def test_empty_table(spark, folder):
    assert document_secrets(spark, folder(documents=[])).collect() == []
