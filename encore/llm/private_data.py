"""Personal data in text: mail and network addresses, card and phone numbers.

Well-formed data follows fixed rules.  Beside it, generous patterns propose spans that
are written in other ways; one number can be proposed as several kinds.  Gradient-boosted trees score each proposal
by its format and by what stands around it, and it is selected if its score reaches a threshold that
was calibrated for its kind.  The trees learn from the spans that the rules found, from the same data
written differently, and from proposals that the rules refuse.

Everything runs as DataFrame expressions and Spark's own tree learner.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.llm.tables import table, written

KINDS = ("email", "ip", "card", "phone")
MAX_TAUGHT = 5_000  # proposals of each kind and label that the trees learn from, about
MIN_PRECISION = 0.98  # of the selected proposals, on those held out from learning
_CONTEXT = 24  # characters looked at before a span
_TAUGHT_PARTS = 8

# The possessive forms (++) never look back, so that a long run of one character takes linear time.
_RULES = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
_PROPOSED = {
    "email": r"(?i)(?<![A-Z0-9._%+-])[A-Z0-9._%+-]++ ?(?:@|[\[(]at[\])]|(?<= )at(?= )) ?[A-Z0-9-]++(?: ?(?:\.|[\[(]dot[\])]|(?<= )dot(?= )) ?[A-Z0-9-]++)++",
    "number": r"(?<![0-9A-Za-z])[+(]{0,2}[0-9](?:[ ().-]{0,3}[0-9]){6,}+(?![0-9A-Za-z])",
}
#: Part of every proposed mail address.
_EMAIL_NEEDS = r"(?i)(?:@|[\[(]at[\])]| at ) ?[A-Z0-9-]++ ?(?:\.|[\[(]dot[\])]|dot ) ?[A-Z0-9-]"
_SPELLINGS = ((" at ", " dot "), (" at ", "."), ("[at]", "."))  # of @ and the dots in a mail address
_SPANS = "array<struct<start:int,kind:int,end:int,found:string,before:string,after:string>>"


def _digits(found: Column) -> Column:
    return F.regexp_replace(found, "[^0-9]", "")


def _passes_luhn(digits: Column) -> Column:
    backwards = F.split(F.reverse(digits), "(?<=.)(?=.)")
    value = F.transform(backwards, lambda d, i: d.cast("int") * (i % 2 + 1))
    return F.aggregate(value, F.lit(0), lambda a, v: a + F.when(v > 9, v - 9).otherwise(v)) % 10 == 0


def _is_valid(kind: str, found: Column) -> Column:
    digits = _digits(found)
    return {
        "email": F.lit(True),
        "ip": F.forall(F.split(found, r"\."), lambda part: part.cast("double") <= 255),
        "card": F.length(digits).between(14, 19) & _passes_luhn(digits),
        "phone": F.length(digits).between(10, 15),
    }[kind]


def _bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use`` of a value that is computed once, however often it is looked at."""
    return F.transform(F.array(value), use)[0]


_BLOCK = 64


def _running(values: Column, start: Column, add: Callable[[Column, Column], Column]) -> Column:
    """What ``add`` makes of the first 0, 1, 2, ... of the ``values``, block by block, as growing one long array would copy it each time."""
    total = lambda part, begin: F.aggregate(part, begin, add)

    def from_blocks(v: Column) -> Column:
        begins = F.aggregate(
            F.sequence(F.lit(0), F.floor(F.size(v) / _BLOCK).cast("int")), F.array(start),
            lambda a, block: F.concat(a, F.array(total(F.slice(v, block * _BLOCK + 1, F.lit(_BLOCK)), F.element_at(a, -1)))),
        )
        before = lambda i: F.slice(v, i - i % _BLOCK + 1, i % _BLOCK)
        return _bound(begins, lambda b: F.transform(F.sequence(F.lit(0), F.size(v)), lambda i: total(before(i), F.get(b, F.floor(i / _BLOCK).cast("int")))))

    return _bound(values, from_blocks)


def _matches(text: Column, pattern: str, kind: int, is_kept: Callable[[Column], Column] = lambda found: F.lit(True)) -> Column:
    """The matches that are kept, with places in code points and surroundings: the gaps between all matches give the places."""
    parts = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("found"))
    size = lambda p: F.length(p["gap"]) + F.coalesce(F.length(p["found"]), F.lit(0))

    def place(all_: Column, begins: Column) -> Column:
        def span(p: Column, i: Column) -> Column:
            start, following = F.get(begins, i) + F.length(p["gap"]), F.get(all_, i + 1)
            after = F.concat(F.left(following["gap"], F.lit(1)), F.left(F.coalesce(following["found"], F.lit("")), F.lit(1)))
            return F.struct(
                start.alias("start"), F.lit(kind).alias("kind"), (start + F.length(p["found"])).alias("end"),
                p["found"].alias("found"), F.right(p["gap"], F.lit(_CONTEXT)).alias("before"), F.left(after, F.lit(1)).alias("after"),
            )

        return F.filter(F.transform(all_, span), lambda s: s["found"].isNotNull() & is_kept(s["found"]))

    return _bound(parts, lambda all_: _bound(_running(F.transform(all_, size), F.lit(0), lambda a, n: a + n), lambda begins: place(all_, begins))).cast(_SPANS)


def _where_text(text: Column, pattern: str, spans: Column) -> Column:
    """``spans`` for the few texts that have what every match needs; nothing for the others."""
    return F.when(text.rlike(pattern), spans).otherwise(F.array().cast(_SPANS))


def well_formed(text: Column) -> Column:
    """Leftmost matches of each kind's rule, by start, then kind; those that fail the rule's check are left out."""
    needs = {"email": "@", "ip": r"[0-9]\.[0-9]", "card": "[0-9]", "phone": r"\+[0-9]"}
    found = [
        _where_text(text, needs[k], _matches(text, _RULES[k], i, partial(_is_valid, k)))
        for i, k in enumerate(KINDS)
    ]
    return F.array_sort(F.concat(*found))


def proposals(text: Column) -> Column:
    """Spans that may be personal data, with a kind each; a number is proposed as a card and as a phone."""
    numbers = _matches(text, _PROPOSED["number"], KINDS.index("card"))
    also = F.transform(numbers, lambda s: s.withField("kind", F.lit(KINDS.index("phone"))))
    emails = _matches(text, _PROPOSED["email"], KINDS.index("email"))
    return F.concat(_where_text(text, _EMAIL_NEEDS, emails), _where_text(text, "[0-9]", F.concat(numbers, also)))


def _features(s: Column) -> Column:
    """Format and context of a proposal; ``s`` is its struct."""
    found, before, digits = s["found"], F.lower(s["before"]), _digits(s["found"])
    n = F.length(digits)
    groups = F.regexp_extract_all(found, F.lit("[0-9]+"), F.lit(0))
    tests = [
        *[s["kind"] == i for i in range(len(KINDS))],
        n.between(14, 19) & _passes_luhn(digits),
        found.startswith("+"), found.contains("("), found.contains("@"),
        found.rlike(r"(?i)\bat\b"), found.rlike(r"(?i)\bdot\b"), found.rlike(r"(?i)[\[(]at[\])]"), found.contains(". "), found.rlike(r"[0-9]\.[0-9]"), found.rlike("(?i)[.a-z ][a-z]{2,6}$"),
        before.rlike(r"(tel|phone|call|fax|mobile|cell)\W*$"), before.rlike(r"(card|visa|account|pay)\w*\W*$"), before.rlike(r"(mail|contact|write)\w*\W*$"),
        before.rlike(r"[\w=/#]$"), s["after"].rlike(r"[\w=/]"),
    ]
    counts = [n, F.length(found), F.size(groups), F.coalesce(F.array_max(F.transform(groups, F.length)), F.lit(0))]
    return array_to_vector(F.array(*[F.coalesce(x.cast("double"), F.lit(0.0)) for x in (*tests, *counts)]))


def _rewritten(s: Column) -> Column:
    """The same personal data as people also write it, as proposals of the same kind."""
    spelled = [s.withField("found", F.replace(F.replace(s["found"], F.lit("@"), F.lit(at)), F.lit("."), F.lit(dot))) for at, dot in _SPELLINGS]
    return (
        F.when(s["kind"] == KINDS.index("email"), F.array(*spelled))
        .when(s["kind"] == KINDS.index("phone"), F.array(s.withField("found", F.ltrim(F.regexp_replace(s["found"], r"^\+", "")))))
        .otherwise(F.array(s.withField("found", F.regexp_replace(_digits(s["found"]), "(.{4})(?=.)", "$1-"))))
    )


def _overlaps(s: Column, others: Column, same_kind: bool) -> Column:
    return F.exists(others, lambda o: (o["start"] < s["end"]) & (s["start"] < o["end"]) & ((o["kind"] == s["kind"]) | F.lit(not same_kind)))


def _select(scanned: DataFrame) -> DataFrame | None:
    """The proposals of ``scanned (key, base, proposed)`` that the trees select: ``(key, start, kind, end)``.

    None if the rules found nothing to learn from, or refused nothing.
    """
    proposed = scanned.select("key", "base", F.explode("proposed").alias("s")).withColumn("label", _overlaps(F.col("s"), F.col("base"), True).cast("double"))
    known = scanned.select(F.explode("base").alias("s")).where(F.col("s.kind") != KINDS.index("ip"))
    # A proposal counts once, however many texts repeat it.
    distinct = (
        proposed.select("s", "label").union(known.select(F.explode(_rewritten(F.col("s"))), F.lit(1.0)))
        .groupBy("s.kind", "s.found", "s.before", "label").agg(F.min("s.after").alias("after"))
    )
    labelled = written(distinct, "proposals")
    # Its hash places each proposal between 0 and 1; those under their kind's and label's share are taught, the others held out.
    place = F.shiftrightunsigned(F.xxhash64("found", "before", "kind"), 11) / F.lit(2.0**53)
    share = F.lit(0.0)
    for row in labelled.groupBy("kind", "label").count().collect():  # two labels for each kind at most
        share = F.when((F.col("kind") == row.kind) & (F.col("label") == row.label), min(2 / 3, MAX_TAUGHT / row["count"])).otherwise(share)
    placed = labelled.select("kind", "label", _features(F.struct("kind", "found", "before", "after")).alias("features"), place.alias("place"), share.alias("share"))
    taught = placed.where("place < share").repartition(_TAUGHT_PARTS, "place").sortWithinPartitions("place", "label").cache()
    if taught.select("label").distinct().count() < 2:
        return None
    model = GBTClassifier(maxIter=8, maxDepth=3, seed=1).fit(taught)
    score = F.floor(vector_to_array("probability")[1] * 20)
    # Those held out stand for the taught ones of their kind and label too.
    weight = 1 / (1 - F.col("share"))
    scored = model.transform(placed.where("place >= share")).groupBy("kind", score.alias("score")).agg(F.sum(F.col("label") * weight).alias("right"), F.sum(weight).alias("n"))
    thresholds: dict[int, int] = {}
    sums: dict[int, tuple[float, float]] = {}
    for row in scored.orderBy(F.desc("score")).collect():  # 21 scores for each kind at most
        right, n = sums.get(row.kind, (0.0, 0.0))
        sums[row.kind] = right + row.right, n + row.n
        if right + row.right >= MIN_PRECISION * (n + row.n):
            thresholds[row.kind] = row.score
    enough = F.lit(False)
    for kind, least in thresholds.items():
        enough = enough | (F.col("s.kind") == kind) & (score >= least)
    new = proposed.where(~_overlaps(F.col("s"), F.col("base"), False)).select("key", "s", _features(F.col("s")).alias("features"))
    return model.transform(new).where(enough).select("key", "s.start", "s.kind", "s.end")


def find_private_data(docs: DataFrame) -> DataFrame:
    """``(key, base, spans)`` for each row of ``docs (key, text)``: the well-formed data, and that with what the trees add.

    Spans are ``struct(start, kind, end)`` in code points, ``kind`` being a place in ``KINDS``.  A null text has none.
    Rows with equal keys must have equal texts.
    """
    text = F.coalesce("text", F.lit(""))
    scanned = written(docs.select("key", well_formed(text).alias("base"), proposals(text).alias("proposed")), "private_data")
    bare = lambda spans: F.transform(spans, lambda s: F.struct(s["start"].alias("start"), s["kind"].alias("kind"), s["end"].alias("end")))
    base = scanned.select("key", bare("base").alias("base"))
    added = _select(scanned)
    if added is None:
        return base.withColumn("spans", F.col("base"))
    added = added.groupBy("key").agg(F.collect_set(F.struct("start", "kind", "end")).alias("added"))
    spans = F.array_sort(F.concat("base", F.coalesce("added", F.array().cast("array<struct<start:int,kind:int,end:int>>"))))
    return base.join(added, "key", "left").select("key", "base", spans.alias("spans"))


def _key() -> Column:
    return F.struct("doc_id", F.xxhash64("text").alias("text"))


def document_private_data(spark: SparkSession, source_dir: str) -> DataFrame:
    """Counts of each document's well-formed personal data, a checksum of its spans, and all spans."""
    found = find_private_data(table(spark, source_dir, "documents").select(_key().alias("key"), "text"))
    named = lambda spans: F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", F.element_at(F.array(*map(F.lit, KINDS)), s["kind"] + 1), s["start"], s["end"])), ","
    )
    counts = [F.size(F.filter("base", lambda s: s["kind"] == i)).cast("long").alias(f"n_{k}") for i, k in enumerate(KINDS)]
    return found.select("key.doc_id", *counts, F.sha2(named("base"), 256).alias("base_sha256"), named("spans").alias("spans"))


_PAGE = 10_000  # code points; a place in a text is looked up in its page, not from the text's start


def _without(text: Column, spans: Column) -> Column:
    """The text with each span's kind in its place, for spans in order; what overlaps an earlier span adds nothing."""
    names = F.array(*[F.lit(f"<{k}>") for k in KINDS])

    def between(pages: Column, a: Column, b: Column) -> Column:
        first, last = F.floor(a / _PAGE).cast("int"), F.floor(b / _PAGE).cast("int")
        page = lambda i: F.coalesce(F.get(pages, i), F.lit(""))
        across = F.concat(F.substring(page(first), a % _PAGE + 1, F.lit(_PAGE)), F.array_join(F.slice(pages, first + 2, F.greatest(last - first - 1, F.lit(0))), ""), F.left(page(last), b % _PAGE))
        return F.when(first == last, F.substring(page(first), a % _PAGE + 1, b - a)).otherwise(across)

    def join(pages: Column, ends: Column) -> Column:
        kept = lambda s, i: F.when(s["start"] < F.get(ends, i), "").otherwise(F.concat(between(pages, F.get(ends, i), s["start"]), F.element_at(names, s["kind"] + 1)))
        return F.concat(F.array_join(F.transform(spans, kept), ""), between(pages, F.element_at(ends, -1), F.length(text)))

    pages = F.regexp_extract_all(text, F.lit(f"(?s).{{1,{_PAGE}}}"), F.lit(0))
    ends = _running(F.transform(spans, lambda s: s["end"]), F.lit(0), lambda a, end: F.greatest(a, end))
    return _bound(pages, lambda p: _bound(ends, lambda e: join(p, e)))


def redact(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """The documents with ``<email>``, ``<ip>``, ``<card>`` or ``<phone>`` in place of personal data, and ``n_chars`` counted anew.

    Spans that overlap become one, named for the first.
    """
    found = find_private_data(docs.select(_key().alias("key"), "text")).where(F.size("spans") > 0).select("key", "spans").distinct()
    joined = docs.join(found, _key() == found["key"], "left")
    text = docs["text"]
    cleaned = _without(text, found["spans"])
    new = F.when(found["key"].isNotNull(), cleaned).otherwise(text)
    changed = {"text": new, "n_chars": F.when(found["key"].isNotNull(), F.length(new).cast("long")).otherwise(docs["n_chars"])} if "n_chars" in docs.columns else {"text": new}
    return joined.select(*[changed.get(c, docs[c]).alias(c) for c in docs.columns])
