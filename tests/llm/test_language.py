from pyspark.sql import functions as F

from encore.llm.language import document_languages, keep_identified, learn_languages
from encore.llm.tables import table
from tests.llm.conftest import prose, rows_of


def test_held_out_documents_get_their_language(spark, folder):
    langs = [("en", "fr", "de")[i % 3] for i in range(240)]
    texts = [prose(lang, 20 + i, i) for i, lang in enumerate(langs)]
    source = folder(documents=rows_of(texts, langs))
    rows = document_languages(spark, source).where("held_out").collect()
    assert len(rows) > 40
    assert sum(r.lang_pred == langs[r.doc_id] for r in rows) >= 0.97 * len(rows)
    assert all(0 <= r.score <= 1 for r in rows)


def test_odd_texts(spark, folder):
    texts = [None, "", "12 %&", prose("en", 40, 1), prose("en", 40, 1), prose("en", 60_000, 2), prose("en", 50, 3)]
    source = folder(documents=rows_of(texts, [None, "en", "en", "en", "en", None, None]))
    found = {r.doc_id: r for r in document_languages(spark, source).collect()}
    assert [found[i].lang_pred for i in range(3)] == ["und"] * 3
    assert found[3].lang_pred == found[5].lang_pred == "en"
    docs = table(spark, source, "documents").withColumn("rejected", F.lit("x"))
    kept = keep_identified(spark, docs, source)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [3, 4, 5, 6]


def test_the_whole_of_a_long_text_teaches(spark):
    text = "start " + "x" * 5_000 + " middle " + "y" * 5_000 + " end"
    rows = spark.createDataFrame([(1, text, "en"), (2, "short text", "fr")], "doc_id long, text string, lang string")
    found = learn_languages(rows)
    assert found["fr"] == b"short text"
    assert found["en"].startswith(b"start ") and b" middle " in found["en"] and found["en"].endswith(b" end") and len(found["en"]) < 500


def test_empty_table(spark, folder):
    assert document_languages(spark, folder(documents=[])).collect() == []
