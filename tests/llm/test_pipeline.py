import corpus_pipeline
from tests.llm.conftest import prose, rows_of


def test_documents_pass_all_stages(spark, folder):
    item = prose("fr", 30, 999)
    texts = [prose("en", 40 + i, i) for i in range(40)] + [prose("en", 41, 1), prose("en", 20, 77) + " " + item, "12 34", None, prose("en", 50, 88) + " me@mail.example"]
    source = folder(documents=rows_of(texts), benchmark=[(1, item)])
    packed = corpus_pipeline.run(spark, source).collect()
    assert {r.doc_id for r in packed} == {*range(40), 44}
    assert len(corpus_pipeline.STAGES) == 5
