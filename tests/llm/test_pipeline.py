import corpus_pipeline
from tests.llm.odd_rows import ODD, prose

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"


def test_stages_take_effect(spark):
    # The password is made up for this test.
    texts = [*ODD, *(prose(i, 200) for i in range(60)), prose(5, 200) + " end", "x" + prose(7, 199), prose(99, 80) + ' password = "correcthorsebattery"']
    docs = spark.createDataFrame([(i, t, "en", "a" if i % 5 else None, None) for i, t in enumerate(texts)], COLUMNS)
    ids = []
    for name, stage in corpus_pipeline.STAGES:
        after = stage(spark, docs, "").checkpoint()
        ids.append({r["doc_id"] for r in after.collect()})
        if stage is not corpus_pipeline.pack_sequences:
            assert after.columns == docs.columns
        if stage is corpus_pipeline.mask_secrets:
            assert after.where("text LIKE '%correcthorse%'").count() == 0 and after.where("text LIKE '%<secret>%'").count() == 1
        docs = after
    first, last = len(ODD), len(texts) - 1
    assert ids[0] == {first - 3, *range(first, last + 1)}
    assert ids[1:] == [ids[0] - {last - 2, last - 1}] * 4


def test_documents_without_id_stay(spark):
    texts = [prose(i, 200) for i in range(60)]
    rows = [(None if i % 4 == 0 else i, t, "en", "a", None) for i, t in enumerate(texts)]
    docs = spark.createDataFrame([*rows, (None, texts[1] + " end", "en", "a", None)], COLUMNS)
    good = corpus_pipeline.apply_quality_rules(spark, docs, "").checkpoint()
    assert good.count() == 61
    first = corpus_pipeline.drop_near_duplicates(spark, good, "").collect()
    assert sorted((r["doc_id"] or -1, r["text"]) for r in first) == sorted((r[0] or -1, r[1]) for r in rows)


def test_empty_table(spark):
    docs = spark.createDataFrame([], COLUMNS)
    for _, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, "").checkpoint()
    assert docs.count() == 0
