import corpus_pipeline
from tests.llm.rows import SCHEMA, documents, words


def test_every_stage_keeps_its_promise(spark, tmp_path):
    data = documents(n=120)
    docs = spark.createDataFrame(data, SCHEMA)
    texts = [{d[1] for d in data}]
    for _, stage in corpus_pipeline.STAGES[:-1]:
        out = stage(spark, docs, str(tmp_path))
        assert out.columns == docs.columns and dict(out.dtypes) == dict(docs.dtypes)
        docs = corpus_pipeline.stored(out, "stage")
        texts.append({r.text for r in docs.collect()})
    assert texts[1] == {t for t in texts[0] if t and any(c.isalpha() for c in t)}
    assert texts[3] <= texts[2] <= texts[1]
    total = sum(len(words(r.text)) for r in docs.collect())
    pieces = corpus_pipeline.STAGES[-1][1](spark, docs, str(tmp_path)).collect()
    assert sum(p.end - p.begin for p in pieces) == total > 0


def test_run_on_a_folder(spark, tmp_path):
    spark.createDataFrame(documents(n=40), SCHEMA).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() > 0
    spark.createDataFrame([], SCHEMA).write.parquet(str(tmp_path / "none" / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path / "none")).count() == 0


def test_language_stage_fills_in_missing_languages(spark, tmp_path):
    rows = [(1, "ka lo mi ka lo", "xx", None, 0), (2, "tö üb tö üb tö", "yy", None, 0), (3, "lo mi ka", None, None, 0),
            (4, "12 !", None, None, 0), (5, None, "xx", None, 0)]
    docs = spark.createDataFrame(rows, SCHEMA)
    out = corpus_pipeline.known_language(spark, docs, str(tmp_path)).collect()
    assert {r.doc_id: r.lang for r in out} == {1: "xx", 2: "yy", 3: "xx"}


def test_unlabelled_corpus_keeps_its_texts(spark, tmp_path):
    docs = spark.createDataFrame([(d[0], d[1], None, *d[3:]) for d in documents(n=40)], SCHEMA)
    out = corpus_pipeline.known_language(spark, docs, str(tmp_path)).collect()
    assert len(out) == sum(any(c.isalpha() for c in r.text or "") for r in docs.collect()) > 0


def test_columns_may_clash_or_be_missing(spark, tmp_path):
    """Columns named like those of a stage stay as they are, and ``n_chars`` is not needed."""
    data = [(d[0], d[1], d[2], d[3], f"mine {d[0]}", d[0]) for d in documents(n=60)]
    docs = spark.createDataFrame(data, "doc_id long, text string, lang string, source string, lang_pred string, score int")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        out = stage(spark, docs, str(tmp_path))
        assert out.columns == docs.columns and dict(out.dtypes) == dict(docs.dtypes)
        docs = corpus_pipeline.stored(out, "stage")
        rows = docs.collect()
        assert rows and all(r.lang_pred == f"mine {r.doc_id}" and r.score == r.doc_id for r in rows)
    assert corpus_pipeline.STAGES[-1][1](spark, docs, str(tmp_path)).count() > 0
