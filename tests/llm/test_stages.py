"""The corpus stages in order, on odd rows and on planted copies and passages."""

import pytest

import corpus_pipeline


@pytest.fixture
def folder(tmp_path, spark, prose):
    """Writes documents beside a benchmark of two items and returns the folder."""

    def write(docs):
        docs.write.parquet(str(tmp_path / "documents.parquet"))
        items = [(0, prose(40, 21)), (1, None)]
        spark.createDataFrame(items, "item_id int, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
        return str(tmp_path)

    return write


def test_each_stage_takes_effect(spark, make_docs, prose, folder):
    texts = {k: prose(120 + k, 30 + k) for k in range(12)}
    texts[20] = "too short"
    texts[21] = texts[3]
    texts[22] = f"{prose(60, 70)} {prose(40, 21)} {prose(60, 71)}"
    docs = make_docs([(k, t, "en", "web") for k, t in texts.items()])
    got = corpus_pipeline.run(spark, folder(docs))
    assert sorted(r.doc_id for r in got.collect()) == list(range(12))
    assert got.where("shard IS NULL OR shard NOT BETWEEN 0 AND 39").count() == 0


def test_odd_rows_pass_every_stage(spark, odd_docs, folder):
    path = folder(odd_docs)
    docs = odd_docs
    for name, stage in corpus_pipeline.STAGES:
        for rows in (odd_docs, odd_docs.limit(0), docs):
            out = stage(spark, rows, path)
            assert out.columns == odd_docs.columns, name
            if rows is not docs:
                out.collect()
        docs = out
    assert corpus_pipeline.run(spark, path).where("text IS NULL OR trim(text) = ''").count() == 0


def test_no_documents_give_no_corpus(spark, odd_docs, folder):
    assert corpus_pipeline.run(spark, folder(odd_docs.limit(0))).count() == 0


def test_a_failed_run_goes_on_where_it_stopped(spark, make_docs, prose, folder, tmp_path, monkeypatch):
    path, stages, ran = folder(make_docs([prose(120 + k, 30 + k) for k in range(8)])), str(tmp_path / "stages"), []

    def watched(name, stage):
        def run(*given):
            ran.append(name)
            if name == "source mixing" and ran.count(name) == 1:
                raise OSError("made-up failure of the test")
            return stage(*given)

        return name, run

    names = [name for name, _ in corpus_pipeline.STAGES]
    monkeypatch.setattr(corpus_pipeline, "STAGES", [watched(*s) for s in corpus_pipeline.STAGES])
    with pytest.raises(OSError):
        corpus_pipeline.run(spark, path, stages)
    first = corpus_pipeline.run(spark, path, stages)
    assert ran == names[:4] + names[3:]
    assert sorted(r.doc_id for r in first.collect()) == list(range(8))
