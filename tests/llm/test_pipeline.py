"""The corpus pipeline from raw documents to packed sequences."""

import re

import corpus_pipeline
from tests.llm.corpora import ODD_TEXTS, documents, prose


def test_each_stage_acts_on_what_the_one_before_kept(spark, tmp_path):
    passage = prose(900, 80)
    good = [prose(n, 100 + n) for n in range(120)]
    texts = good + [re.sub(" ", "## ", prose(500 + n, 90)) for n in range(60)] + [good[3], good[4] + " end", *ODD_TEXTS]
    texts += [prose(700, 90) + " " + passage + " " + prose(701, 90), prose(702, 90) + " " + passage + " " + prose(703, 90)]
    docs = documents(spark, texts, lang=["aa"] * len(texts)).selectExpr("*", "length(text) n_chars")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    labels = [(n, int(n < 120), 0) for n in range(180) if n % 2]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))

    kept, before = {}, docs
    for name, stage in corpus_pipeline.STAGES[:-1]:
        before = stage(spark, before, str(tmp_path))
        assert before.columns == docs.columns
        before.write.parquet(str(tmp_path / name))
        before = spark.read.parquet(str(tmp_path / name))
        kept[name] = {r.doc_id: r for r in before.collect()}
    last = len(texts) - 1
    clean = {*range(120), last - 1, last}
    assert set(kept["quality rules"]) == set(kept["language ID"]) == clean | {180, 181}
    assert set(kept["near-duplicates"]) == set(kept["repeated text"]) == clean
    final = kept["repeated text"]
    assert passage in final[last - 1].text and passage not in final[last].text
    assert all(final[n].text == good[n] and final[n].n_chars == len(good[n]) for n in range(120))

    packed = corpus_pipeline.run(spark, str(tmp_path))
    assert {r.doc_id for r in packed.collect()} == clean


def test_no_documents(spark, tmp_path):
    documents(spark, [], lang=[]).selectExpr("*", "length(text) n_chars").write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
