"""All stages over a few made-up documents."""

import random

import corpus_pipeline


def test_stages_keep_clean_documents(spark, tmp_path):
    rng = random.Random(8)  # invented words, different ones for each language
    words = {"en": [f"th{i}er" for i in range(900)], "de": [f"sch{i}ung" for i in range(900)]}
    text = lambda lang, n: " ".join(rng.choices(words[lang], k=n))
    clean = [(i, text(lang := rng.choice(["en", "de"]), 120), lang, "a", 1) for i in range(40)]
    passage, item = text("en", 60), text("en", 20)
    others = [(50, clean[3][1], "en", "b", 1), (51, clean[3][1] + " x", "en", None, 1), (52, "123 456", "en", "b", 1),
              (53, None, None, "b", None), (54, "", "de", "b", 0), (55, text("en", 90) + " " + item, "en", "c", 1),
              (58, "Suomen kieli kuuluu uralilaisten kielten ryhmään, ja sitä puhuvat pääosin suomalaiset. " * 3, None, "c", 1),
              (56, passage + " " + text("en", 90), "en", "c", 1), (57, text("en", 90) + " " + passage, "en", "c", 1)]
    docs = spark.createDataFrame(clean + others, "doc_id long, text string, lang string, source string, n_chars long")
    docs = docs.selectExpr("*", "doc_id + 0.5D score", "concat('w', doc_id) n_words")
    docs.repartition(3).write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    kept = docs
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, kept, str(tmp_path)).checkpoint()
        assert kept.columns == docs.columns
    rows = {r.doc_id: r for r in kept.collect()}
    assert rows.keys() == {*range(40), 56, 57}
    assert all(rows[i].text == clean[i][1] for i in range(40))
    assert len(rows[56].text.split()) == len(rows[57].text.split()) == 90
    assert all((r.score, r.n_words) == (i + 0.5, f"w{i}") for i, r in rows.items())
    packed = corpus_pipeline.run(spark, str(tmp_path))
    assert {r.doc_id for r in packed.collect()} == rows.keys()


def test_empty_table(spark, tmp_path):
    spark.createDataFrame([], "doc_id long, text string, lang string, source string, n_chars long").write.parquet(
        str(tmp_path / "documents.parquet"))
    spark.createDataFrame([], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
