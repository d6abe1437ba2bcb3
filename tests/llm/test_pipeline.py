import corpus_pipeline
from tests.llm.rows import documents, prose


def test_each_stage_takes_effect_and_clean_documents_stay(spark, scratch):
    clean = [prose(s, 120) for s in range(30)]
    junk = [prose(s, 100).replace(" ", "### ") for s in range(100, 104)]
    item = prose(500, 30)
    near = clean[3].split()
    near[50] = "edited"
    rows = [*clean, *junk, clean[5], f"{clean[6]}\n{prose(700, 100)}", " ".join(near), f"{item} {prose(900, 60)}", None, ""]
    documents(spark, rows).write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    docs, left = spark.read.parquet(f"{scratch}/documents.parquet"), []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, scratch)
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
        left.append({r.doc_id: r.text for r in docs.collect()})
    good, lines, distinct, pure = left
    assert good == {i: t for i, t in enumerate(rows) if t and t not in junk}
    assert lines == {i: t for i, t in good.items() if i != 34} | {35: rows[35].split("\n")[1]}
    assert set(distinct) <= set(lines) and {*range(30), 35, 37} <= set(distinct)
    assert set(pure) == set(distinct) - {37}
    pieces = corpus_pipeline.run(spark, scratch)
    assert {r.doc_id for r in pieces.collect()} == set(pure)
