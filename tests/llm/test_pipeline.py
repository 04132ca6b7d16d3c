import random

from llm.corpus import SCHEMA, clashing, corpus, edited, sentence, text


def test_stages_drop_what_they_should_and_keep_the_rest(spark, tmp_path):
    import corpus_pipeline as pipeline

    rng = random.Random(12)
    item = sentence(rng, words=20)
    original = text(rng, lines=12)
    rows = corpus() + [(5001, original, "en", "a"), (5002, edited(rng, original, 1), "en", "a"),
                       (5003, f"{text(rng, lines=3)} {item}", "en", "b")]
    clashing(spark.createDataFrame(rows, SCHEMA)).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string") \
        .write.parquet(f"{tmp_path}/benchmark.parquet")
    docs, kept = spark.read.parquet(f"{tmp_path}/documents.parquet"), []
    columns = docs.columns
    for name, stage in pipeline.STAGES[:-1]:
        docs = stage(spark, docs, str(tmp_path)).cache()
        added = [pipeline.MIX_TIME] if name == "source_mix" else []
        assert docs.columns == columns + added, name
        kept.append({r["doc_id"] for r in docs.collect()})
    letters = {r[0] for r in rows if any(c.isalpha() for c in r[1] or "")}
    assert len(letters - kept[0]) <= 3 and kept[0] <= letters
    assert 5001 in kept[1] and 5002 not in kept[1]
    assert kept[1] - kept[2] == {5003}
    assert kept[3] <= kept[2]
    found = pipeline.run(spark, str(tmp_path))
    assert found.count() == docs.count()
    # The files hold the sources as interleaved by the mix.
    mixed = [r["doc_id"] for r in docs.orderBy(pipeline.MIX_TIME, "doc_id").collect()]
    assert [r["doc_id"] for r in found.orderBy("start").collect()] == mixed != sorted(mixed)
