import corpus_pipeline
from tests.llm.conftest import sentence


def test_stages_take_effect(spark, tmp_folder):
    good = [(k, sentence(k, 80), "xx", f"s{k % 4}") for k in range(120)]  # made up
    copies = [(200 + k, good[k][1] + " end", "xx", "s1") for k in range(10)]
    junk = [(300 + k, " ".join([sentence(k, 1)] * 90), "xx", "s2") for k in range(10)]
    leaks = [(400, sentence(900, 30) + " " + sentence(901, 30) + " " + sentence(902, 20), "xx", "s3")]
    docs = spark.createDataFrame(good + copies + junk + leaks, "doc_id long, text string, lang string, source string")
    docs.write.parquet(f"{tmp_folder}/documents.parquet")
    labels = [(k, 1, 0) for k in [*range(120), 400]]  # every made-up text has words of its own
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{tmp_folder}/labels.parquet")
    spark.createDataFrame([(1, sentence(901, 30))], "item_id int, text string").write.parquet(f"{tmp_folder}/benchmark.parquet")
    docs, left = spark.read.parquet(f"{tmp_folder}/documents.parquet"), {}
    for name, stage in corpus_pipeline.STAGES[:3]:
        docs = stage(spark, docs, tmp_folder)
        assert docs.columns == ["doc_id", "text", "lang", "source"]
        left[name] = {r.doc_id for r in docs.collect()}
    clean = set(range(120))
    assert left["quality"] == clean | {200 + k for k in range(10)} | {400}
    assert left["near_duplicates"] == clean | {400}
    assert left["benchmarks"] == clean
    shards = corpus_pipeline.run(spark, tmp_folder)
    assert shards.columns == ["doc_id", "text", "lang", "source", "shard"]
    ids = [r.doc_id for r in shards.collect()]
    assert len(ids) == len(set(ids)) and set(ids) < clean and len(ids) > 90


def test_odd_and_empty_tables(spark, documents, no_documents, tmp_folder):
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_folder}/labels.parquet")
    spark.createDataFrame([], "item_id int, text string").write.parquet(f"{tmp_folder}/benchmark.parquet")
    for docs in (documents, no_documents):
        for _, stage in corpus_pipeline.STAGES:
            columns = docs.columns
            docs = stage(spark, docs, tmp_folder).cache()
            docs.count()
            assert set(columns) <= set(docs.columns)
