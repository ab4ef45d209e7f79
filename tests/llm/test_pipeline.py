"""The whole pipeline on a small table."""

import os

from pyspark.sql import functions as F

import corpus_pipeline


def test_stages_keep_columns_and_clean_documents(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        left = stage(spark, docs, folder).checkpoint()
        assert left.columns == docs.columns and left.dtypes == docs.dtypes, name
        assert 0.6 * docs.count() <= left.count() <= docs.count(), name
        docs = left
    packed = corpus_pipeline.packing(spark, docs, folder)
    assert packed.select("doc_id").distinct().count() == docs.count()
    assert corpus_pipeline.run(spark, folder).count() == packed.count()


def test_near_copies_from_80_percent_on_go(spark):
    """Two of 100 words differ, so 86 of 106 runs of five words are shared: 81 %."""
    words = [f"word{i}" for i in range(100)]
    other = [f"new{i}" if i in (30, 60) else w for i, w in enumerate(words)]
    docs = spark.createDataFrame([(1, " ".join(words)), (2, " ".join(other))], "doc_id long, text string")
    assert [r.doc_id for r in corpus_pipeline.near_duplicates(spark, docs, "").collect()] == [1]


def test_near_copies_without_or_with_shared_ids(spark):
    """Groups that both hold a document without an id stay apart, and repeated rows become one."""
    a, b, c, d = (" ".join(f"{name}{i}" for i in range(40)) for name in "abcd")
    rows = [(5, a), (None, a), (3, a), (7, b), (None, b), (None, c), (9, d), (9, d), (9, c + " end")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    got = [(r.doc_id, r.text) for r in corpus_pipeline.near_duplicates(spark, docs, "").collect()]
    assert sorted(got) == [(3, a), (7, b), (9, c + " end"), (9, d)]


def test_unlabelled_texts_keep_every_character_and_column(spark, scratch):
    """Made-up documents without a language, with columns named like those that operators add."""
    text = "\n".join("    " * (i % 3) + f"line {i} has words of its own: {i * 7} {i * i}\t{chr(97 + i)}" for i in range(9))
    rows = [(i, f"start {i}\n" + text.replace("words", f"words{i}").replace("own", f"own{i}"), None, "site", 1, f"s{i}", -i, "k")
            for i in range(20)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, "
                                       "score string, n_words int, kept string")
    docs = docs.withColumn("n_chars", F.char_length("text").cast("long"))
    expected = sorted(tuple(r) for r in docs.collect())
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, "").checkpoint()
        assert sorted(tuple(r) for r in docs.collect()) == expected, name


def test_empty_corpus(spark, scratch):
    spark.createDataFrame([], "doc_id long, text string, lang string, source string, n_chars long").write.parquet(
        f"{scratch}/documents.parquet")
    assert corpus_pipeline.run(spark, scratch).count() == 0
