"""Language identification: accuracy on held-out documents, and odd texts."""

import os

from cohortlens.llm.languages import document_languages, identify_languages, learn_languages


def test_held_out_accuracy(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    truth = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang")
    rows = document_languages(spark, folder).join(truth, "doc_id").collect()
    tested = [r for r in rows if r.held_out]
    assert len(rows) == truth.count() and len(tested) > 200
    assert sum(r.lang_pred == r.lang for r in tested) >= 0.97 * len(tested)
    assert sum(r.rejected for r in tested) <= 0.01 * len(tested)
    assert all(0 <= r.score <= 1 for r in rows)


def test_odd_texts(spark):
    known = [("the cat sat on the mat and the dog", "en"), ("der Hund und die Katze auf der Matte", "de"),
             (None, "en"), ("text", None)]
    model = learn_languages(spark.createDataFrame([(i, *x) for i, x in enumerate(known)],
                                                  "doc_id long, text string, lang string"))
    assert model.languages == ["de", "en"]
    rows = [(1, None, "x"), (2, "", "x"), (3, "12 + !", "x"),
            (4, "The cat sat on a mat and the dog", "x"), (5, "漢字漢字漢字", "x"), (6, "a", "x")]
    got = {r.doc_id: r for r in identify_languages(
        spark.createDataFrame(rows, "doc_id long, text string, SCORE string"), model).collect()}
    assert [got[i].lang_pred for i in (1, 2, 3, 4)] == ["und", "und", "und", "en"]
    assert got[5].rejected and got[5].lang_pred in model.languages and not got[4].rejected


def test_nothing_to_learn_from(spark):
    none = spark.createDataFrame([], "doc_id long, text string, lang string")
    rows = identify_languages(spark.createDataFrame([(1, "some text")], "doc_id long, text string"),
                              learn_languages(none)).collect()
    assert [(r.lang_pred, r.rejected) for r in rows] == [("und", True)]
