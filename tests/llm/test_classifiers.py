import pytest
from pyspark.sql import functions as F

from tarmac.llm.frames import remainder_of_id, table
from tarmac.llm.language import document_languages, fit_languages, identify_languages
from tarmac.llm.toxicity import fit_severity, grade_toxicity


def test_toxic_texts_are_told_from_clean_ones(spark, data_dir):
    folder = f"{data_dir}/sf0.1"
    documents = table(spark, folder, "documents").select("doc_id", "text")
    labels = table(spark, folder, "labels").withColumn("held_out", remainder_of_id("doc_id", 3) == 0)
    model = fit_severity(documents, labels.where("NOT held_out"))
    graded = grade_toxicity(documents, model).join(labels.where("held_out").withColumnRenamed("toxic", "label"), "doc_id").where("text IS NOT NULL")
    found = {(row[0], row[1]): row["count"] for row in graded.groupBy("toxic", "label").count().collect()}
    caught, missed = found.get((True, 1), 0), found.get((False, 1), 0)
    wrong, right = found.get((True, 0), 0), found.get((False, 0), 0)
    assert caught / (caught + missed) > 0.8 and wrong / (wrong + right) < 0.005, found


def test_severity_grows_with_the_share_of_toxic_words(spark):
    # Made-up texts; "vile" and "foul" stand for insults.
    texts = [(i, "plain calm words here " * 3, 0) for i in range(40)]
    texts += [(40 + i, "plain calm words here " * 3 + "vile foul " * (1 if i % 2 else 4), 1) for i in range(40)]
    rows = spark.createDataFrame(texts, "doc_id long, text string, toxic int")
    model = fit_severity(rows.drop("toxic"), rows.select("doc_id", "toxic"))
    odd = [("calm words",), ("calm vile foul words",), ("vile foul " * 6,), (None,), ("",)]
    graded = grade_toxicity(spark.createDataFrame(odd, "text string").coalesce(1), model).collect()
    assert [row.toxic for row in graded] == [False, True, True, False, False]
    assert graded[0].severity < 0.5 < graded[1].severity < graded[2].severity <= 2
    assert graded[3].severity == graded[4].severity == 0
    none = fit_severity(rows.drop("toxic"), rows.select("doc_id", "toxic").limit(0))
    assert grade_toxicity(rows.drop("toxic"), none).where("toxic").count() == 0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_languages_of_held_out_texts(spark, data_dir, folder):
    found = document_languages(spark, f"{data_dir}/{folder}")
    documents = table(spark, f"{data_dir}/{folder}", "documents")
    assert found.count() == documents.count()
    truth = documents.where("lang IS NOT NULL AND length(text) > 200").select("doc_id", "lang").distinct()
    right = found.where("held_out").join(truth, "doc_id").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0]
    assert right > 0.95


def test_texts_without_letters_and_words_not_seen_before(spark):
    rows = [(i, text, lang) for i in range(10) for text, lang in [("the weather is nice", "en"), ("das Wetter ist schön", "de"), ("x", None)]]
    model = fit_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    texts = [(None,), ("",), ("12 -- 3",), ("Wetterisch",), ("theather",), ("WEATHER",), ("ж",)]
    found = identify_languages(spark.createDataFrame(texts, "text string").coalesce(1), model).collect()
    assert [row.lang_pred for row in found[:6]] == ["und", "und", "und", "de", "en", "en"]
    assert found[6].lang_pred in ("de", "en") and all(0 <= row.score <= 1 for row in found)
    empty = fit_languages(spark.createDataFrame([], "doc_id long, text string, lang string"))
    assert identify_languages(spark.createDataFrame(texts, "text string"), empty).where("lang_pred <> 'und'").count() == 0
