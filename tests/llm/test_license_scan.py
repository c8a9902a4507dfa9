import random
import re

from tarmac.llm.license_scan import NOTICES, PHRASES, STRIDE, find_licenses

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def test_phrases_agree_with_brute_force(spark):
    rng = random.Random(6)
    vocabulary = ["MIT", "mit", "License", "license,\n", "apache", "General", "public", "é", "w1"]
    texts = [" ".join(rng.choice(vocabulary) for _ in range(rng.randrange(4 * STRIDE))) for _ in range(120)] + [None, "", "--"]
    documents = spark.createDataFrame([(i, text, "x") for i, text in enumerate(texts * 2)], "doc_id long, text string, score string")
    rows = find_licenses(documents, PHRASES + NOTICES).collect()
    assert len(rows) == len(texts) * 2
    for row in rows:
        words = WORD.findall((texts[row.doc_id % len(texts)] or "").lower())
        places = [
            (i, phrase.label) for phrase in PHRASES for i in range(len(words)) if words[i : i + len(phrase.words)] == phrase.words
        ]
        assert (row.n_words, row.n_base) == (len(words), len(places))
        assert row.first_word == min((i for i, _ in places), default=None)
        assert row.last_word == max((i for i, _ in places), default=None)
        assert row.base_labels == sorted({label for _, label in places})


def test_notices_are_found_with_some_words_changed_and_across_blocks(spark):
    notice = "Redistribution and use in SOURCE or binary forms, with / without modification, are permitted."
    texts = ["word " * n + notice for n in (0, STRIDE - 5, STRIDE, 3 * STRIDE - 1)] + ["Redistribution and use in source", "cc by nc under licensed 4.0"]
    documents = spark.createDataFrame(enumerate(texts), "doc_id long, text string")
    rows = sorted(find_licenses(documents, PHRASES + NOTICES).collect())
    assert [row.labels for row in rows] == [["bsd"]] * 4 + [[], ["cc-by", "cc-by-nc"]]
    assert all(row.score >= 0.8 and row.base_labels == [] for row in rows[:4]) and rows[4].score == 0


def test_no_documents(spark):
    assert find_licenses(spark.createDataFrame([], "doc_id long, text string"), PHRASES).count() == 0
