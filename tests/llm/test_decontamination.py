import random
import re

from tarmac.llm.decontamination import decontaminated, find_contamination

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words_of(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute_force(text, items, length):
    words, hit, found = words_of(text), set(), set()
    for item_id, item in items:
        item_words = words_of(item)
        size = min(length, len(item_words))
        for i in range(len(item_words) - size + 1 if size else 0):
            for k in range(len(words) - size + 1):
                if words[k : k + size] == item_words[i : i + size]:
                    hit.update(range(k, k + size))
                    found |= {str(item_id)} - {"None"}
    return len(words), len(hit), sorted(found)


def test_agrees_with_brute_force_over_one_and_several_scans(spark):
    rng = random.Random(5)
    text = lambda n: "".join(rng.choice(["é", "B", "b", "x1"]) + rng.choice([" ", ", ", "\n", "-"]) for _ in range(n))
    items = [(i, text(rng.randrange(9))) for i in range(30)] + [(30, None), (31, "--"), (None, "b b x1"), (3, "é é B")]
    docs = [(i, text(rng.randrange(40)), "kept") for i in range(60)] + [(60, None, None), (61, "", None), (None, "b b", "a")]
    documents = spark.createDataFrame(docs + docs[:3], "doc_id long, text string, n_hit string")
    benchmark = spark.createDataFrame(items + items[:2], "item_id long, text string")
    for options in ({}, {"scan_bytes": 60}):
        found = find_contamination(documents, benchmark, length=4, **options)
        assert found.columns == ["doc_id", "text", "n_words", "n_hit", "items", "clean_text"]
        rows = found.collect()
        assert len(rows) == len(docs) + 3
        for row in rows:
            assert (row.n_words, row.n_hit, row["items"]) == brute_force(row.text, items, 4)
            assert len(words_of(row.clean_text)) == row.n_words - row.n_hit


def test_removes_the_passage_and_keeps_the_rest_as_it_was(spark):
    passage = "one two three four five six seven eight nine ten"
    documents = spark.createDataFrame(
        [(1, f"Before;  {passage.upper()}.\nAfter", 5), (2, passage, 6), (3, "Clean\n text ", 7), (4, None, 8)],
        "doc_id long, text string, extra int",
    )
    benchmark = spark.createDataFrame([(0, passage)], "item_id long, text string")
    kept = {tuple(row) for row in decontaminated(documents, benchmark).collect()}
    assert kept == {(1, "Before;  .\nAfter", 5), (3, "Clean\n text ", 7), (4, None, 8)}


def test_empty_tables(spark):
    documents = spark.createDataFrame([], "doc_id long, text string")
    benchmark = spark.createDataFrame([], "item_id long, text string")
    assert find_contamination(documents, benchmark).count() == 0
    one = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    assert find_contamination(one, benchmark).collect()[0].n_hit == 0
