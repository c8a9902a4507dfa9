import random
import re
from collections import Counter

from tarmac.llm.substring_dedup import remove_repeats


def brute_force(texts, length):
    lists = [re.findall(r"[^\x20\x09-\x0D]+", text or "") for text in texts]
    windows = Counter(tuple(words[i : i + length]) for words in lists for i in range(len(words) - length + 1))
    out = []
    for words in lists:
        gone = {i + k for i in range(len(words) - length + 1) if windows[tuple(words[i : i + length])] > 1 for k in range(length)}
        out.append((len(words), len(gone), " ".join(word for i, word in enumerate(words) if i not in gone)))
    return out


def test_agrees_with_brute_force(spark):
    rng = random.Random(8)
    passage = [f"p{i}" for i in range(40)]
    texts = []
    for _ in range(150):
        words = [rng.choice("ab") + str(rng.randrange(40)) for _ in range(rng.randrange(30))]
        if rng.random() < 0.5:
            a = rng.randrange(30)
            words[rng.randrange(len(words) + 1) : 0] = passage[a : a + rng.randrange(12)]
        texts.append("\n ".join(words))
    texts += [None, "", " ", "x " * 50, "one two", texts[0], texts[0]]
    for length in (2, 5, 8):
        documents = spark.createDataFrame([(i, text, 0) for i, text in enumerate(texts)], "doc_id long, text string, n_words int")
        rows = sorted(remove_repeats(documents.repartition(3), length).collect())
        found = [(row.n_words, row.n_removed, " ".join((row.kept_text or "").split())) for row in rows]
        assert found == brute_force(texts, length)
        assert [row.kept_text is None for row in rows] == [text is None for text in texts]


def test_no_documents(spark):
    assert remove_repeats(spark.createDataFrame([], "doc_id long, text string")).count() == 0
