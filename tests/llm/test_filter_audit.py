import random
import re
from itertools import permutations

from tarmac.llm import filter_audit
from tarmac.llm.filter_audit import CHECKS, audit


def failed(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    return {
        "A": len(words) < 100,
        "B": 100 * len(set(words)) < 80 * len(words),
        "C": 100 * len(re.findall("[A-Z]", text)) > 10 * len(text),
        "D": bool(re.search("[#$%&*|]", text)),
    }


def brute_force(documents, labels):
    docs = []
    for key, text, lang in documents:
        text = text or ""
        copy = key is not None and any(k is not None and k < key and (t or "") == text for k, t, _ in documents)
        own = [x for x in labels if x[0] == key and key is not None]
        fails = {letter for letter, bad in (failed(text) | {"E": copy}).items() if bad}
        docs.append((lang or "", fails, any(x[1] == 1 for x in own), any(x[2] == 1 for x in own)))
    out = {}
    for part in {doc[0] for doc in docs}:
        removals = dict.fromkeys("ABCDE", 0)
        for order in permutations("ABCDE"):
            left = [doc for doc in docs if doc[0] == part]
            for step, letter in enumerate(order, 1):
                removed = [doc for doc in left if letter in doc[1]]
                failing = [doc for doc in docs if doc[0] == part and letter in doc[1]]
                left = [doc for doc in left if letter not in doc[1]]
                removals[letter] += len(removed)
                out[part, "".join(order), step] = [
                    len(left), len(removed), len(failing) - len(removed), sum(doc[1] == {letter} for doc in failing),
                    sum(doc[2] for doc in removed), sum(doc[3] for doc in removed),
                ]
        for key in [key for key in out if key[0] == part]:
            out[key].append(removals[key[1][key[2] - 1]])
    return {key: tuple(value) for key, value in out.items()}


def found(spark, documents, labels):
    documents = spark.createDataFrame([(*row, "x") for row in documents], "doc_id long, text string, lang string, mask string")
    labels = spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    result = audit(documents.repartition(3), labels, CHECKS, copies="E").collect()
    assert len(result) == len({row[:3] for row in result})
    return {tuple(row[:3]): tuple(row[3:]) for row in result}


def test_agrees_with_filtering_in_every_order(spark):
    rng = random.Random(5)
    words = lambda n, kinds: " ".join(rng.choice(["wort", "Mot", "É"]) + str(rng.randrange(kinds)) for _ in range(n))
    texts = [words(rng.choice([20, 130]), rng.choice([40, 5000])) + rng.choice(["", " | \t", " ÄÖ" + "ABC" * 60]) for _ in range(40)]
    documents = [(i, rng.choice(texts), rng.choice(["de", "fr", None, ""])) for i in range(120)]
    documents += [(200, None, "de"), (201, "", "de"), (202, " \n", "de"), (None, texts[0], "de"), (3, texts[1], "fr"), documents[7], (300, "a b " * 30_000, "de")]
    labels = [(i, rng.choice([0, 1, None]), rng.choice([0, 1])) for i in range(0, 90, 2)] + [(4, 1, 1)]
    assert found(spark, documents, labels) == brute_force(documents, labels)


def test_a_full_sketch_changes_nothing(spark, monkeypatch):
    monkeypatch.setattr(filter_audit, "MOST_SLOTS", 1 << 15)
    monkeypatch.setattr(filter_audit, "SLOTS_A_TEXT", 1)
    documents = [(i, f"text {i % 30_000}", None) for i in range(40_000)]
    result = found(spark, documents, [])
    assert result["", "EABCD", 1][:2] == (30_000, 10_000)


def test_no_documents(spark):
    assert found(spark, [], [(1, 1, 1)]) == {}
