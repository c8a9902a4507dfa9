import random
import re

import pytest

from tarmac.llm import near_duplicates as module
from tarmac.llm.components import component_roots
from tarmac.llm.near_duplicates import near_duplicates


def brute_force(rows, n=5):
    sets = []
    for _, text in rows:
        words = [w.lower() for w in re.findall(r"[^\x20\x09-\x0D]+", text or "")]
        sets.append({tuple(words[i : i + n]) for i in range(max(1, len(words) - n + 1))} if words else set())
    group, links = list(range(len(rows))), [0] * len(rows)
    for i, a in enumerate(sets):
        for k in range(i):
            b = sets[k]
            if a and 100 * len(a & b) >= 80 * len(a | b):
                links[i], links[k] = links[i] + 1, links[k] + 1
                group = [group[i] if g == group[k] else g for g in group]
    least = {g: min(rows[i][0] for i in range(len(rows)) if group[i] == g) for g in group}
    return sorted((row[0], len(s), least[g], n) for row, s, g, n in zip(rows, sets, group, links))


@pytest.mark.parametrize("part", [module.BLOCK, 20])
def test_agrees_with_brute_force(spark, monkeypatch, part):
    monkeypatch.setattr(module, "BLOCK", part)
    rng = random.Random(9)
    texts = []
    for _ in range(12):
        base = [f"w{rng.randrange(60)}" for _ in range(rng.randrange(3, 90))]
        for _ in range(rng.choice([1, 2, 15, 40])):
            copy = list(base)
            for _ in range(rng.choice([0, 0, 1, 2, 3])):
                copy[rng.randrange(len(copy))] = f"W{rng.randrange(60)}"
            texts.append(" ".join(copy))
    texts += [None, "", " \n", "one two", "One  two", "x " * 300, "x " * 90]
    rows = [(i + 5, text) for i, text in enumerate(texts)]
    documents = spark.createDataFrame([(*row, 1) for row in rows], "doc_id long, text string, node int")
    found = near_duplicates(documents.repartition(3)).collect()
    assert sorted(map(tuple, found)) == brute_force(rows)


def test_components_of_long_chains_and_stars(spark):
    pairs = [(i, i + 1) for i in range(60)] + [(100, i) for i in range(101, 140)] + [(7, 7), (1, 0)]
    roots = component_roots(spark.createDataFrame(pairs, "a long, b long")).collect()
    assert {tuple(row) for row in roots} == {(i, 0) for i in range(1, 61)} | {(i, 100) for i in range(101, 140)}


def test_no_documents(spark):
    assert near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0
