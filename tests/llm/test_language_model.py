import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tarmac.llm.corpus import chunked
from tarmac.llm.language_model import AMOUNTS, document_scores, fit_model, followers, runs, score_texts
from tarmac.llm.words import SPACED_FOLDED, find_words


def brute_force(rows):
    """Tokens, known tokens and base score of each (text, held_out)."""
    lists = [re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")) + [None] for text, _ in rows]
    counts = Counter(token for tokens, (_, held_out) in zip(lists, rows) if not held_out for token in tokens)
    bottom = counts.total() + len(counts) + 1
    return [(len(t), sum(counts[w] > 0 for w in t), sum(math.log10((counts[w] + 1) / bottom) for w in t)) for t in lists], counts.total()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_base_agrees_with_brute_force_and_the_model_predicts_new_texts(spark, data_dir, folder):
    documents = spark.read.parquet(f"{data_dir}/{folder}/documents.parquet").select("doc_id", "text").collect()
    held_out = lambda key: zlib.crc32(("" if key is None else str(key)).encode()) % 7 == 2
    expected, total = brute_force([(row.text, held_out(row.doc_id)) for row in documents])
    found = document_scores(spark, f"{data_dir}/{folder}").collect()
    key = lambda row: (row[0] is None, row[0] or 0, *row[1:])
    mine = sorted(((r.doc_id, r.n_tokens, r.n_known, r.base_score) for r in found), key=key)
    theirs = sorted(((d.doc_id, *e) for d, e in zip(documents, expected)), key=key)
    assert [x[:3] for x in mine] == [x[:3] for x in theirs] and {r.train_tokens for r in found} == {total}
    assert all(abs(a[3] - b[3]) <= 1e-6 * max(1, -b[3]) for a, b in zip(mine, theirs))
    new = [r for r in found if r.held_out]
    assert all(r.score <= 0 for r in found) and sum(r.score for r in new) > sum(r.base_score for r in new)


def test_texts_that_occur_twice_are_more_likely(spark):
    # Made-up words in random order, so that nothing but its copy makes a text likely.
    draw = random.Random(5)
    texts = [" ".join(f"w{draw.randrange(100, 400)}" for _ in range(60)) for _ in range(200)]
    rows = [(i, texts[i % 200], i in (3, 210)) for i in range(220)]
    score = {r.doc_id: r.score for r in score_texts(spark.createDataFrame(rows, "doc_id long, text string, held_out boolean")).collect()}
    copied = {i for i in score if i % 200 < 20 and i not in (10, 210)}  # the one copy of text 10 is held out
    once = {i for i in score if i not in copied and i != 210}
    assert min(score[i] for i in copied - {3, 203}) > max(score[i] for i in once)
    assert min(score[3], score[210]) > max(score[i] for i in once)  # new texts whose copies the model has learnt


def test_followers_agree_with_brute_force():
    texts = ["a b c a b d", "", "a b c", None, "  b c\n a b c "]
    words = find_words(pa.array(texts), SPACED_FOLDED)
    lists = [(text or "").split() for text in texts]
    triples = [(*([None, None, *own][i : i + 2]), word) for own in lists for i, word in enumerate(own)]
    times = Counter(triples)
    expected = [
        (times[t], sum(n for u, n in times.items() if u[:2] == t[:2]), sum(u[:2] == t[:2] for u in times)) for t in triples
    ]
    seen, _, _ = followers(runs(words)[1] | np.uint64(1))
    assert [tuple(int(AMOUNTS[x]) for x in row) for row in seen] == expected


def test_every_training_text_has_a_say_in_the_refinement(spark):
    rows = [(i, f"text number {i}", i % 7 == 2) for i in range(3000)]
    chunks = chunked(spark.createDataFrame(rows, "doc_id long, text string, held_out boolean"))
    assert fit_model(chunks).refined.sum() == 8 * sum(len(text) for _, text, held_out in rows if not held_out)


def test_no_documents(spark):
    assert score_texts(spark.createDataFrame([], "doc_id long, text string, held_out boolean")).count() == 0
