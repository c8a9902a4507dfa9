import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tarmac.llm.packing import pack
from tarmac.llm.tokens import Encoder


@pytest.fixture(scope="module")
def vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def reference(vocabulary):
    tokenizer = Tokenizer.from_file(vocabulary)
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def test_ids_are_those_of_the_tokenizer(vocabulary, reference):
    rng = random.Random(3)
    parts = ["a", "don't", "é", " ", "  ", "\n", "\t", " ", "　", "Straße", "12", "<|endoftext|>", "x" * 40, "…"]
    texts = ["".join(rng.choice(parts) for _ in range(rng.randrange(30))) for _ in range(500)] + [None, ""]
    texts += ["<|endoftext|>", "<|endoftext|><|endoftext|> b", "a <|endoftext|> b", "<|endo", "ftext|>"]
    encoder = Encoder(vocabulary)
    for _ in range(2):  # new pieces, then known ones
        ids, bounds = encoder.encode(pa.array(texts))
        assert [ids[a:b].tolist() for a, b in zip(bounds, bounds[1:])] == [reference(text) for text in texts]


def test_each_id_lies_in_one_piece_and_sequences_are_full(spark, vocabulary, reference):
    rng = random.Random(4)
    texts = {i: " ".join(rng.choice(["one", "two", "zürich"]) for _ in range(int(rng.expovariate(0.01)))) for i in range(300)}
    texts |= {300: None, 301: "", 302: "long " * 3000}
    documents = spark.createDataFrame([(k, v, "x") for k, v in texts.items()], "doc_id long, text string, length string")
    rows = pack(documents.repartition(5), vocabulary, length=64).collect()
    pieces, sequences = defaultdict(list), defaultdict(list)
    for row in rows:
        ids = np.frombuffer(row.ids, "<u4").tolist()
        assert (row.length, row.ids_crc32) == (len(ids), zlib.crc32(row.ids))
        pieces[row.doc_id].append((row.start, row.doc_tokens, ids))
        sequences[row.sequence_id].append((row.offset, row.length))
    for key, text in texts.items():
        expected = [*reference(text), 1]
        assert [k for _, _, ids in sorted(pieces[key]) for k in ids] == expected
        assert {total for _, total, _ in pieces[key]} == {len(expected)}
    sizes = []
    for parts in sequences.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        sizes.append(at)
    assert max(sizes) == 64 and sum(size < 64 for size in sizes) <= 1


def test_repeated_and_null_ids_and_an_empty_table(spark, vocabulary):
    documents = spark.createDataFrame([(1, "a"), (1, "a"), (None, "b c")], "doc_id long, text string")
    rows = pack(documents, vocabulary, with_ids=False).collect()
    assert sorted((row.doc_id or 0, row.length) for row in rows) == [(0, 3), (1, 2), (1, 2)]
    assert pack(documents.limit(0), vocabulary).count() == 0
