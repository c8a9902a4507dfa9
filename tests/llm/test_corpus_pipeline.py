import os

import numpy as np
from tokenizers import Tokenizer

import corpus_pipeline
from tarmac.llm.near_duplicates import near_duplicates


def test_one_of_each_group_stays_when_files_are_split_anew_after_the_search(spark, tmp_path, monkeypatch):
    texts = [" ".join(f"w{i}x{k}" for k in range(20)) for i in range(60)]
    rows = [(i, text) for i, text in enumerate(texts + texts[::3])]
    spark.createDataFrame(rows, "doc_id long, text string").repartition(12).write.parquet(f"{tmp_path}/docs")
    setting = "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(setting)

    def search(*args, **kwargs):
        found = near_duplicates(*args, **kwargs).localCheckpoint()
        spark.conf.set(setting, "16k")
        return found

    monkeypatch.setattr(corpus_pipeline, "near_duplicates", search)
    try:
        kept = corpus_pipeline.drop_near_duplicates(spark, spark.read.parquet(f"{tmp_path}/docs"), "").collect()
    finally:
        spark.conf.set(setting, before)
    assert sorted(row.text for row in kept) == sorted(texts)


def test_packed_sequences_hold_the_token_ids(spark):
    texts = ["a short text", "another one, somewhat longer", None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = {row.doc_id: row for row in corpus_pipeline.pack_tokens(spark, docs, "").collect()}
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    for i, text in enumerate(texts):
        expected = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        assert np.frombuffer(rows[i].ids, "<u4").tolist() == expected
