"""Find license notices by set similarity between templates and text blocks.

A document's words are cut into blocks that overlap by half. A block holds a
template when it contains a given share of the template's words. Words are
ordered from the rarest in the corpus to the commonest: a block that holds
enough of a template must have one of the template's first few words, so only
blocks with such a word are compared.
"""

from __future__ import annotations

import math
import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.llm.frames import table
from tarmac.operators.sizing import broadcast_if_small

STRIDE = 48  # words between the starts of two blocks; a block has twice as many


@dataclass(frozen=True)
class Template:
    """A phrase counts where its words stand together in order; other
    templates where a block holds ``share`` of their distinct words."""

    label: str
    text: str
    phrase: bool = False
    share: float = 0.8

    @property
    def words(self) -> list[str]:
        return re.findall("[a-z0-9]+", self.text.lower())


PHRASES = [
    Template("mit", "MIT License", phrase=True),
    Template("apache", "Apache License", phrase=True),
    Template("gpl", "General Public License", phrase=True),
]
# The sentences by which texts and files state their license.
NOTICES = [
    Template("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"),
    Template("apache", "Licensed under the Apache License, Version 2.0; you may not use this file except in compliance with the License"),
    Template("gpl", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License"),
    Template("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted"),
    Template("mpl", "This Source Code Form is subject to the terms of the Mozilla Public License"),
    Template("cc-by", "Licensed under CC BY 4.0", share=1.0),
    Template("cc-by-sa", "Licensed under CC BY-SA 4.0", share=1.0),
    Template("cc-by-nc", "Licensed under CC BY-NC 4.0", share=1.0),
]


def words_of(text: Column) -> Column:
    """Runs of letters, digits and characters beyond ASCII, in lower case."""
    spaced = F.regexp_replace(F.lower(F.coalesce(text, F.lit(""))), r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+", " ")
    return F.array_remove(F.split(spaced, " "), "")


def find_licenses(documents: DataFrame, templates: list[Template], text: str = "text") -> DataFrame:
    """The documents with their license notices.

    Adds ``n_words``, ``n_base`` (places of phrases), ``first_word`` and
    ``last_word`` (the smallest and largest start of those, from 0),
    ``base_labels`` (of phrases) and ``labels`` (of all templates), both sorted
    arrays, and ``score``: the largest share of a template found, 0 without any.
    Columns of these names are replaced. A null text is empty and has no notice.
    Every row is scanned for itself. No template may have more than ``STRIDE``
    words, so that each notice lies within a block.
    """
    if long := [t.text for t in templates if not 0 < len(t.words) <= STRIDE]:
        raise ValueError(f"templates need 1 to {STRIDE} words: {long}")
    spark = documents.sparkSession
    results = ("n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score")
    documents = documents.drop(*results)
    words = documents.select(
        F.struct(*[c for c in documents.columns if c != text]).alias("document") if len(documents.columns) > 1 else F.struct(F.lit(0)).alias("document"),
        F.monotonically_increasing_id().alias("row"),
        words_of(F.col(text)).alias("words"),
    )
    # Templates bound this: one count for each of their words.
    vocabulary = sorted({word for t in templates for word in t.words})
    counts = dict(
        words.select(F.explode(F.filter("words", lambda w: w.isin(vocabulary))).alias("word")).groupBy("word").count().collect()
    )
    rows = []
    for number, t in enumerate(templates):
        distinct = sorted(set(t.words), key=lambda word: (counts.get(word, 0), word))
        needed = len(distinct) if t.phrase else math.ceil(t.share * len(distinct) - 1e-9)
        rows += [(word, at, number, t.label, t.phrase, distinct, t.words, needed) for at, word in enumerate(distinct[: len(distinct) - needed + 1])]
    prefixes = spark.createDataFrame(
        rows, "rare string, place int, template int, label string, phrase boolean, distinct array<string>, sequence array<string>, needed int"
    )
    rare = sorted({row[0] for row in rows})
    marked = F.array_compact(F.transform("words", lambda w, i: F.when(w.isin(rare), F.floor(i / F.lit(STRIDE)).cast("int"))))
    numbers = F.array_distinct(F.flatten(F.transform(marked, lambda b: F.array(b - 1, b))))
    blocks = (
        words.select("document", "row", F.size("words").cast("long").alias("n_words"), "words", numbers.alias("numbers"))
        .select("document", "row", "n_words", "words", F.explode_outer(F.filter("numbers", lambda b: b >= 0)).alias("number"))
        .select("document", "row", "n_words", "number", F.when(F.col("number").isNotNull(), F.slice("words", F.col("number") * STRIDE + 1, F.lit(2 * STRIDE))).alias("block"))
        .withColumn("rare", F.explode_outer(F.array_intersect("block", F.lit(rare))))
    )
    shared = F.array_intersect("distinct", "block")
    long_enough = F.size(F.array_distinct("block")) >= F.col("needed")
    # The rarest shared word is at `place`, so at most the words from there on are shared; others found the pair too.
    holds = long_enough & (F.element_at(shared, 1) == F.col("rare")) & (F.size(shared) >= F.col("needed"))
    starts = F.filter(
        F.sequence(F.lit(0), F.lit(STRIDE - 1)),
        lambda i: F.slice("block", i + 1, F.size("sequence")) == F.col("sequence"),
    )
    base = F.col("number").cast("long") * STRIDE
    found = (
        blocks.join(broadcast_if_small(prefixes), "rare", "left")
        .withColumn("holds", F.coalesce(holds, F.lit(False)))
        .withColumn("share", F.when(F.col("holds"), F.size(shared) / F.size("distinct")))
        .withColumn("starts", F.when(F.col("holds") & F.col("phrase"), starts))
        .withColumn("holds", F.when(F.col("phrase"), F.size("starts") > 0).otherwise(F.col("holds")))
    )
    sorted_set = lambda condition: F.array_sort(F.collect_set(F.when(condition, F.col("label"))))
    return (
        found.groupBy("row", "document", "n_words")
        .agg(
            F.sum(F.when(F.size("starts") > 0, F.size("starts")).otherwise(0)).alias("n_base"),
            F.min(base + F.array_min("starts")).alias("first_word"),
            F.max(base + F.array_max("starts")).alias("last_word"),
            sorted_set(F.col("holds") & F.col("phrase")).alias("base_labels"),
            sorted_set(F.col("holds")).alias("labels"),
            F.coalesce(F.max(F.when(F.col("holds"), F.col("share"))), F.lit(0.0)).alias("score"),
        )
        .select("document.*", *results)
    )


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """License phrases and notices in ``documents``."""
    found = find_licenses(table(spark, tables_dir, "documents").select("doc_id", "text"), PHRASES + NOTICES)
    joined = {name: F.array_join(name, ",") for name in ("base_labels", "labels")}
    return found.withColumns(joined)
