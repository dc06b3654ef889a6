"""Detect licence notices with an exact set-similarity join, using only Spark SQL functions.

A block of text matches a template if it contains enough of the template's distinct words. Words are
sorted by ascending corpus frequency, and three filters prune candidate pairs that cannot reach the
threshold (Xiao et al., "Efficient Similarity Joins for Near Duplicate Detection", 2008). None of them
introduces false negatives:

* length: the block must contain at least as many template words as the required overlap;
* prefix: the first shared word must be among the template's rarest;
* position: enough words must follow the first shared word in the block.
"""

from __future__ import annotations

import json
import math
import re
import string
from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_intersect,
    array_remove,
    broadcast,
    coalesce,
    col,
    concat,
    exists,
    explode,
    expr,
    flatten,
    from_json,
    inline,
    lit,
    posexplode,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    translate,
    when,
)

from siltflow.llm.corpus import row_key
from siltflow.session import stored

# (label, phrase) pairs for commonly cited licence names.
PHRASES = (
    ("gpl", "gnu general public license"),
    ("apache", "apache license"),
    ("cc-by", "cc by"),
    ("mit", "mit license"),
)

# (label, template) pairs for standard licence and rights-reserved notices.
TEMPLATES = (
    ("agpl", "under the terms of the GNU Affero General Public License"),
    ("all-rights-reserved", "All rights reserved"),
    ("apache", "Licensed under the Apache License, Version 2.0"),
    (
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met",
    ),
    ("cc-by", "Creative Commons Attribution License"),
    ("cc-by-nc", "CC BY-NC"),
    ("cc-by-nc", "Creative Commons Attribution-NonCommercial"),
    ("cc-by-sa", "CC BY-SA"),
    ("cc-by-sa", "Creative Commons Attribution-ShareAlike"),
    ("cc0", "CC0 1.0 Universal"),
    ("gpl", "This work is licensed under the GNU General Public License, version 3"),
    (
        "gpl",
        "This program is free software: you can redistribute it and/or modify it under the terms of "
        "the GNU General Public License as published by the Free Software Foundation",
    ),
    (
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
        "without fee is hereby granted",
    ),
    ("lgpl", "under the terms of the GNU Lesser General Public License"),
    ("mit", "Released under the MIT License"),
    (
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        "software and associated documentation files",
    ),
    (
        "mpl",
        "This Source Code Form is subject to the terms of the Mozilla Public License",
    ),
    (
        "unlicense",
        "This is free and unencumbered software released into the public domain",
    ),
)

# Split on a blank line or a line break after a sentence, so a line-wrapped notice stays in one block.
BLOCK_BREAK_PATTERN = r"\n(?:(?<=[.!?]\r?\n)|[ \t\r]*\n)"

_SEPARATOR_PATTERN = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)

LabelledTexts = Sequence[tuple[str, str]]


def scan_licenses(
    docs: DataFrame,
    templates: LabelledTexts = TEMPLATES,
    phrases: LabelledTexts = PHRASES,
    containment: float = 0.9,
) -> DataFrame:
    """Return ``doc_id``, ``n_words`` and the licence ``mentions`` and ``matches`` for each document.

    ``mentions`` holds the zero-based ``word`` index and ``label`` of each exact phrase match.
    ``matches`` holds the zero-based ``block`` index, ``template`` index, ``label`` and ``containment``
    of each matching block-template pair. Both are sorted, and empty for null or empty text. Words are
    runs of ASCII letters, digits and non-ASCII characters. Only ASCII letters are lowercased.
    """
    if not 0 < containment <= 1:
        raise ValueError("containment must be above 0 and at most 1")
    word_sets = [(label, set(_tokenize(text))) for label, text in templates]
    vocabulary = sorted(set().union(*(words for _, words in word_sets)))

    lowercased = translate(
        coalesce("text", lit("")), string.ascii_uppercase, string.ascii_lowercase
    )
    blocks = transform(
        split(lowercased, BLOCK_BREAK_PATTERN),
        lambda b: array_remove(split(b, _SEPARATOR_PATTERN), ""),
    )
    # Drop words outside the template vocabulary, since they cannot contribute to any overlap.
    filtered_blocks = transform(
        "blocks", lambda b: array_distinct(F.filter(b, lambda w: w.isin(vocabulary)))
    )
    tokenized = stored(
        docs.select(row_key().alias("key"), blocks.alias("blocks"))
        .withColumn("words", flatten("blocks"))
        .select(
            "key",
            size("words").cast("long").alias("n_words"),
            _find_mentions(col("words"), phrases).alias("mentions"),
            filtered_blocks.alias("blocks"),
        )
    )
    block_rows = tokenized.select("key", posexplode("blocks").alias("block", "words"))
    matches = (
        _containment_join(block_rows, word_sets, Fraction(str(containment)))
        .groupBy("key")
        .agg(
            expr(
                "sort_array(collect_set(struct(block, template, label, containment))) AS matches"
            )
        )
    )
    return tokenized.join(matches, "key", "left").select(
        "key.doc_id",
        "n_words",
        "mentions",
        coalesce("matches", array()).alias("matches"),
    )


def _containment_join(
    blocks: DataFrame, templates: list[tuple[str, set[str]]], threshold: Fraction
) -> DataFrame:
    """Join blocks to templates where the fraction of template words in the block is at least ``threshold``."""
    # This collects at most one row per template word, regardless of corpus size.
    counts = dict(
        blocks.select(explode("words").alias("word")).groupBy("word").count().collect()
    )
    word_order = sorted(
        set().union(*(words for _, words in templates)),
        key=lambda w: (counts.get(w, 0), w),
    )

    prefixes = []
    for template_id, (label, words) in enumerate(templates):
        sorted_words = [word for word in word_order if word in words]
        required_overlap = math.ceil(threshold * len(words))
        template = {
            "template": template_id,
            "label": label,
            "needed": required_overlap,
            "wanted": sorted_words,
        }
        prefixes += [
            {"word": word, **template}
            for word in sorted_words[: len(words) - required_overlap + 1]
        ]
    schema = "array<struct<word: string, template: int, label: string, needed: int, wanted: array<string>>>"
    prefix_array = from_json(lit(json.dumps(prefixes)), schema)
    prefix_index = broadcast(
        blocks.sparkSession.range(1, numPartitions=1).select(inline(prefix_array))
    )
    min_overlap = min((entry["needed"] for entry in prefixes), default=1)
    prefix_words = sorted({entry["word"] for entry in prefixes})

    probes = (
        blocks.filter(
            (size("words") >= min_overlap)
            & exists("words", lambda word: word.isin(prefix_words))
        )
        # Sort by frequency: array_intersect preserves the order of its first argument.
        .withColumn(
            "words", array_intersect(lit(word_order).cast("array<string>"), "words")
        ).select(
            "*",
            posexplode(F.slice("words", 1, size("words") - min_overlap + 1)).alias(
                "position", "word"
            ),
        )
    )
    return (
        probes.join(prefix_index, "word")
        .filter("size(words) - position >= needed")
        .withColumn("shared", array_intersect("wanted", "words"))
        # The join emits a pair once per shared prefix word. Deduplicate by keeping the first.
        .filter("size(shared) >= needed AND get(shared, 0) = word")
        .selectExpr(
            "key",
            "block",
            "template",
            "label",
            "size(shared) / size(wanted) AS containment",
        )
    )


def _find_mentions(words: Column, phrases: LabelledTexts) -> Column:
    mentions = [
        _find_phrase_positions(words, label, _tokenize(text)) for label, text in phrases
    ]
    return sort_array(
        concat(array().cast("array<struct<word: long, label: string>>"), *mentions)
    )


def _find_phrase_positions(words: Column, label: str, phrase: list[str]) -> Column:
    def matches_at(i: Column) -> Column:
        return (words[i] == phrase[0]) & (
            F.slice(words, i + 1, len(phrase)) == lit(phrase)
        )

    starts = F.filter(sequence(lit(0), size(words) - 1), matches_at)
    mentions = transform(
        starts,
        lambda i: struct(i.cast("long").alias("word"), lit(label).alias("label")),
    )
    return when(array_contains(words, phrase[0]), mentions).otherwise(array())


def _tokenize(text: str) -> list[str]:
    words = [
        word
        for word in re.split(_SEPARATOR_PATTERN, text.translate(_LOWERCASE_TABLE))
        if word
    ]
    if not words:
        raise ValueError(f"{text!r} has no words to look for")
    return words
