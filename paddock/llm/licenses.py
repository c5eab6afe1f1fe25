"""Find licence names and licence notices in texts, exact or slightly altered.

Every text and every template (a licence name or a notice) is read as a row of word k-grams.
Spark joins the grams of the texts with those of the templates. A match votes for the diagonal
of its places: text position less template position, the same for all words of one occurrence.
An added or missing word moves the rest to a neighbouring diagonal, so those are merged. A name
must be found whole, a notice with most of its grams.
"""

from __future__ import annotations

import re
import string
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paddock.llm.columns import unused, without

#: Words of a gram; a shorter template is a single gram.
GRAM = 4
#: Diagonals this close belong to one occurrence of a notice.
SLACK = 3
#: Share of a notice's grams that must be found.
LEAST_SHARE = 0.8

#: Licence names and their labels.
NAMES = [
    ("gnu general public license", "gpl"),
    ("apache license", "apache"),
    ("cc by", "cc-by"),
    ("mit license", "mit"),
]
#: Sentences by which files and pages state their licence, and their labels.
NOTICES = [
    ("Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in compliance with the License.", "apache"),
    ("Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files", "mit"),
    ("Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met", "bsd"),
    ("This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License", "gpl"),
    ("you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License", "lgpl"),
    ("you can redistribute it and/or modify it under the terms of the GNU Affero General Public License", "agpl"),
    ("Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted", "isc"),
    ("This Source Code Form is subject to the terms of the Mozilla Public License", "mpl"),
    ("This program and the accompanying materials are made available under the terms of the Eclipse Public License", "epl"),
    ("This is free and unencumbered software released into the public domain", "unlicense"),
    ("This work is licensed under a Creative Commons Attribution", "cc"),
    ("licensed under the Creative Commons Attribution-ShareAlike", "cc-by-sa"),
]

#: ASCII letters and digits and all other characters from U+0080 on.
WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
_GRAM_WORDS = [f"word{i}" for i in range(GRAM)]


def lowered(text: Column) -> Column:
    """`text` with A-Z in lower case and no other letter changed; null is empty."""
    return F.translate(F.coalesce(text, F.lit("")), string.ascii_uppercase, string.ascii_lowercase)


def gram_hash(size: int) -> Column:
    return F.xxhash64(F.lit(size), *_GRAM_WORDS[:size])


def text_grams(texts: DataFrame, sizes: list[int]) -> DataFrame:
    """(text_key, place, word0 .. word3, size, gram): hashes of the words from each place on."""
    words = texts.select("text_key", F.regexp_extract_all(lowered(F.col("text")), F.lit(WORD), F.lit(0)).alias("words"))
    rest = F.greatest(F.size("words"), F.lit(1))
    shifted = [F.slice("words", i + 1, rest).alias(name) for i, name in enumerate(_GRAM_WORDS)]
    places = words.select("text_key", F.posexplode(F.arrays_zip(*shifted)).alias("place", "near")).select("text_key", "place", "near.*")
    return places.select("*", F.inline(F.array(*[F.struct(F.lit(s).alias("size"), gram_hash(s).alias("gram")) for s in sizes])))


def template_grams(spark: SparkSession, names: list[tuple[str, str]], notices: list[tuple[str, str]]) -> tuple[DataFrame, list[int]]:
    """The grams of all templates, a table as long as the templates together, and their sizes."""
    rows = []
    for template, (text, label) in enumerate([*names, *notices]):
        words = re.findall(WORD, text.translate(_LOWER))
        size = min(GRAM, len(words))
        for offset in range(len(words) - size + 1) if words else []:
            gram = [*words[offset : offset + size], *[None] * (GRAM - size)]
            rows.append((template, label, template < len(names), len(words) - size + 1, offset, size, *gram))
    schema = "template int, label string, whole_name boolean, grams int, offset int, size int, " + ", ".join(f"{w} string" for w in _GRAM_WORDS)
    table = spark.createDataFrame(rows, schema)
    sizes = sorted({row[5] for row in rows}) or [GRAM]
    hashed = F.coalesce(*[F.when(F.col("size") == s, gram_hash(s)) for s in sizes])
    return table.withColumn("gram", hashed), sizes


def occurrences(texts: DataFrame, names: list[tuple[str, str]], notices: list[tuple[str, str]]) -> DataFrame:
    """(text_key, label, whole_name, start, words, share) for every template found in a text."""
    templates, sizes = template_grams(texts.sparkSession, names, notices)
    found, wanted = text_grams(texts, sizes).alias("found"), F.broadcast(templates).alias("wanted")
    same = [F.col(f"found.{c}").eqNullSafe(F.col(f"wanted.{c}")) | (F.col("wanted.size") <= i) for i, c in enumerate(_GRAM_WORDS)]
    # Hashes find the grams; a match counts once its words are the same.
    matches = found.join(wanted, reduce(Column.__and__, same, F.col("found.gram") == F.col("wanted.gram")))
    template = ["text_key", "template", "label", "whole_name", "grams"]
    votes = (
        matches.select(*template, "place", F.col("wanted.size").alias("size"), (F.col("place") - F.col("offset")).alias("diagonal"))
        .distinct()  # copies of a text vote once
        .groupBy(*template, "size", "diagonal")
        .agg(F.count("*").alias("votes"), F.min("place").alias("first"), F.max("place").alias("last"))
    )
    # A name has to be whole on one diagonal; parts of a notice on neighbouring ones belong together.
    by_diagonal = Window.partitionBy("text_key", "template").orderBy("diagonal")
    apart = F.col("whole_name") | F.coalesce(F.col("diagonal") - F.lag("diagonal").over(by_diagonal) > SLACK, F.lit(True))
    merged = (
        votes.withColumn("group", F.sum(apart.cast("int")).over(by_diagonal))
        .groupBy(*template, "size", "group")
        .agg(F.sum("votes").alias("votes"), F.min("first").alias("start"), F.max("last").alias("last"))
    )
    share = F.least(F.col("votes") / F.col("grams"), F.lit(1.0))
    return merged.select("text_key", "label", "whole_name", "start", (F.col("last") + F.col("size") - F.col("start")).alias("words"), share.alias("share")).where(
        F.when(F.col("whole_name"), F.col("share") == 1).otherwise(F.col("share") >= LEAST_SHARE)
    )


def find_licenses(
    docs: DataFrame,
    text_col: str = "text",
    names: list[tuple[str, str]] = NAMES,
    notices: list[tuple[str, str]] = NOTICES,
) -> DataFrame:
    """`docs` with a struct `licenses` (words, found) about each text.

    `found` lists the occurrences by start, each with its label, whether it is a licence's
    name, its first word (counted from 0), its length in words and the share of the template
    that is there. Only A-Z are lower-cased; a word is a run of ASCII letters, digits and
    characters beyond ASCII. All occurrences count, also overlapping ones.

    A null or empty text has no words and nothing found. Equal texts are searched together;
    repeated rows and null keys stay as they are. A column named `licenses` is replaced, and an
    empty table stays empty.
    """
    docs = without(docs, "licenses")
    key, count, found = (unused(docs, name) for name in ("text_key", "word_count", "found"))
    text_key = F.md5(F.coalesce(F.col(text_col), F.lit("")).cast("binary"))
    occurrence = F.struct("start", "label", "whole_name", "words", "share")
    per_text = (
        occurrences(docs.select(text_key.alias("text_key"), F.col(text_col).alias("text")), names, notices)
        .groupBy(F.col("text_key").alias(key))
        .agg(F.sort_array(F.collect_list(occurrence)).alias(found))
    )
    keyed = docs.withColumn(key, text_key).withColumn(count, F.regexp_count(lowered(F.col(text_col)), F.lit(WORD)))
    nothing = F.array().cast(per_text.schema[found].dataType)
    licenses = F.struct(F.col(count).cast("long").alias("words"), F.coalesce(F.col(found), nothing).alias("found"))
    return keyed.join(per_text, key, "left").select(*[F.col(f"`{c}`") for c in docs.columns], licenses.alias("licenses"))
