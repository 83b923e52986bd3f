"""License scan with a positional index of rare words.

Every license notice is known by its rarest words, those that the fewest of the scanned texts
hold, and by the places where they stand in it.  A text is looked up by the rare words that it
holds; words that point to the same start of the same notice agree, and where enough of them do,
the text bears the notice, provided that its key phrase stands there too.  Short phrases that
name a license are found besides.
"""

from __future__ import annotations

import math
import re
import string
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blogsift.session import materialise

WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"  # digits, lower-case letters and all characters beyond ASCII

# Phrases that name a license.
NAMES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

# Label, wording and key phrase of the notices by which licenses ask to be stated.
NOTICES = (
    ("apache", 'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License.', "apache license"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met", "source and binary forms"),
    ("cc-by", "This work is licensed under a Creative Commons Attribution 4.0 International License.", "commons attribution 4"),
    ("cc-by-nc", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.", "attribution noncommercial 4"),
    ("cc-by-nc", "Licensed under CC BY-NC 4.0.", "cc by nc"),
    ("cc-by-sa", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.", "attribution sharealike 4"),
    ("cc-by-sa", "Licensed under CC BY-SA 4.0.", "cc by sa"),
    ("gpl", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation", "gnu general public license"),
    ("isc", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted", "with or without fee"),
    ("lgpl", "you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation", "lesser general public license"),
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files", "free of charge"),
    ("mpl", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.", "mozilla public license"),
    ("unlicense", "This is free and unencumbered software released into the public domain.", "released into the public domain"),
)


def split(text: str) -> list[str]:
    """The words of a notice or phrase, as ``words`` takes them from a column."""
    return re.findall(WORD, text.translate(str.maketrans(string.ascii_uppercase, string.ascii_lowercase)))


def words(text: str) -> Column:
    """The words of a text column; null counts as empty."""
    lowered = F.translate(F.coalesce(F.col(text), F.lit("")), string.ascii_uppercase, string.ascii_lowercase)
    return F.regexp_extract_all(lowered, F.lit(WORD), F.lit(0))


@dataclass(frozen=True)
class Posting:
    """A rare word of a notice: where it stands there, and its share of the notice's weight."""

    word: str
    notice: int
    place: int
    share: float


def build_index(docs: DataFrame, text: str = "text", notices=NOTICES, *, rare: int = 5) -> list[Posting]:
    """The ``rare`` words of each notice that the fewest texts hold, weighted by inverse document frequency."""
    known = sorted({w for _, wording, _ in notices for w in split(wording)})
    held = docs.select(F.explode(F.array_append(F.array_distinct(F.filter(words(text), lambda w: w.isin(known))), F.lit(""))).alias("word"))
    counts = {r["word"]: r["n"] for r in held.groupBy("word").agg(F.count("*").alias("n")).collect()}  # a row per known word
    idf = {w: math.log((counts.get("", 0) + 2) / (counts.get(w, 0) + 1)) for w in known}
    found = []
    for number, (_, wording, _) in enumerate(notices):
        own = split(wording)
        chosen = sorted(set(own), key=lambda w: (-idf[w], w))[:rare]
        places = [(w, i) for i, w in enumerate(own) if w in chosen]
        total = sum(idf[w] for w, _ in places)
        found += [Posting(w, number, i, idf[w] / total) for w, i in places]
    return found


def phrase_at(found: Column, start: Column, phrase: list[str]) -> Column:
    """Whether the words of ``phrase`` stand in ``found`` from place ``start`` on."""
    return reduce(Column.__and__, [F.get(found, start + k) == F.lit(w) for k, w in enumerate(phrase)])


def scan_licenses(docs: DataFrame, index: list[Posting], id_col: str = "doc_id", text: str = "text", notices=NOTICES, names=NAMES, *, agree: float = 0.75) -> DataFrame:
    """Per row: the id, n_words, n_base, first_word, last_word, base_labels, labels and score.

    ``n_base`` counts the places where a phrase of ``names`` stands, ``first_word`` and ``last_word``
    are the smallest and largest of them (words from 0; null without any), and ``base_labels`` their
    labels.  ``labels`` adds those of all notices of which words with at least ``agree`` of the
    weight stand at the right distances and whose key phrase stands where it belongs.  ``score``
    is the largest such weight, at least 0.5 where a license is named, else 0.  Labels are sorted
    and joined by commas.  Null, empty and wordless texts have no labels; repeated rows and ids are
    scanned one by one.
    """
    rare = sorted({p.word for p in index})
    phrases = [(split(phrase), label) for phrase, label in names.items()]
    keys = [split(phrase) for _, _, phrase in notices]
    last = sorted({p[-1] for p, _ in phrases} | {k[-1] for k in keys})

    # Places of words by which a notice may be found, and of those that end a phrase.
    listed = docs.select(F.monotonically_increasing_id().alias("_row"), F.col(id_col), words(text).alias("_words"))
    marked = listed.withColumn("_at", F.array_compact(F.transform("_words", lambda w, i: F.when(w.isin(sorted({*rare, *last})), i))))

    def ends(phrase: list[str]) -> Column:
        return F.filter("_at", lambda i: phrase_at(F.col("_words"), i - (len(phrase) - 1), phrase))

    def starts(found: list[tuple[list[str], Column]]) -> Column:
        return F.flatten(F.array(*[F.transform(ends(phrase), lambda i: F.struct((i - (len(phrase) - 1)).alias("place"), value.alias("value"))) for phrase, value in found]))

    table = marked.select(
        "_row",
        id_col,
        F.size("_words").cast("long").alias("n_words"),
        starts([(phrase, F.lit(label)) for phrase, label in phrases]).alias("_named"),
        starts([(phrase, F.lit(number)) for number, phrase in enumerate(keys)]).alias("_keys"),
        F.transform(F.filter("_at", lambda i: F.get("_words", i).isin(rare)), lambda i: F.struct(i.alias("place"), F.get("_words", i).alias("word"))).alias("_rare"),
    )
    table = materialise(table, "license-words")

    spark = docs.sparkSession
    postings = spark.createDataFrame([(p.word, p.notice, p.place, p.share) for p in index], "word string, notice int, at int, share double")
    hits = table.select("_row", F.explode("_rare").alias("hit")).select("_row", "hit.*").join(F.broadcast(postings), "word")
    aligned = hits.groupBy("_row", "notice", (F.col("place") - F.col("at")).alias("start")).agg(F.sum("share").alias("share")).where(F.col("share") >= agree)
    offsets = [(number, next(i for i in range(len(own)) if own[i : i + len(key)] == key)) for number, (own, key) in enumerate(zip([split(n[1]) for n in notices], keys))]
    belongs = spark.createDataFrame([(number, offset, notices[number][0]) for number, offset in offsets], "notice int, offset int, label string")
    expected = aligned.join(F.broadcast(belongs), "notice").select("_row", "notice", (F.col("start") + F.col("offset")).alias("place"), "label", "share")
    present = table.select("_row", F.explode("_keys").alias("key")).select("_row", F.col("key.value").alias("notice"), F.col("key.place").alias("place"))
    borne = expected.join(present, ["_row", "notice", "place"]).groupBy("_row").agg(F.collect_set("label").alias("_borne"), F.max("share").alias("_share"))

    places, own = F.transform("_named", lambda x: x["place"]), F.array_distinct(F.transform("_named", lambda x: x["value"]))
    return table.join(borne, "_row", "left").select(
        id_col,
        "n_words",
        F.size("_named").cast("long").alias("n_base"),
        F.array_min(places).cast("long").alias("first_word"),
        F.array_max(places).cast("long").alias("last_word"),
        F.array_join(F.array_sort(own), ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_union(own, F.coalesce("_borne", F.array().cast("array<string>")))), ",").alias("labels"),
        F.least(F.lit(1.0), F.greatest(F.coalesce("_share", F.lit(0.0)), F.when(F.size("_named") > 0, 0.5).otherwise(0.0))).alias("score"),
    )
