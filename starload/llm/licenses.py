"""License statements in a corpus: fixed phrases, and text blocks that contain a template's words.

A block matches a template if it has at least ``CONTAINMENT`` of the template's distinct words. Blocks
are the lines, and, as statements are often wrapped, all runs of words across line breaks that are at
most ``SPREAD`` times as long as the template: comment marks and the like may stand in between. The
join is exact. Words are ordered by how many documents have them, rarest first. If a block matches,
then one of the template's first words must be among the block's first words, in that order; how many
follows from the words that may be missing (prefix filter). Blocks with too few of the words drop out
(length filter), as do those where too few can follow after the first common word (positional filter).
The candidates that are left are verified by counting common words. Words that no template has can't
add to a match, so only the templates' words are counted and ordered.

Null and empty texts have no words and no license. Repeated rows have equal results. Other columns of
the input are not carried along.
"""

from __future__ import annotations

import math
import re
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, functions as F

from starload.llm.rows import row_key

# Phrases whose words must stand consecutively, and their labels.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

# Usual statements and opening sentences of licenses, by label.
TEMPLATES = {
    "apache-2.0": ["Licensed under the Apache License, Version 2.0"],
    "bsd": ["Redistribution and use in source and binary forms, with or without modification, are "
            "permitted provided that the following conditions are met"],
    "cc-by-nc-4.0": ["Licensed under CC BY-NC 4.0",
                     "Creative Commons Attribution-NonCommercial 4.0 International License"],
    "cc-by-sa-4.0": ["Licensed under CC BY-SA 4.0",
                     "Creative Commons Attribution-ShareAlike 4.0 International License"],
    "gpl-3.0": ["licensed under the GNU General Public License, version 3"],
    "isc": ["Permission to use, copy, modify, and/or distribute this software for any purpose with or "
            "without fee is hereby granted"],
    "mit": ["Released under the MIT License",
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
            "software and associated documentation files"],
    "mpl-2.0": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"],
}
CONTAINMENT = 0.9
SPREAD = 2

_BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def words(text: Column) -> Column:
    """Words of lower-cased text: runs of digits, ASCII letters and all that is not ASCII."""
    spaced = F.regexp_replace(F.lower(F.coalesce(text, F.lit(""))), _BETWEEN_WORDS, " ")
    return F.array_remove(F.split(spaced, " "), "")


def template_words(template: str) -> list[str]:
    return [word for word in re.split(_BETWEEN_WORDS, template.lower()) if word]


def phrase_places(docs: DataFrame, phrases: dict[str, str] = PHRASES) -> DataFrame:
    """``docs`` (with an array ``words``) and ``places``: start and label of every phrase."""
    def places(phrase: str, label: str) -> Column:
        parts = phrase.split()
        starts = F.filter(
            F.sequence(F.lit(0), F.size("words") - 1),
            lambda at: reduce(and_, [F.coalesce(F.get("words", at + n) == part, F.lit(False))
                                     for n, part in enumerate(parts)]))
        present = reduce(and_, [F.array_contains("words", part) for part in parts])
        return F.when(present, F.transform(starts, lambda at: F.struct(
            at.alias("start"), F.lit(label).alias("label")))).otherwise(
                F.array().cast("array<struct<start:int,label:string>>"))

    return docs.withColumn("places", F.concat(*(places(*pair) for pair in phrases.items())))


def _literal(words_: list[str]) -> Column:
    return F.array(*map(F.lit, words_)).cast("array<string>")


def template_matches(docs: DataFrame, templates: dict[str, list[str]] = TEMPLATES,
                     containment: float = CONTAINMENT) -> DataFrame:
    """Blocks that match a template: ``row``, ``label`` and ``score``, the share of its words found.

    ``docs`` has ``row`` and ``text``.
    """
    sets = [(label, template_words(text)) for label, texts in templates.items() for text in texts]
    vocabulary = sorted(frozenset().union(*(found for _, found in sets)))
    longest = SPREAD * max(len(found) for _, found in sets)
    known = F.array_intersect(_literal(vocabulary), words(F.col("text")))
    counted = (docs.select(F.explode(known).alias("word"))
               .groupBy("word").count().collect())  # at most a row for each word of the templates
    counts = {row.word: row["count"] for row in counted}
    order = sorted(vocabulary, key=lambda word: (counts.get(word, 0), word))

    prefixes, first_words = [], set()
    for number, (label, found) in enumerate(sets):
        ordered, width = [word for word in order if word in found], SPREAD * len(found)
        needed = math.ceil(containment * len(ordered) - 1e-9)
        for place, word in enumerate(ordered[:len(ordered) - needed + 1]):
            first_words.add(word)
            prefixes.append((word, number, label, place, needed, width, ordered))
    prefix = docs.sparkSession.createDataFrame(
        prefixes, "word string, template int, label string, place int, needed int, "
                  "width int, template_words array<string>")

    # array_intersect keeps the order of its first argument: the block's words, rarest first.
    has_first = F.arrays_overlap("words", _literal(sorted(first_words)))
    # Each run of up to ``longest`` words lies whole in one of these, which overlap by half.
    found = (docs.select("row", words(F.col("text")).alias("words")).where(has_first)
             .select("row", F.explode(F.transform(
                 F.sequence(F.lit(0), F.floor(F.size("words") / longest).cast("int")),
                 lambda n: F.slice("words", n * longest + 1, 2 * longest))).alias("words"))
             .where(has_first)
             .select("row", F.col("words").alias("run"),
                     F.array_intersect(_literal(order), "words").alias("found")))
    follow = lambda size, place: F.size(size) - F.col(place)
    candidates = (found.select("row", "run", "found", F.posexplode("found").alias("at", "word"))
                  .join(F.broadcast(prefix), "word")
                  .where((F.size("found") >= F.col("needed"))
                         & (F.col("at") <= F.size("found") - F.col("needed"))
                         & (F.col("place") + F.least(follow("found", "at"),
                                                     follow("template_words", "place"))
                            >= F.col("needed"))))
    common = lambda block: F.size(F.array_intersect(block, "template_words"))
    closest = F.array_max(F.transform(
        F.sequence(F.lit(1), F.greatest(F.size("run") - F.col("width"), F.lit(0)) + 1),
        lambda start: common(F.slice("run", start, F.col("width")))))
    return (candidates.where(common("found") >= F.col("needed"))
            .withColumn("common", closest)
            .where(F.col("common") >= F.col("needed"))
            .select("row", "label", (F.col("common") / F.size("template_words")).alias("score")))


def license_labels(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """License labels of every document.

    Returns ``id_col``, ``n_words``, ``n_base`` (places of all phrases), ``first_word`` and
    ``last_word`` (the smallest and largest start of a phrase, in words from 0, else null),
    ``base_labels`` (of the phrases) and ``labels`` (of phrases and templates), each distinct, sorted
    and joined by commas, and ``score``, the highest containment of a matching template, else 0.
    """
    texts = docs.select(row_key(id_col, text_col).alias("row"), F.col(text_col).alias("text"))
    base = phrase_places(texts.select("row", words(F.col("text")).alias("words"))).select(
        "row", F.size("words").cast("long").alias("n_words"), "places")
    matches = template_matches(texts).groupBy("row").agg(
        F.collect_set("label").alias("more"), F.max("score").alias("best"))
    labels = F.array_sort(F.array_distinct("places.label"))
    starts = F.col("places.start")
    more = F.coalesce("more", F.array().cast("array<string>"))
    return base.join(matches, "row", "left").select(
        F.col("row.id").alias(id_col), "n_words", F.size("places").cast("long").alias("n_base"),
        F.array_min(starts).cast("long").alias("first_word"),
        F.array_max(starts).cast("long").alias("last_word"),
        F.array_join(labels, ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_union(labels, more)), ",").alias("labels"),
        F.coalesce("best", F.lit(0.0)).alias("score"))
