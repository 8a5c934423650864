"""License notices found by diagonal voting, as joins and aggregations only.

Every run of three words in a text is hashed and joined to the places of the
same run in the license templates. Matches of one notice share a diagonal:
their place in the text minus their place in the template. Votes are counted
per diagonal after comparing the words themselves, and neighbouring diagonals
are merged, since a notice may have words added or missing.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window
from pyspark.sql import functions as F

from ledgerlens.llm.staging import stored

GRAM = 3
MAX_SHIFT = 2
"""Diagonals at most this far apart belong to one notice."""

MIN_SHARE = 0.6
"""Share of a template's runs that a span must hold."""

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

PHRASES = (
    ("mit", "under the mit license"),
    ("apache-2", "apache license version 2"),
    ("cc-by-nc", "cc by nc"),
)
"""Phrases that name a license by themselves; they must match word for word."""

NOTICES = (
    ("gpl", "licensed under the gnu general public license version"),
    ("lgpl", "licensed under the gnu lesser general public license version"),
    ("apache-2", "licensed under the apache license version 2 0"),
    ("mpl-2", "subject to the terms of the mozilla public license v 2 0"),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted"),
    ("cc-by", "licensed under a creative commons attribution"),
    # source headers
    ("gpl", "of the gnu general public license as published by"),
    ("lgpl", "of the gnu lesser general public license as published by"),
    ("lgpl", "of the gnu library general public license as published by"),
    ("agpl", "of the gnu affero general public license as published by"),
    ("agpl", "licensed under the gnu affero general public license version"),
    ("epl", "of the eclipse public license"),
    ("mit", "governed by an mit style license"),
    ("bsd", "governed by a bsd style license"),
    # titles and first sentences of the license texts
    ("gpl", "gnu general public license version 3 29 june 2007"),
    ("gpl", "gnu general public license version 2 june 1991"),
    ("lgpl", "gnu lesser general public license version 3 29 june 2007"),
    ("lgpl", "gnu lesser general public license version 2 1 february 1999"),
    ("agpl", "gnu affero general public license version 3 19 november 2007"),
    ("apache-2", "apache license version 2 0 january 2004"),
    ("mpl-2", "mozilla public license version 2 0"),
    ("epl", "eclipse public license v"),
    ("isc", "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted "
            "provided that the above copyright notice and this permission notice appear in all copies"),
    ("0bsd", "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted "
             "the software is provided as is and the author disclaims all warranties"),
    ("bsl-1", "permission is hereby granted free of charge to any person or organization obtaining a copy of the software "
              "and accompanying documentation covered by this license"),
    ("unlicense", "this is free and unencumbered software released into the public domain"),
    *((label, f"licensed under {article} creative commons attribution{terms}") for article in ("a", "the") for label, terms in (
        ("cc-by", ""), ("cc-by-sa", " sharealike"), ("cc-by-sa", " share alike"), ("cc-by-nd", " noderivatives"), ("cc-by-nd", " noderivs"),
        ("cc-by-nd", " no derivative"), ("cc-by-nc", " noncommercial"), ("cc-by-nc", " non commercial"),
        ("cc-by-nc-sa", " noncommercial sharealike"), ("cc-by-nc-sa", " noncommercial share alike"), ("cc-by-nc-sa", " non commercial share alike"),
        ("cc-by-nc-nd", " noncommercial noderivatives"), ("cc-by-nc-nd", " noncommercial noderivs"), ("cc-by-nc-nd", " noncommercial no derivative"))
      if (article, terms) != ("a", "")),
)
"""Notices that may be worded slightly differently."""


def license_words(text: Column) -> Column:
    """Words of a text: A-Z lower-cased, runs of ASCII letters and digits and of characters beyond ASCII."""
    lowered = F.translate(F.coalesce(text, F.lit("")), UPPER, UPPER.lower())
    return F.regexp_extract_all(lowered, F.lit(r"([^\x00-\x2F\x3A-\x60\x7B-\x7F]+)"), F.lit(1))


def _runs(words: Column) -> Column:
    """Every run of ``GRAM`` words, one for each word; the last ones are shorter."""
    return F.transform(words, lambda word, i: F.concat_ws(" ", word, *(F.get(words, i + n) for n in range(1, GRAM))))


def _template_places(docs: DataFrame, phrases: Sequence[tuple[str, str]], notices: Sequence[tuple[str, str]]) -> DataFrame:
    """One row per run of words in a template; a few hundred rows, fixed by the templates."""
    rows = []
    for template, (label, text) in enumerate([*phrases, *notices]):
        words = text.split()
        if len(words) < GRAM:
            raise ValueError(f"templates need at least {GRAM} words: {text}")
        runs = [" ".join(words[i:i + GRAM]) for i in range(len(words) - GRAM + 1)]
        rows += [(template, label, template < len(phrases), len(runs), place, run) for place, run in enumerate(runs)]
    return (docs.sparkSession.createDataFrame(rows, "template int, label string, exact boolean, runs int, place int, template_run string")
            .withColumn("gram", F.xxhash64("template_run")))


def _best_of_overlapping(spans: DataFrame, key: Sequence[str]) -> DataFrame:
    """The spans that no better one of another label overlaps."""
    notice = F.struct("voted", "share", "label", "exact", "first_word", "last_word")

    def beaten(one: Column, other: Column) -> Column:
        better = (other["voted"] > one["voted"]) | ((other["voted"] == one["voted"]) & (other["share"] > one["share"]))
        return better & (other["label"] != one["label"]) & (other["first_word"] <= one["last_word"]) & (one["first_word"] <= other["last_word"])

    found = spans.groupBy(*key).agg(F.collect_list(notice).alias("found"))
    best = F.filter("found", lambda one: ~F.exists("found", lambda other: beaten(one, other)))
    return found.select(*key, F.inline(best)).drop("voted")


def license_spans(docs: DataFrame, id_col: str = "doc_id", text: str = "text",
                  phrases: Sequence[tuple[str, str]] = PHRASES, notices: Sequence[tuple[str, str]] = NOTICES) -> DataFrame:
    """One row per notice found: id, text_hash, label, exact, first_word, last_word, share.

    Words count from 0. ``exact`` marks phrases that match word for word, each
    place its own row. ``share`` is the part of the template's runs present in
    the span. Where notices of different licenses overlap, the one with the most
    runs stays, then the one with the largest share. Null and empty texts have no spans; rows that repeat an id and its
    text give their spans once.
    """
    key = [id_col, "text_hash"]
    words = docs.select(id_col, F.xxhash64(text).alias("text_hash"), license_words(F.col(text)).alias("words"))
    places = F.broadcast(_template_places(docs, phrases, notices))
    hits = (words.select(*key, F.posexplode(_runs(F.col("words"))).alias("at", "run")).withColumn("gram", F.xxhash64("run"))
            .join(places, "gram").filter("run = template_run"))
    votes = stored(hits.withColumn("diagonal", F.col("at") - F.col("place"))
                   .groupBy(*key, "template", "label", "exact", "runs", "diagonal")
                   .agg(F.collect_set("place").alias("places"), F.min("at").alias("first_at"), F.max("at").alias("last_at")), "license-votes")

    exact = votes.filter("exact and size(places) = runs").select(
        *key, "label", "exact", F.col("first_at").alias("first_word"), (F.col("last_at") + GRAM - 1).alias("last_word"), F.lit(1.0).alias("share"))

    along = Window.partitionBy(*key, "template").orderBy("diagonal")
    apart = F.coalesce(F.col("diagonal") - F.lag("diagonal").over(along) > MAX_SHIFT, F.lit(True))
    close = (votes.filter("not exact").withColumn("opens", apart.cast("int")).withColumn("notice", F.sum("opens").over(along))
             .groupBy(*key, "template", "label", "exact", "runs", "notice")
             .agg(F.size(F.array_distinct(F.flatten(F.collect_list("places")))).alias("voted"), F.min("first_at").alias("first_word"), F.max("last_at").alias("last_at"))
             .withColumn("share", F.col("voted") / F.col("runs")).filter(F.col("share") >= MIN_SHARE)
             .select(*key, "label", "exact", "first_word", (F.col("last_at") + GRAM - 1).alias("last_word"), "share", "voted"))
    return exact.unionByName(_best_of_overlapping(close, key))


def scan_licenses(docs: DataFrame, id_col: str = "doc_id", text: str = "text",
                  phrases: Sequence[tuple[str, str]] = PHRASES, notices: Sequence[tuple[str, str]] = NOTICES) -> DataFrame:
    """One row per document: number of words, places of exact phrases, labels and a score.

    ``first_word`` and ``last_word`` are the smallest and largest start of an
    exact phrase. ``score`` is the best share over all notices, 0 without one.
    """
    key = [id_col, "text_hash"]
    found = (license_spans(docs, id_col, text, phrases, notices).groupBy(*key).agg(
        F.count_if("exact").alias("n_base"),
        F.min(F.when(F.col("exact"), F.col("first_word"))).cast("long").alias("first_word"),
        F.max(F.when(F.col("exact"), F.col("first_word"))).cast("long").alias("last_word"),
        F.array_join(F.array_sort(F.collect_set(F.when(F.col("exact"), F.col("label")))), ",").alias("base_labels"),
        F.array_join(F.array_sort(F.collect_set("label")), ",").alias("labels"),
        F.max("share").alias("score")).withColumnRenamed(id_col, "found_id").withColumnRenamed("text_hash", "found_hash"))
    rows = docs.select(id_col, F.xxhash64(text).alias("text_hash"), F.size(license_words(F.col(text))).cast("long").alias("n_words"))
    same = F.col(id_col).eqNullSafe(F.col("found_id")) & (F.col("text_hash") == F.col("found_hash"))
    return rows.join(found, same, "left").select(
        id_col, "n_words", F.coalesce("n_base", F.lit(0).cast("long")).alias("n_base"), "first_word", "last_word",
        F.coalesce("base_labels", F.lit("")).alias("base_labels"), F.coalesce("labels", F.lit("")).alias("labels"),
        F.coalesce("score", F.lit(0.0)).alias("score"))
