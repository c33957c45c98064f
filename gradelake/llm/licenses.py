"""Licence notices in files, by a positional index of rare words.

Every template is a word sequence with a mandatory key phrase.  The index holds
postings (template, offset) of the two words of each key phrase that are rarest over
all files (highest IDF).  A file's places of these words are looked up there; each
posting fixes where the template would start.  Only starts on which both words
agree are left, and the key phrase must stand there in full.  The other template
words, compared at their relative positions, only make the score.  All steps are column
expressions inside one row, so no file is exploded or shuffled.
"""

from __future__ import annotations

import math
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class Template(NamedTuple):
    """``key`` is the mandatory part of ``words``."""

    label: str
    words: str
    key: str


PHRASES = [
    Template("gpl", "gnu general public license", "gnu general public license"),
    Template("apache", "apache license", "apache license"),
    Template("cc-by", "cc by", "cc by"),
    Template("mit", "mit license", "mit license"),
]
NOTICES = [
    Template("lgpl", "gnu lesser general public license", "lesser general public license"),
    Template("mpl", "this source code form is subject to the terms of the mozilla public license", "mozilla public license"),
    Template("bsd", "redistribution and use in source and binary forms with or without modification are permitted", "redistribution and use in source"),
    Template("mit", "permission is hereby granted free of charge to any person obtaining a copy", "permission is hereby granted free of charge"),
    Template("agpl", "gnu affero general public license", "affero general public license"),
    Template("epl", "eclipse public license", "eclipse public license"),
    Template("apache", "licensed under the apache license version 2 0", "apache license version"),
    Template("boost", "boost software license version 1 0", "boost software license"),
    Template("zlib", "this software is provided as is without any express or implied warranty in no event will the authors be held liable", "in no event will the authors be held liable"),
    Template("cc0", "cc0 1 0 universal", "cc0 1 0 universal"),
    Template("isc", "permission to use copy modify and or distribute this software for any purpose", "permission to use copy modify"),
    Template("cc-by", "creative commons attribution", "creative commons attribution"),
    Template("unlicense", "this is free and unencumbered software released into the public domain", "released into the public domain"),
]
_SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def _words(text: Column) -> Column:
    """Lower-cased words; the first or last entry may be empty."""
    return F.split(F.lower(F.coalesce(text, F.lit(""))), _SEPARATORS)


def document_frequencies(documents: DataFrame, text: str, vocabulary: list[str]) -> tuple[int, dict[str, int]]:
    """The number of files, and of those that hold each word of ``vocabulary``."""
    listed = F.array(*[F.lit(w) for w in vocabulary])
    some = F.lower(F.coalesce(F.col(text), F.lit("")))
    per_file = F.when(_contains_any(some, vocabulary), F.array_intersect(_words(F.col(text)), listed))
    rows = documents.select(F.explode_outer(per_file).alias("word")).groupBy("word").count().collect()  # one row a word
    counts = {r["word"]: r["count"] for r in rows if r["word"]}
    return documents.count(), {w: counts.get(w, 0) for w in vocabulary}


def _contains_any(text: Column, words: list[str]) -> Column:
    found = F.lit(False)
    for w in words:
        found = found | F.contains(text, F.lit(w))
    return found


def _contains_pair(text: Column, pairs: set[frozenset[str]]) -> Column:
    """Whether a text may hold all words of one of the ``pairs``."""
    found = F.lit(False)
    for pair in sorted(map(sorted, pairs)):
        both = F.lit(True)
        for w in pair:
            both = both & F.contains(text, F.lit(w))
        found = found | both
    return found


def scan_licenses(documents: DataFrame, text: str = "text", templates: list[Template] | None = None) -> DataFrame:
    """``documents`` with two more columns: ``license_words``, the number of
    words of the text, and ``license_hits``, an array of (label, start, template,
    score) with each place where a template's key phrase stands.  ``start`` is the
    template's first word, counted from 0; it is negative if the text begins
    within the template.  ``score`` is the share of the template's IDF weight that
    stands at the right places.

    A null or empty text has no words and no hits.  Rows, repeated or not, stay
    as they are.  Columns of these two names are replaced.
    """
    templates = templates or [*PHRASES, *NOTICES]
    keys = sorted({w for t in templates for w in t.key.split()})
    total, counts = document_frequencies(documents, text, sorted({w for t in templates for w in t.words.split()} - _COMMON | set(keys)))
    weight = lambda w: math.log((total + 1) / (counts.get(w, total) + 1)) + 0.01

    entries, pairs = [], set()
    for t in templates:
        words, key = t.words.split(), t.key.split()
        at = next(i for i in range(len(words)) if words[i : i + len(key)] == key)
        rare = sorted(range(len(key)), key=lambda i: (-weight(key[i]), key[i], i))[:2]
        pairs.add(frozenset(key[i] for i in rare))
        strings = lambda ws: F.array(*[F.lit(w) for w in ws])
        entries.append(
            F.struct(
                F.lit(t.label).alias("label"), F.lit(t.words).alias("template"),
                F.array(*[F.struct(F.lit(key[i]).alias("word"), F.lit(at + i).alias("offset")) for i in rare]).alias("postings"), F.lit(at).alias("key_at"), strings(key).alias("key"),
                strings(words).alias("words"), F.array(*[F.lit(weight(w)) for w in words]).alias("weights"),
                F.lit(sum(map(weight, words))).alias("all"),
            )
        )
    index, indexed = F.array(*entries), sorted(set().union(*pairs))

    taken = {*documents.columns}
    split, places = (next(n for n in (f"_{x}{i}" for i in range(99)) if n not in taken) for x in ("words", "places"))
    words = F.col(split)
    blank = (F.element_at(words, 1) == "").cast("int")
    last_blank = ((F.size(words) > 1) & (F.element_at(words, -1) == "")).cast("int")
    known = F.transform(words, lambda w, i: F.when(w.isin(indexed), F.struct(w.alias("word"), i.alias("at"))))
    df = documents.withColumn(split, _words(F.col(text))).withColumn(
        places,
        F.when(_contains_pair(F.lower(F.col(text)), pairs), F.filter(known, lambda h: h.isNotNull())),
    )

    def score(t: Column, start: Column) -> Column:
        same = F.transform(t["words"], lambda w, i: F.coalesce(F.get(words, start + i) == w, F.lit(False)))
        return F.aggregate(F.zip_with(same, t["weights"], lambda s, w: F.when(s, w).otherwise(0.0)), F.lit(0.0), lambda a, b: a + b) / t["all"]

    def starts(posting: Column) -> Column:
        """Where a template would start by the places of one of its words."""
        return F.transform(F.filter(F.col(places), lambda h: h["word"] == posting["word"]), lambda h: h["at"] - posting["offset"])

    def agreed(t: Column) -> Column:
        return F.array_intersect(starts(t["postings"][0]), starts(F.element_at(t["postings"], -1)))

    def stands(t: Column):
        """The key phrase stands in full where the template starts at ``s``."""
        return lambda s: (s + t["key_at"] >= 0) & (F.slice(words, F.greatest(s + t["key_at"] + 1, F.lit(1)), F.size(t["key"])) == t["key"])

    hit = lambda t: lambda s: F.struct(
        t["label"].alias("label"), (s - blank).cast("long").alias("start"), t["template"].alias("template"), F.least(score(t, s), F.lit(1.0)).alias("score")
    )
    found = F.flatten(F.transform(index, lambda t: F.transform(F.filter(agreed(t), stands(t)), hit(t))))
    found = F.when(F.size(places) > 0, found)
    empty = F.array().cast("array<struct<label:string,start:bigint,template:string,score:double>>")
    return (
        df.withColumn("license_words", (F.size(words) - blank - last_blank).cast("long"))
        .withColumn("license_hits", F.coalesce(found, empty))
        .drop(split, places)
    )


#: Words that stand in almost every text; they aren't counted and weigh little.
_COMMON = {"a", "and", "any", "are", "for", "in", "is", "of", "or", "the", "this", "to", "with"}


def license_report(documents: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: its words, where the licence phrases stand, their
    labels, and the labels and best score of all templates."""
    hits = F.col("license_hits")
    base = F.filter(hits, lambda h: h["template"].isin([t.words for t in PHRASES]))
    labels = lambda of: F.array_join(F.array_sort(F.array_distinct(F.transform(of, lambda h: h["label"]))), ",")
    starts = F.transform(base, lambda h: h["start"])
    return scan_licenses(documents.select(doc_id, text), text).select(
        doc_id,
        F.col("license_words").alias("n_words"),
        F.size(base).cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"),
        labels(base).alias("base_labels"),
        labels(hits).alias("labels"),
        F.coalesce(F.array_max(F.transform(hits, lambda h: h["score"])), F.lit(0.0)).alias("score"),
    )
