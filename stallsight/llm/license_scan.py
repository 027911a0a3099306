"""Licence notices in texts, found by a positional index of their rarest words.

The index lists, for every licence name and notice, the places of those of its
words that the fewest documents have.  A text's words are looked up there;
hits that put the same template at the same place of the text support each
other, and a template counts once its mandatory phrases stand word for word
where they belong.  A notice may have a few words more or fewer than its
template: its parts may be shifted against each other by up to ``SLACK`` words.

Document frequencies cover all documents, but only for the templates' words.
A null or empty text has no words and no notices.  Rows are kept as they are,
repeated ones too; an input column that has an output's name is replaced.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from itertools import groupby
from string import ascii_lowercase, ascii_uppercase

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Names of licences, and the label that each stands for.
NAMES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}
#: The opening words of common licence notices; their mandatory phrases are in square brackets.
NOTICES = {
    "gpl": "This program is free software: you can redistribute it and/or modify it [under the terms of the GNU General Public License] "
           "as published by the Free Software Foundation",
    "lgpl": "This library is free software; you can redistribute it and/or modify it under the terms of the "
            "[GNU Lesser General Public License] as published by the Free Software Foundation",
    "agpl": "This program is free software: you can redistribute it and/or modify it under the terms of the "
            "[GNU Affero General Public License] as published by the Free Software Foundation",
    "apache": "Licensed under the Apache License, Version 2.0 (the License); [you may not use this file except in compliance with the License]",
    "mit": "Permission is hereby granted, [free of charge, to any person obtaining a copy] of this software and associated documentation "
           "files (the Software), [to deal in the Software without restriction]",
    "bsd": "[Redistribution and use in source and binary forms], with or without modification, "
           "[are permitted provided that the following conditions are met]",
    "isc": "[Permission to use, copy, modify, and/or distribute this software for any purpose] with or without fee is hereby granted",
    "mpl": "This Source Code Form is [subject to the terms of the Mozilla Public License]",
    "cc-by": "This work is licensed under a [Creative Commons Attribution 4.0 International License]",
    "cc-by-sa": "This work is licensed under a [Creative Commons Attribution-ShareAlike 4.0 International License]",
    "cc-by-nc": "[CC BY-NC]",
    "unlicense": "This is [free and unencumbered software released into the public domain]",
}
#: Words by which the parts of a notice may be shifted.
SLACK = 8
#: Of a template's different words, one in so many is indexed, and half of those must be found in a text.
INDEXED = 3

#: Small letters for capital ones, and a blank for every other ASCII character that belongs to no word.
WORD_BYTES = bytes.maketrans(ascii_uppercase.encode(), ascii_lowercase.encode()).translate(bytes(
    c if chr(c).isdigit() or chr(c) in ascii_lowercase or c > 127 else 32 for c in range(256)))


def words_of(text: str | None) -> list[bytes]:
    """Words in small letters: runs of ASCII letters, digits and any characters beyond ASCII."""
    return (text or "").encode().translate(WORD_BYTES).split()


class Template:
    """A licence name or notice as words, with its mandatory phrases by place."""

    def __init__(self, label: str, text: str, is_name: bool):
        self.label, self.is_name, self.slack = label, is_name, 0 if is_name else SLACK
        self.words: list[bytes] = []
        self.phrases: list[tuple[int, list[bytes]]] = []
        for k, part in enumerate(text.replace("]", "[").split("[")):
            words = words_of(part)
            if is_name or k % 2:
                self.phrases.append((len(self.words), words))
            self.words += words

    def at(self, words: list[bytes], starts: list[int]) -> float:
        """Share of the template's words that ``words`` has at any of the starts; 0 if a phrase is missing."""
        for place, phrase in self.phrases:
            if not any(s + place >= 0 and words[s + place:s + place + len(phrase)] == phrase for s in starts):
                return 0.0
        last = len(words)
        return sum(any(0 <= s + k < last and words[s + k] == w for s in starts) for k, w in enumerate(self.words)) / len(self.words)


TEMPLATES = [*(Template(label, name, True) for name, label in NAMES.items()),
             *(Template(label, notice, False) for label, notice in NOTICES.items())]


def document_counts(docs: DataFrame, text: str = "text") -> dict[bytes, int]:
    """In how many documents each word of the templates occurs; as many rows as the templates have words."""
    known = {w for t in TEMPLATES for w in t.words}

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter[bytes] = Counter()
        for batch in batches:
            for value in batch.column(0):
                found.update(known.intersection(words_of(value.as_py())))
        yield pa.RecordBatch.from_arrays([pa.array(list(found), pa.binary()), pa.array(list(found.values()), pa.int64())], ["word", "n"])

    rows = docs.select(text).mapInArrow(count, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))
    return {bytes(r["word"]): r["n"] for r in rows.collect()}


def rare_words(counts: dict[bytes, int]) -> tuple[dict[bytes, list[tuple[int, int]]], list[int]]:
    """Where each indexed word stands, as (template, place), and how many words are indexed per template."""
    postings, sizes = defaultdict(list), []
    for t, template in enumerate(TEMPLATES):
        different = sorted(set(template.words), key=lambda w: (counts.get(w, 0), template.words.index(w)))
        rare = set(different[:-(-len(different) // INDEXED)])
        sizes.append(len(rare))
        for place, word in enumerate(template.words):
            if word in rare:
                postings[word].append((t, place))
    return dict(postings), sizes


def find_templates(words: list[bytes], postings: dict[bytes, list[tuple[int, int]]], sizes: list[int]) -> list[dict]:
    """All licence names and notices in a text, by template and place."""
    hits = [(t, at - place, w) for at, w in enumerate(words) if w in postings for t, place in postings[w]]
    found = []
    for t, group in groupby(sorted(hits), key=lambda h: h[0]):
        template, near = TEMPLATES[t], []
        for hit in [*group, None]:
            if near and (hit is None or hit[1] - near[-1][1] > template.slack):
                share = 2 * len({w for _, _, w in near}) >= sizes[t] and template.at(words, sorted({s for _, s, _ in near}))
                if share:
                    found.append({"label": template.label, "is_name": template.is_name, "start": max(0, near[0][1]), "share": share})
                near = []
            near.append(hit)
    return found


def find_licenses(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add ``n_words`` and ``licenses``: (label, is_name, start, share) of every name and notice.

    ``start`` counts words from 0; ``share`` is how much of the template the text has there.
    """
    postings, sizes = rare_words(document_counts(docs, text))
    kind = pa.struct([("n_words", pa.int32()), ("licenses", pa.list_(pa.struct(
        [("label", pa.string()), ("is_name", pa.bool_()), ("start", pa.int32()), ("share", pa.float64())])))])

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            texts = (words_of(t.as_py()) for t in batch)
            yield pa.array(({"n_words": len(w), "licenses": find_templates(w, postings, sizes)} for w in texts), kind)

    run.__annotations__ = {"batches": Iterator[pa.Array], "return": Iterator[pa.Array]}
    made = F.arrow_udf(run, "struct<n_words:int,licenses:array<struct<label:string,is_name:boolean,start:int,share:double>>>")(F.col(text))
    others = [F.col(f"`{c}`") for c in docs.columns if c not in ("n_words", "licenses")]
    return docs.select(F.struct(*others).alias("row"), made.alias("made")).select("row.*", "made.*")


def license_labels(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per document: places of licence names, labels by name alone and by name or notice, and how complete the best match is."""
    found = find_licenses(spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text"))
    names = F.filter("licenses", lambda x: x["is_name"])
    labels = lambda xs: F.array_join(F.array_sort(F.array_distinct(F.transform(xs, lambda x: x["label"]))), ",")
    starts = F.transform(names, lambda x: x["start"].cast("long"))
    best = F.array_max(F.transform("licenses", lambda x: x["share"]))
    return found.select("doc_id", F.col("n_words").cast("long").alias("n_words"), F.size(names).cast("long").alias("n_base"),
                        F.array_min(starts).alias("first_word"), F.array_max(starts).alias("last_word"),
                        labels(names).alias("base_labels"), labels("licenses").alias("labels"), F.coalesce(best, F.lit(0.0)).alias("score"))
