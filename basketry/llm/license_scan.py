"""Licence phrases and notices in documents, through a positional index of rare words.

Templates are looked up by the words that fewest documents contain.  Each place
where such a word stands proposes an alignment with the templates that hold it;
alignments on which the rare words of a template agree are compared word by word.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.llm import tables
from basketry.llm.text_bytes import row_blocks, text_buffer, words

#: Phrases whose every place is reported, and the label each gives.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

#: The standard file header up to its version, with "gnu general" so that lesser and Affero licences differ.
GPL_HEADER = "GNU General Public License as published by the Free Software Foundation"

#: Further licences of the same family, whose headers have the same form: label, name, version.
GPL_KIN = [("LGPL-3.0", "Lesser", "3"), ("LGPL-2.1", "Lesser", "2.1"), ("AGPL-3.0", "Affero", "3")]

#: Licences that a file may name by an SPDX line.
SPDX = [
    "MIT", "Apache-2.0", "GPL-2.0", "GPL-3.0", "LGPL-2.1", "LGPL-3.0", "AGPL-3.0", "BSD-2-Clause", "BSD-3-Clause", "ISC", "MPL-2.0",
    "EPL-1.0", "EPL-2.0", "Unlicense", "CC0-1.0", "CC-BY-4.0", "CC-BY-SA-4.0", "CC-BY-NC-4.0", "BSL-1.0", "Zlib", "0BSD",
]

#: Opening words of common licence notices: label, notice, and the phrase that must stand in it.
NOTICES = [
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files", "free of charge"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0", "apache license version 2"),
    ("GPL-3.0", "licensed under the GNU General Public License, version 3", "general public license version 3"),
    ("GPL-2.0", "licensed under the GNU General Public License, version 2", "general public license version 2"),
    *(
        (f"GPL-{number}.0", f"under the terms of the {GPL_HEADER}, {version} {number}", f"{GPL_HEADER} {version} {number}".lower())
        for number in (3, 2)
        for version in ("either version", "version")
    ),
    ("BSD", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met", "source and binary forms"),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted", "with or without fee"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0", "mozilla public license"),
    ("CC-BY", "licensed under a Creative Commons Attribution 4.0 International License", "creative commons attribution"),
    ("CC-BY-NC", "Licensed under CC BY-NC 4.0", "cc by nc"),
    *(
        (label, f"under the terms of the {header}, {version} {number}", f"{header.removeprefix('GNU ')} {version} {number}")
        for label, name, number in GPL_KIN
        for header in [GPL_HEADER.replace("GNU", f"GNU {name}")]
        for version in ("either version", "version")
    ),
    ("EPL-2.0", "This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0", "eclipse public license 2"),
    ("EPL-1.0", "This program and the accompanying materials are made available under the terms of the Eclipse Public License v1.0", "eclipse public license v1"),
    ("Unlicense", "This is free and unencumbered software released into the public domain", "unencumbered software"),
    *((label, f"SPDX-License-Identifier: {label}", f"SPDX-License-Identifier: {label}") for label in SPDX),
]

#: Rare words that stand for a notice, and how many of them have to agree.
RARE, AGREE = 4, 3
#: Share of a notice's words that have to stand at their places.
ENOUGH = 0.7
BLOCK = 4 << 20
FILTER_BITS = 22


def spoken(text: str) -> tuple[list[bytes], list[int]]:
    """The lower-cased words of a short text, and their names."""
    data = text.encode()
    starts, ends, names = words(np.array([0, len(data)]), np.frombuffer(data, np.uint8))
    return [data[a:b].lower() for a, b in zip(starts, ends, strict=True)], names.tolist()


@dataclass
class Template:
    """A text to find: its words, the part that must be there, and what it means."""

    label: str
    text: str
    key: str
    base: bool
    words: list[bytes] = field(init=False)
    names: list[int] = field(init=False)

    def __post_init__(self) -> None:
        self.words, self.names = spoken(self.text)
        key, _ = spoken(self.key)
        places = [p for p in range(len(self.words)) if self.words[p : p + len(key)] == key]
        self.key_at, self.key_length = places[0], len(key)


def templates() -> list[Template]:
    return [Template(label, phrase, phrase, True) for phrase, label in PHRASES.items()] + [
        Template(label, notice, key, False) for label, notice, key in NOTICES
    ]


def _word_blocks(batch: pa.RecordBatch) -> Iterator[tuple]:
    """Bytes, word places, word names and the row of each word, for some rows at a time."""
    offsets, data = text_buffer(batch.column("text"))
    for first, last in row_blocks(offsets, BLOCK):
        base = offsets[first]
        part = data[base : offsets[last]]
        starts, ends, names = words(offsets[first : last + 1] - base, part)
        yield last - first, memoryview(part), starts, ends, names, np.searchsorted(offsets[first + 1 : last + 1] - base, starts, "right")


def _name_filter(names: list[int]) -> np.ndarray:
    maybe = np.zeros(1 << FILTER_BITS, bool)
    maybe[np.array(names, np.uint64) >> np.uint64(64 - FILTER_BITS)] = True
    return maybe


def document_frequencies(docs: DataFrame, vocabulary: list[int]) -> dict[int, int]:
    """In how many documents each word of the vocabulary, given by name, stands."""
    known = np.sort(np.array(vocabulary, np.uint64))
    maybe = _name_filter(vocabulary)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(known), np.int64)
        for batch in batches:
            for _, _, _, _, names, row in _word_blocks(batch):
                near = np.flatnonzero(maybe[names >> np.uint64(64 - FILTER_BITS)])
                place = np.minimum(np.searchsorted(known, names[near]), len(known) - 1)
                near, place = near[known[place] == names[near]], place[known[place] == names[near]]
                pairs = np.unique(row[near] * len(known) + place)
                total += np.bincount(pairs % len(known), minlength=len(known))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(known))), pa.array(total)], ["word", "docs"])

    rows = docs.select("text").mapInArrow(count, "word long, docs long").groupBy("word").agg(F.sum("docs").alias("docs"))
    return {int(known[r["word"]]): r["docs"] for r in rows.collect()}  # one row per word of the templates


class RareWordIndex:
    """Places of the rarest words in the templates, by word name."""

    def __init__(self, found: list[Template], frequency: dict[int, int], n_docs: int):
        self.templates = found
        self.postings: dict[int, list[tuple[int, int]]] = defaultdict(list)
        self.needed = []
        for number, template in enumerate(found):
            idf = {n: math.log((n_docs + 1) / (frequency.get(n, 0) + 1)) for n in template.names}
            rare = sorted(range(len(template.names)), key=lambda p: (-idf[template.names[p]], p))[: 1 if template.base else RARE]
            self.needed.append(min(len(rare), AGREE))
            for place in rare:
                self.postings[template.names[place]].append((number, place))
        self.postings = dict(self.postings)
        self.filter = _name_filter(list(self.postings))

    def matches(self, text: memoryview, starts: np.ndarray, ends: np.ndarray, names: np.ndarray, row: np.ndarray):
        """(row, first word, template, share of its words in place) of all verified alignments."""
        near = np.flatnonzero(self.filter[names >> np.uint64(64 - FILTER_BITS)])
        votes: dict[tuple[int, int, int], int] = defaultdict(int)
        for at, name, its_row in zip(near.tolist(), names[near].tolist(), row[near].tolist(), strict=True):
            for number, place in self.postings.get(name, ()):
                votes[its_row, at - place, number] += 1
        for (its_row, at, number), agreeing in votes.items():
            template = self.templates[number]
            if agreeing < self.needed[number]:
                continue
            said = [
                text[starts[w] : ends[w]].tobytes().lower() if 0 <= w < len(row) and row[w] == its_row else None
                for w in range(at, at + len(template.words))
            ]
            key = slice(template.key_at, template.key_at + template.key_length)
            if said[key] == template.words[key]:
                share = sum(a == b for a, b in zip(said, template.words, strict=True)) / len(said)
                if share >= ENOUGH:
                    yield its_row, at, template, share


def scan_licenses(docs: DataFrame) -> DataFrame:
    """Licence phrases and notices of every document.

    Reads ``doc_id`` and ``text``; other columns are ignored.  Returns one row per
    input row: doc_id, n_words, n_base (places of a phrase of PHRASES), first_word
    and last_word (the smallest and largest first word of these places, from 0),
    base_labels, labels (with those of NOTICES; both sorted and joined by commas)
    and score, the best share of a template's words found in place.  A null or
    blank text has no words, no labels and score 0; an empty table gives an empty
    result.
    """
    found = templates()
    vocabulary = sorted({name for t in found for name in t.names})
    index = RareWordIndex(found, document_frequencies(docs, vocabulary), docs.count())
    shared = docs.sparkSession.sparkContext.broadcast(index)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for n_rows, text, starts, ends, names, row in _word_blocks(batch):
                begin = np.searchsorted(row, np.arange(n_rows + 1))
                places, base, labels, score = (defaultdict(x) for x in (list, set, set, float))
                for at, word, template, share in shared.value.matches(text, starts, ends, names, row):
                    if template.base:
                        places[at].append(word - int(begin[at]))
                        base[at].add(template.label)
                    labels[at].add(template.label)
                    score[at] = max(score[at], share)
                for at in range(n_rows):
                    spots = places.get(at, ())
                    out.append((
                        int(begin[at + 1] - begin[at]), len(spots), min(spots, default=None), max(spots, default=None),
                        ",".join(sorted(base.get(at, ()))), ",".join(sorted(labels.get(at, ()))), score.get(at, 0.0),
                    ))
            kinds = [pa.int64()] * 4 + [pa.string()] * 2 + [pa.float64()]
            columns = [pa.array(c, kind) for c, kind in zip(zip(*out, strict=True) if out else [()] * 7, kinds, strict=True)]
            names = ["n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score"]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *columns], ["doc_id", *names])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        scan,
        f"doc_id {kind}, n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, score double",
    )


def license_report(spark: SparkSession, folder: str) -> DataFrame:
    """Licence phrases, labels and scores of every document of the corpus."""
    return scan_licenses(tables.read(spark, folder, "documents"))
