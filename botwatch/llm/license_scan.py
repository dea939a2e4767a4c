"""License scans: which license covers each file of a folder tree?

Lines, paragraphs and comments that mention licensing are compared with short
notices and full licences by the cosine of their TF-IDF vectors; the best
template above a threshold is the file's own license.  Licence files are first
compared as a whole.  A file without a license inherits that of the licence
file in its nearest ancestor folder.

Document frequencies count every file.  Only the templates' words are
counted; any other word weighs like one seen in a single file.  Null and
empty texts have no license of their own but inherit; a file without a path
does not inherit.  Repeated rows each get a result.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator, Mapping
from importlib import resources

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from botwatch.llm.tables import stored

# Short notices by SPDX identifier, as projects put them in file headers.
TEMPLATES = {
    "MIT": ("Released under the MIT License.",
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
            "software and associated documentation files, to deal in the Software without "
            "restriction"),
    "Apache-2.0": ("Licensed under the Apache License, Version 2.0.",),
    "GPL-2.0": ("This program is licensed under the GNU General Public License, version 2.",),
    "GPL-3.0": ("This work is licensed under the GNU General Public License, version 3.",),
    "LGPL-3.0": ("Licensed under the GNU Lesser General Public License, version 3.",),
    "AGPL-3.0": ("Licensed under the GNU Affero General Public License, version 3.",),
    "MPL-2.0": ("This Source Code Form is subject to the terms of the Mozilla Public License, "
                "v. 2.0.",),
    "BSD-3-Clause": ("Use of this source code is governed by a BSD-style license.",
                     "Redistribution and use in source and binary forms, with or without "
                     "modification, are permitted"),
    "CC-BY-4.0": ("Licensed under CC BY 4.0.",),
    "CC-BY-SA-4.0": ("Licensed under CC BY-SA 4.0.",),
    "CC-BY-NC-4.0": ("Licensed under CC BY-NC 4.0.",),
    "CC0-1.0": ("Released into the public domain under CC0 1.0.",),
}
# The paragraph that starts the header of a file under a GNU license.
GNU_HEADER = ("This program is free software: you can redistribute it and/or modify it under the terms "
              "of the GNU {} as published by the Free Software Foundation, either version {} of the "
              "License, or (at your option) any later version.")
GNU = {
    "GPL-2.0": ("General Public License", "2"), "GPL-3.0": ("General Public License", "3"),
    "LGPL-2.1": ("Lesser General Public License", "2.1"),
    "LGPL-3.0": ("Lesser General Public License", "3"),
    "AGPL-3.0": ("Affero General Public License", "3"),
}
APACHE_HEADER = ('Licensed under the Apache License, Version 2.0 (the "License"); you may not use this '
                 "file except in compliance with the License. You may obtain a copy of the License at "
                 "http://www.apache.org/licenses/LICENSE-2.0")
COMMENT = re.compile(r"^\s*(?:/\*+|\*+/?|//+|#+|--+|;+|%+|<!--|\"{3}|'{3})(?=\s|$)|\s*(?:\*+/|-->)\s*$")
CONDITIONS = re.compile(r"^(Permission is hereby|Redistribution and use).*?(?=^TH(E|IS) SOFTWARE IS)",
                        re.M | re.S)
MARK = re.compile(r"licen[sc]e|permission is hereby|redistribution and use|public domain", re.I)
WORD = re.compile(r"[a-z]+|\d+(?:\.\d+)*")
LICENSE_FILES = r"(?i)^(licen[sc]e|copying)([.-][a-z0-9.]*)?$"


def _words(text: str) -> list[str]:
    return WORD.findall(text.lower())


def _unit(words: list[str], rarity: Mapping[str, float], default: float) -> dict[str, float]:
    """TF-IDF vector of length one; empty for no words."""
    vector = {w: n * rarity.get(w, default) for w, n in Counter(words).items()}
    size = math.sqrt(sum(x * x for x in vector.values()))
    return {w: x / size for w, x in vector.items()}


def full_templates() -> dict[str, tuple[str, ...]]:
    """Short notices, file headers and full licences by SPDX identifier."""
    known = {name: [*notices] for name, notices in TEMPLATES.items()}
    for name, (title, version) in GNU.items():
        known.setdefault(name, []).append(GNU_HEADER.format(title, version))
    known["Apache-2.0"].append(APACHE_HEADER)
    for file in resources.files("botwatch.llm").joinpath("licenses").iterdir():
        text = file.read_text(encoding="utf-8")
        known.setdefault(file.name.removesuffix(".txt"), []).append(text)
        if file.name == "GPL-3.0.txt":  # the Affero license differs in its name and one section
            known["AGPL-3.0"].append(re.sub(r"(?i)(GNU\s+)(General)", r"\1Affero \2", text))
        conditions = CONDITIONS.search(text)
        if conditions:  # headers often leave out the disclaimer
            known[file.name.removesuffix(".txt")].append(conditions[0])
    return {name: tuple(texts) for name, texts in known.items()}


def blocks(text: str) -> Iterator[str]:
    """Neighbouring lines joined, without comment marks: every paragraph and every whole comment."""
    paragraph, comment, inside, before = [], [], False, False
    for line in [*text.splitlines(), ""]:
        plain = COMMENT.sub("", line).strip()
        inside = inside or line.lstrip().startswith("/*")
        marked = inside or plain != line.strip()
        inside = inside and "*/" not in line
        if paragraph and (not plain or marked != before):
            yield " ".join(paragraph)
            paragraph = []
        if comment and not marked:
            yield " ".join(comment)
            comment = []
        if plain:
            paragraph.append(plain)
            if marked:
                comment.append(plain)
        before = marked
    if comment:
        yield " ".join(comment)


def word_rarity(files: DataFrame, vocabulary: set[str], text_col: str) -> tuple[dict, float]:
    """Inverse document frequency of the given words over all files, and that of a word seen once."""

    def run(batches):
        for batch in batches:
            seen = Counter()
            for text in batch.column(0).to_pylist():
                seen.update(vocabulary.intersection(_words(text or "")))
            yield pa.RecordBatch.from_pydict({
                "word": pa.array([*seen, ""], pa.string()),
                "n": pa.array([*seen.values(), batch.num_rows], pa.int64())})

    rows = (files.select(text_col).mapInArrow(run, "word string, n bigint")
            .groupBy("word").agg(F.sum("n").alias("n")).collect())  # at most the vocabulary
    counts = {r["word"]: r["n"] for r in rows}
    total = counts.pop("", 0)
    return ({w: math.log((1 + total) / (1 + counts.get(w, 0))) + 1 for w in vocabulary},
            math.log((1 + total) / 2) + 1)


def scan(files: DataFrame, text_col: str = "text", path_col: str = "path",
         templates: Mapping[str, tuple[str, ...]] | None = None,
         threshold: float = 0.75) -> DataFrame:
    """Each file's columns in ``row`` and its ``own_license``, ``score`` and ``license``.

    ``inherited_from`` is the folder whose licence file decides, if the file
    has no license of its own.  Among several licence files of a folder the
    best match counts, ties by name.
    """
    templates = full_templates() if templates is None else templates
    words = {w for notices in templates.values() for t in notices for w in _words(t)}
    rarity, default = word_rarity(files, words, text_col)
    known = [(name, _unit(_words(t), rarity, default))
             for name, notices in sorted(templates.items()) for t in notices]

    def best_of(pieces: set[str]) -> tuple[float, str]:
        best = (0.0, "")
        for piece in pieces:
            vector = _unit(_words(piece), rarity, default)
            best = max([best, *[(sum(x * t[w] for w, x in vector.items() if w in t), name)
                                for name, t in known]])
        return best

    def match(text: str, whole: bool) -> tuple[str | None, float]:
        if not MARK.search(text):
            return None, 0.0
        best = best_of({text}) if whole else (0.0, "")
        if best[0] < threshold:
            lines = [x for x in text.splitlines() if MARK.search(x)]
            parts = [s for x in lines for s in re.split(r"(?<=[.;])\s+(?=[A-Z])", x)]
            best = max(best, best_of({*lines, *parts, *filter(MARK.search, blocks(text))}))
        return (best[1], best[0]) if best[0] >= threshold else (None, best[0])

    def run(batches):
        for batch in batches:
            found = [match(t or "", bool(whole)) for t, whole in
                     zip(batch.column(1).to_pylist(), batch.column(2).to_pylist(), strict=True)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([f[0] for f in found], pa.string()),
                 pa.array([f[1] for f in found], pa.float64())], ["row", "own_license", "score"])

    rest = [c for c in files.columns if c != text_col]
    plain = files.select(F.struct(*rest).alias("row"), F.col(text_col).alias("text"),
                         F.regexp_extract(path_col, r"[^/]*$", 0).rlike(LICENSE_FILES).alias("whole"))
    kind = plain.schema["row"].dataType.simpleString()
    path = F.col(f"row.{path_col}")
    # Stored without the texts: the files are matched once, and the result is read three times.
    own = (stored(plain.mapInArrow(run, f"row {kind}, own_license string, score double"), "own-licenses")
           .select("*", F.regexp_extract(path, r"^(.*/)?[^/]*$", 1).alias("folder"),
                   F.regexp_extract(path, r"[^/]*$", 0).alias("name")))
    licensed = (own.where(F.col("name").rlike(LICENSE_FILES) & F.col("own_license").isNotNull())
                .groupBy("folder").agg(F.max_by("own_license", F.struct("score", "own_license"))
                                       .alias("license")))
    # Each distinct folder looks for its nearest licensed ancestor, itself included.
    steps = F.split("folder", "/")
    ancestors = (own.select("folder").where("folder is not null").distinct()
                 .select("folder", F.explode(F.transform(
                     F.sequence(F.lit(0), F.size(steps) - 1),
                     lambda n: F.concat(F.array_join(F.slice(steps, 1, n), "/"),
                                        F.when(n > 0, "/").otherwise("")))).alias("ancestor")))
    nearest = (ancestors.join(licensed.withColumnRenamed("folder", "ancestor"), "ancestor")
               .groupBy("folder").agg(F.max_by(F.struct("ancestor", "license"),
                                               F.length("ancestor")).alias("near")))
    return (own.join(nearest, "folder", "left")
            .select("row", "own_license", "score",
                    F.coalesce("own_license", "near.license").alias("license"),
                    F.when(F.col("own_license").isNull(), F.col("near.ancestor"))
                    .alias("inherited_from")))
