"""Licences of files: from their own notices, else from the nearest directory above.

Lines of a file, and passages of several short lines as in wrapped headers and licence files, are compared with
known licence notices by the cosine of their TF-IDF vectors. A file named like
a licence file speaks for its directory; files without a notice of their own inherit from the nearest directory
above them that has one. All steps are Spark expressions and joins.

Only lines that can reach the required cosine are split into terms: of each notice's terms, the longest (the rarest
in ordinary text) are taken until the others have too little weight, and a line must have one of them.
"""

from __future__ import annotations

import math
import re
from collections import Counter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_GNU_HEADER = (
    "This program is free software: you can redistribute it and/or modify it under the terms of the GNU {} as published by "
    "the Free Software Foundation, either version {} of the License, or (at your option) any later version."
)
_BSD = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met: "
    "Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer."
)
_IDS = "Apache-2.0 MIT BSD-2-Clause BSD-3-Clause ISC MPL-2.0 GPL-2.0 GPL-3.0 LGPL-3.0 AGPL-3.0 CC-BY-4.0 CC-BY-SA-4.0 CC-BY-NC-4.0 CC0-1.0 Unlicense".split()
#: SPDX id and notice: tags, titles of licence files, and what file headers and licence files commonly say.
NOTICES = [
    *[(license_id, f"SPDX-License-Identifier: {license_id}") for license_id in _IDS],
    ("MIT", "MIT License"),
    ("ISC", "ISC License"),
    ("BSD-2-Clause", "BSD 2-Clause License"),
    ("BSD-3-Clause", "BSD 3-Clause License"),
    ("Apache-2.0", "Apache License Version 2.0, January 2004"),
    ("MPL-2.0", "Mozilla Public License Version 2.0"),
    ("GPL-2.0", "GNU GENERAL PUBLIC LICENSE Version 2, June 1991"),
    ("GPL-3.0", "GNU GENERAL PUBLIC LICENSE Version 3, 29 June 2007"),
    ("LGPL-3.0", "GNU LESSER GENERAL PUBLIC LICENSE Version 3, 29 June 2007"),
    ("AGPL-3.0", "GNU AFFERO GENERAL PUBLIC LICENSE Version 3, 19 November 2007"),
    ("GPL-2.0", _GNU_HEADER.format("General Public License", 2)),
    ("GPL-3.0", _GNU_HEADER.format("General Public License", 3)),
    ("LGPL-3.0", _GNU_HEADER.format("Lesser General Public License", 3)),
    ("AGPL-3.0", _GNU_HEADER.format("Affero General Public License", 3)),
    ("BSD-3-Clause", _BSD),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in compliance with the License."),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"),
    ("BSD-3-Clause", "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file."),
    ("BSD-3-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:"),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("LGPL-3.0", "This work is licensed under the GNU Lesser General Public License, version 3."),
    ("AGPL-3.0", "This work is licensed under the GNU Affero General Public License, version 3."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC0-1.0", "To the extent possible under law, the author has waived all copyright and related rights to this work."),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
]
MIN_COSINE = 0.8
#: Most lines of a wrapped notice, and most characters of each.
PASSAGE_LINES = 6
WRAPPED_CHARS = 120
#: Words that ordinary English text is full of: they select lines only where nothing else would do.
FUNCTION_WORDS = frozenset("a an and any as at be by for from has if in is it may not of on or that the this to under use was were with you".split())
TERM = r"[a-z]+|[0-9]+(?:\.[0-9]+)*"
LICENCE_FILE = r"(?i)^(licen[cs]e|copying|notice)s?([.\-_].*)?$"


def idf(notices: list[tuple[str, str]]) -> tuple[dict[str, float], float]:
    """Weight of each term over the notices, and that of terms none of them has."""
    seen = Counter(t for _, text in notices for t in set(re.findall(TERM, text.lower())))
    weight = lambda n: math.log((1 + len(notices)) / (1 + n)) + 1
    return {t: weight(n) for t, n in seen.items()}, weight(0)


def notice_vectors(notices: list[tuple[str, str]]) -> list[tuple[int, str, str, float]]:
    """``notice, license, term, weight`` with each notice's weights scaled to length 1."""
    weights, _ = idf(notices)
    rows = []
    for i, (license_id, text) in enumerate(notices):
        vector = {t: n * weights[t] for t, n in Counter(re.findall(TERM, text.lower())).items()}
        size = math.sqrt(sum(w * w for w in vector.values()))
        rows += [(i, license_id, t, w / size) for t, w in vector.items()]
    return rows


def required_terms(notices: list[tuple[str, str]], min_cosine: float) -> list[str]:
    """Terms of which a line must have one to reach ``min_cosine`` with any notice."""
    vectors: dict[int, list[tuple[float, str]]] = {}
    for i, _, term, weight in notice_vectors(notices):
        vectors.setdefault(i, []).append((weight, term))
    needed = set()
    for vector in vectors.values():
        rest = 1.0
        for weight, term in sorted(vector, key=lambda v: (v[1] in FUNCTION_WORDS, -len(v[1]), v)):
            if rest < min_cosine**2:
                break
            needed.add(term)
            rest -= weight * weight
    return sorted(needed)


def _terms(text: Column) -> Column:
    return F.regexp_extract_all(F.lower(text), F.lit(f"({TERM})"), F.lit(1))


def _passages(text: Column, pattern: str) -> Column:
    """Lines that have one of the terms needed, and runs of up to ``PASSAGE_LINES`` short lines that begin at such a line or just before."""

    def around(lines: Column) -> Column:
        short = lambda i: F.coalesce(F.length(F.get(lines, i)) <= WRAPPED_CHARS, F.lit(False))
        at = F.filter(F.sequence(F.lit(0), F.size(lines) - 1), lambda i: F.get(lines, i).rlike(pattern))
        runs = lambda i: F.flatten(F.transform(F.array(i, i - 1), lambda first: F.transform(
            F.sequence(F.lit(2), F.lit(PASSAGE_LINES)), lambda n: F.when((first >= 0) & short(i), F.slice(lines, F.greatest(first, F.lit(0)) + 1, n))
        )))
        wrapped = F.filter(F.flatten(F.transform(at, runs)), lambda run: run.isNotNull() & F.forall(run, lambda line: F.length(line) <= WRAPPED_CHARS))
        return F.concat(F.transform(at, lambda i: F.get(lines, i)), F.transform(wrapped, lambda run: F.array_join(run, " ")))

    return F.when(text.rlike(pattern), F.element_at(F.transform(F.array(F.split(text, "\n")), around), 1))


def own_notices(files: DataFrame, id_col: str, notices: list[tuple[str, str]], min_cosine: float) -> DataFrame:
    """``id, license, cosine``: the best notice among each file's ``lines``."""
    spark = files.sparkSession
    weights, unknown = idf(notices)
    vectors = spark.createDataFrame(notice_vectors(notices), "notice int, license string, term string, weight double")
    idf_table = spark.createDataFrame(list(weights.items()), "term string, idf double")
    lines = files.select(F.col(id_col).alias("id"), F.explode(F.array_distinct("lines")).alias("line"))
    distinct = lines.select("line").distinct()  # the same notice stands in very many files
    terms = distinct.select("line", F.explode(_terms(F.col("line"))).alias("term")).groupBy("line", "term").count()
    weighed = terms.join(F.broadcast(idf_table), "term", "left").withColumn("tfidf", F.col("count") * F.coalesce("idf", F.lit(unknown)))
    sizes = weighed.groupBy("line").agg(F.sqrt(F.sum(F.col("tfidf") * F.col("tfidf"))).alias("size"))
    products = weighed.join(F.broadcast(vectors), "term").groupBy("line", "notice", "license").agg(F.sum(F.col("tfidf") * F.col("weight")).alias("product"))
    cosines = products.join(sizes, "line").withColumn("cosine", F.col("product") / F.col("size")).where(F.col("cosine") >= min_cosine)
    best = lambda: F.max_by(F.struct("license", "cosine"), F.struct("cosine", -F.col("notice"))).alias("best")
    by_line = cosines.groupBy("line").agg(best(), F.max_by("notice", F.struct("cosine", -F.col("notice"))).alias("notice"))
    found = lines.join(by_line, "line").select("id", "notice", "best.license", "best.cosine")
    return found.groupBy("id").agg(best()).select("id", "best.license", "best.cosine")


def file_licenses(files: DataFrame, id_col: str = "path", path_col: str = "path", text_col: str = "text", notices: list[tuple[str, str]] = NOTICES, min_cosine: float = MIN_COSINE) -> DataFrame:
    """``id, path, license, cosine, license_from`` for every row of ``files``.

    ``license_from`` is ``file`` for a notice of its own, else the directory it is inherited from (``/``: the top), or null
    without a licence. Null texts have no notice, null paths no directory. Several licence files of one directory: the one
    with the highest cosine counts, then the first by path. Repeated ids share their notices. Whole texts are read.
    """
    needed = "|".join(re.escape(t) for t in required_terms(notices, min_cosine))
    pattern = rf"(?i)(?<![a-z0-9])(?:{needed})(?![a-z0-9])"
    lines = _passages(F.col(text_col), pattern)
    parts = F.split(F.trim(F.col(path_col), F.lit("/")), "/")
    read = files.select(
        F.col(id_col).alias("id"), F.col(path_col).alias("path"), F.array_join(F.slice(parts, 1, F.size(parts) - 1), "/").alias("directory"), F.element_at(parts, -1).alias("name"), lines.alias("lines")
    ).checkpoint()  # texts are read once; what follows needs the few lines only
    own = own_notices(read.where("lines IS NOT NULL AND id IS NOT NULL"), "id", notices, min_cosine)
    marked = read.drop("lines").join(own, "id", "left")

    speaks = marked.where(F.col("license").isNotNull() & F.col("name").rlike(LICENCE_FILE))
    first = F.min_by(F.struct("license", "cosine"), F.struct(-F.col("cosine"), F.col("path"))).alias("given")
    directories = speaks.groupBy(F.col("directory").alias("above")).agg(first)
    folders = read.where("directory IS NOT NULL").select("directory").distinct()
    above = folders.select("directory", F.split("directory", "/").alias("parts")).select(
        "directory", F.posexplode(F.transform(F.sequence(F.lit(0), F.size("parts")), lambda n: F.array_join(F.slice("parts", 1, n), "/"))).alias("depth", "above")
    )
    inherited = above.join(directories, "above").groupBy("directory").agg(F.max_by(F.struct("above", "given"), "depth").alias("nearest"))
    return marked.join(inherited, "directory", "left").select(
        "id",
        "path",
        F.coalesce("license", "nearest.given.license").alias("license"),
        F.coalesce("cosine", "nearest.given.cosine").alias("cosine"),
        F.when(F.col("license").isNotNull(), "file").otherwise(F.concat(F.lit("/"), "nearest.above")).alias("license_from"),
    )
