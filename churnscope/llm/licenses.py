"""Finding licence notices in documents, by MinHash bands over overlapping windows of words.

A text is cut into windows that overlap by half, so that every notice lies wholly within one.
Notices are searched in classes of similar length, each with windows of its own size.
Window and notice meet in a band if the smallest of their word pairs, under that band's hash,
is the same.  The number of bands follows from how much of a window the shortest notice
fills, so that a window with a notice is found with the probability asked for.  What is found
is verified exactly: the share of the notice's word pairs that the window holds.  Only
DataFrame functions are used.
"""

from __future__ import annotations

import math
import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, functions as F

#: Short notices by licence: identifier, family, text.
NOTICES = (
    ("Apache-2.0", "apache", "Licensed under the Apache License, Version 2.0."),
    ("MIT", "mit", "Released under the MIT License."),
    ("BSD-3-Clause", "bsd", "Licensed under the BSD 3-Clause License."),
    ("BSD-2-Clause", "bsd", "Licensed under the BSD 2-Clause License."),
    ("GPL-2.0", "gpl", "This work is licensed under the GNU General Public License, version 2."),
    ("GPL-3.0", "gpl", "This work is licensed under the GNU General Public License, version 3."),
    ("LGPL-3.0", "gpl", "This work is licensed under the GNU Lesser General Public License, version 3."),
    ("AGPL-3.0", "gpl", "This work is licensed under the GNU Affero General Public License, version 3."),
    ("MPL-2.0", "mpl", "Licensed under the Mozilla Public License, Version 2.0."),
    ("CC0-1.0", "cc", "Released under CC0 1.0."),
    ("CC-BY-4.0", "cc", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "cc", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-ND-4.0", "cc", "Licensed under CC BY-ND 4.0."),
    ("CC-BY-NC-4.0", "cc", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-NC-SA-4.0", "cc", "Licensed under CC BY-NC-SA 4.0."),
    ("MIT", "mit", "Licensed under the MIT License."),
)

#: Usual headers of source files, by licence.
_GNU_HEADER = (
    "This program is free software: you can redistribute it and/or modify it under the terms of the GNU {0} Public License as "
    "published by the Free Software Foundation, either version {1} of the License, or (at your option) any later version. This "
    "program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty of "
    "MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU {0} Public License for more details.")
HEADERS = (
    ("Apache-2.0", "apache",
     "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the "
     "License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law "
     "or agreed to in writing, software distributed under the License is distributed on an \"AS IS\" BASIS, WITHOUT WARRANTIES OR "
     "CONDITIONS OF ANY KIND, either express or implied."),
    ("GPL-2.0", "gpl", _GNU_HEADER.format("General", "2")),
    ("GPL-3.0", "gpl", _GNU_HEADER.format("General", "3")),
    ("LGPL-2.1", "gpl", _GNU_HEADER.format("Lesser General", "2.1")),
    ("LGPL-3.0", "gpl", _GNU_HEADER.format("Lesser General", "3")),
    ("AGPL-3.0", "gpl", _GNU_HEADER.format("Affero General", "3")),
    ("MPL-2.0", "mpl",
     "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not distributed "
     "with this file, You can obtain one at http://mozilla.org/MPL/2.0/."),
)

#: The passages of the licences' own texts that tell them apart.
_BSD_TERMS = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following "
    "conditions are met: 1. Redistributions of source code must retain the above copyright notice, this list of conditions and the "
    "following disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and "
    "the following disclaimer in the documentation and/or other materials provided with the distribution.")
TEXTS = (
    ("MIT", "mit",
     "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation "
     "files (the \"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, "
     "modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software "
     "is furnished to do so, subject to the following conditions: The above copyright notice and this permission notice shall be "
     "included in all copies or substantial portions of the Software."),
    ("ISC", "isc",
     "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, "
     "provided that the above copyright notice and this permission notice appear in all copies."),
    ("BSD-2-Clause", "bsd", _BSD_TERMS),
    ("BSD-3-Clause", "bsd", _BSD_TERMS +
     " 3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products "
     "derived from this software without specific prior written permission."),
    ("Apache-2.0", "apache",
     "\"License\" shall mean the terms and conditions for use, reproduction, and distribution as defined by Sections 1 through 9 of "
     "this document. \"Licensor\" shall mean the copyright owner or entity authorized by the copyright owner that is granting the License."),
    ("GPL-2.0", "gpl",
     "The licenses for most software are designed to take away your freedom to share and change it. By contrast, the GNU General "
     "Public License is intended to guarantee your freedom to share and change free software--to make sure the software is free for "
     "all its users."),
    ("GPL-3.0", "gpl",
     "The GNU General Public License is a free, copyleft license for software and other kinds of works. The licenses for most "
     "software and other practical works are designed to take away your freedom to share and change the works."),
    ("Unlicense", "unlicense",
     "This is free and unencumbered software released into the public domain. Anyone is free to copy, modify, publish, use, compile, "
     "sell, or distribute this software, either in source code form or as a compiled binary, for any purpose, commercial or "
     "non-commercial, and by any means."),
)

#: Machine-readable tags of all licences above.
TAGS = tuple(dict.fromkeys((name, family, f"SPDX-License-Identifier: {name}") for name, family, _ in NOTICES + HEADERS + TEXTS))
TEMPLATES = NOTICES + HEADERS + TEXTS + TAGS
#: The longest notice of a class is up to this many times as long as its shortest.
CLASS_SPAN = 3


def words_of(text: Column) -> Column:
    """Lower-case runs of letters and digits."""
    return F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{N}]+"), F.lit(0))


def word_pairs(words: Column) -> Column:
    """Every word with the next one, in order; none for fewer than two words."""
    return F.slice(F.zip_with(words, F.slice(words, 2, F.greatest(F.size(words), F.lit(1))), lambda a, b: F.concat_ws(" ", a, b)),
                   F.lit(1), F.greatest(F.size(words) - 1, F.lit(0)))


def bands_for(shortest: int, window: int, containment: float, probability: float) -> int:
    """Bands of one row that find a window holding ``containment`` of a notice of ``shortest`` pairs."""
    shared = math.ceil(containment * shortest)
    return math.ceil(math.log(1 - probability) / math.log(1 - shared / (window + shortest - shared)))


def band_keys(pairs: Column, bands: int) -> Column:
    """The smallest hash of the pairs in each band, with the band's number."""
    return F.transform(F.sequence(F.lit(0), F.lit(bands - 1)),
                       lambda band: F.xxhash64(band, F.array_min(F.transform(pairs, lambda p: F.xxhash64(band, p)))))


def length_classes(notices: Sequence[tuple[str, str, str]]) -> list[tuple[int, list[tuple[str, str, list[str]]]]]:
    """The notices as sets of word pairs, those of similar length together, with the greatest length of each class."""
    classes: list[tuple[int, list[tuple[str, str, list[str]]]]] = []
    sized = []
    for name, family, notice in notices:
        words = re.findall(r"[^\W_]+", notice.lower())
        sized.append((len(words) - 1, name, family, list(dict.fromkeys(map(" ".join, zip(words, words[1:]))))))
    shortest = 0
    for count, name, family, pairs in sorted(sized):
        if not classes or count > CLASS_SPAN * shortest:
            classes.append((count, []))
            shortest = count
        classes[-1] = (count, [*classes[-1][1], (name, family, pairs)])
    return classes


def telling_pairs(pairs: list[str], containment: float) -> list[str]:
    """So many of a notice's longest pairs that no text with ``containment`` of all its pairs lacks every one of them."""
    spare = len(pairs) - math.ceil(containment * len(pairs))
    return sorted(pairs, key=lambda pair: (-len(pair), pair))[:spare + 1]


def windows_to_search(pairs: Column, step: int, notices: list[tuple[str, str, list[str]]], containment: float) -> Column:
    """Windows of twice ``step`` pairs that hold a telling pair of one of the notices."""
    starts = F.sequence(F.lit(0), F.greatest(F.size(pairs) - 1, F.lit(0)), F.lit(step))
    windows = F.transform(starts, lambda start: F.struct(start.alias("start"), F.slice(pairs, start + 1, F.lit(2 * step)).alias("held")))
    telling = _any_telling(notices, containment)
    return F.when(F.arrays_overlap(pairs, telling), F.filter(windows, lambda w: F.arrays_overlap(w["held"], telling))).otherwise(F.array())


def _any_telling(notices: list[tuple[str, str, list[str]]], containment: float) -> Column:
    return F.array(*map(F.lit, sorted({pair for _, _, wanted in notices for pair in telling_pairs(wanted, containment)})))


def scan_licenses(docs: DataFrame, notices: Sequence[tuple[str, str, str]] = TEMPLATES, containment: float = 0.9,
                  probability: float = 0.9999, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document and licence found: key, ``license``, ``containment``, ``first_word`` (from 0).

    ``containment`` is the highest share of a notice's word pairs within one window.  Among
    notices of one family at the same place only those with the most pairs in common count, as
    they differ in a word or two, or one holds the other.  Null, empty and one-word texts hold
    none; rows with equal keys count as one document.  Case, punctuation and line breaks make no
    difference.
    """
    classes = length_classes(notices)
    known = [notice for _, group in classes for notice in group]
    pairs = docs.select(F.col(key).alias("_key"), F.monotonically_increasing_id().alias("_row"), word_pairs(words_of(F.col(text))).alias("pairs"))
    windows = pairs.where(F.arrays_overlap("pairs", _any_telling(known, containment))).select("_key", "_row", F.explode(F.concat(
        *[windows_to_search(F.col("pairs"), step, group, containment) for step, group in classes])).alias("w")).select("_key", "_row", "w.*")
    bands = max(bands_for(min(len(wanted) for _, _, wanted in group), 2 * step, containment, probability) for step, group in classes)
    keyed = windows.withColumn("band", F.explode(F.array_distinct(band_keys(F.col("held"), bands))))
    filed = docs.sparkSession.createDataFrame(known, "license string, family string, wanted array<string>").withColumn(
        "band", F.explode(band_keys(F.col("wanted"), bands)))
    common = F.size(F.array_intersect("wanted", "held"))
    matched = F.transform("held", lambda p: F.array_contains("wanted", p))
    first, last = F.array_position(matched, True) - 1, F.size("held") - F.array_position(F.reverse(matched), True)
    # The notices are a constant of this module or an argument of the same kind: always few.
    met = keyed.join(F.broadcast(filed), "band").select(
        "_key", "_row", "family", "license", common.alias("common"), (common / F.size("wanted")).alias("containment"),
        (F.col("start") + first).cast("long").alias("first_word"), (F.col("start") + last).cast("long").alias("last_word")
    ).where(F.col("containment") >= containment)
    # Notices at the same place begin less than the longest window apart: in the same cell or the next.
    shown = met.select("_key", "_row", "family", F.explode(F.array(*map(F.lit, (-1, 0, 1)))).alias("away"),
                       F.floor(F.col("first_word") / (2 * classes[-1][0])).alias("cell"),
                       F.struct("license", "common", "containment", "first_word", "last_word").alias("hit"))
    judged = shown.groupBy("_key", "_row", "family", (F.col("cell") + F.col("away")).alias("cell")).agg(
        F.collect_set("hit").alias("near"), F.collect_set(F.when(F.col("away") == 0, F.col("hit"))).alias("own"))
    best = F.filter("own", lambda h: ~F.exists("near", lambda n: (n["common"] > h["common"]) & (
        n["first_word"] <= h["last_word"]) & (n["last_word"] >= h["first_word"])))
    hits = judged.select("_key", F.explode(best).alias("f")).select("_key", "f.*")
    return (hits.groupBy(F.col("_key").alias(key), "license")
            .agg(F.max("containment").alias("containment"), F.min("first_word").alias("first_word")))
