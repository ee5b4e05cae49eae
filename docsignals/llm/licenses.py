"""Find license notices in documents, with DataFrame functions only.

Words fall into overlapping windows. Each window has a MinHash value for each of ``BANDS``
seeds over its shingles; a notice is retrieved when it shares a value with a window. A
window of ``WINDOW`` words that holds one shingle of a notice and none of another kind
agrees in a band with a chance of 1/4 at least, so 32 bands miss it once in 10,000. Exact
containment of the notice's shingles then decides.

Only windows with an anchor are looked at: a set of words of which every shingle of
every notice holds one, so no window without them can match.
"""

from __future__ import annotations

import json
import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SHINGLE = 5
WINDOW = 8
STRIDE = 4  # any five words lie within one window
BANDS = 32
CONTAINED = 0.8
WORD = r"[\p{L}\p{N}]+(?:[.\-][\p{L}\p{N}]+)*"
_VERBS = ("licensed", "released", "distributed", "available", "published", "provided")
# names in short notices, by license identifier
_NAMES = {
    "MIT": ("the MIT License",),
    "Apache-2.0": ("the Apache License, Version 2.0", "the Apache License 2.0", "the Apache 2.0 License"),
    "GPL-2.0": ("the GNU General Public License, version 2", "the GNU General Public License v2", "the GNU GPL v2", "the GPLv2 license"),
    "GPL-3.0": ("the GNU General Public License, version 3", "the GNU General Public License v3", "the GNU GPL v3", "the GPLv3 license"),
    "LGPL-2.1": ("the GNU Lesser General Public License, version 2.1", "the GNU LGPL v2.1"),
    "LGPL-3.0": ("the GNU Lesser General Public License, version 3", "the GNU LGPL v3"),
    "AGPL-3.0": ("the GNU Affero General Public License, version 3", "the GNU AGPL v3"),
    "BSD": ("the BSD License", "the 3-clause BSD License", "the 2-clause BSD License", "the BSD 3-clause License", "the BSD 2-clause License"),
    "ISC": ("the ISC License",),
    "MPL-2.0": ("the Mozilla Public License, version 2.0", "the Mozilla Public License 2.0"),
    "CC-BY-4.0": ("CC BY 4.0", "a Creative Commons Attribution 4.0 International License"),
    "CC-BY-SA-4.0": ("CC BY-SA 4.0", "a Creative Commons Attribution-ShareAlike 4.0 International License"),
    "CC-BY-NC-4.0": ("CC BY-NC 4.0", "a Creative Commons Attribution-NonCommercial 4.0 International License"),
}
_GNU = "terms of the GNU {} as published by the Free Software Foundation, either version {} of the License"
# passages that file headers and the licenses themselves hold
_PASSAGES = {
    "MIT-permission": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files",
    "GPL-2.0-or-later": _GNU.format("General Public License", "2"),
    "GPL-3.0-or-later": _GNU.format("General Public License", "3"),
    "LGPL-2.1-or-later": _GNU.format("Lesser General Public License", "2.1"),
    "LGPL-3.0-or-later": _GNU.format("Lesser General Public License", "3"),
    "AGPL-3.0-or-later": _GNU.format("Affero General Public License", "3"),
    "BSD": "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met",
    "ISC": "distribute this software for any purpose with or without fee is hereby granted",
    "Unlicense": "This is free and unencumbered software released into the public domain",
    "CC0-1.0": "has waived all copyright and related or neighboring rights to this work",
    "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
}
# usual wordings of each license
NOTICES = {
    license: (*(f"{verb} under {name}" for name in _NAMES.get(license, ()) for verb in _VERBS), *filter(None, [_PASSAGES.get(license)]))
    for license in {**_NAMES, **_PASSAGES}
}


def _words(text: Column) -> Column:
    return F.regexp_extract_all(F.lower(text), F.lit(f"({WORD})"), F.lit(1))


def _shingles(words: Column) -> Column:
    """Distinct hashes of each ``SHINGLE`` words in a row; none for fewer words."""
    starts = F.when(F.size(words) >= SHINGLE, F.sequence(F.lit(1), F.size(words) - SHINGLE + 1)).otherwise(F.array().cast("array<int>"))
    return F.array_distinct(F.transform(starts, lambda i: F.xxhash64(F.array_join(F.slice(words, i, SHINGLE), " "))))


def _bands(shingles: Column) -> Column:
    """The least hash of any shingle under each seed."""

    def least(seed: int) -> Column:
        return F.array_min(F.transform(shingles, lambda s: F.xxhash64(s, F.lit(seed))))

    return F.array(*map(least, range(BANDS)))


def _windows(words: Column, stride: int) -> Column:
    """Windows that together hold every shingle of the text."""
    last = F.greatest(F.lit(1), F.size(words) - SHINGLE + 1)
    return F.transform(F.sequence(F.lit(1), last, F.lit(stride)), lambda i: F.slice(words, i, WINDOW))


def _anchors(notices: list[str]) -> list[str]:
    """Words of which every shingle of every notice holds one: the longest of each shingle."""
    anchors: set[str] = set()
    for notice in notices:
        words = re.findall(r"[^\W_]+(?:[.\-][^\W_]+)*", notice.lower())
        for i in range(len(words) - SHINGLE + 1):
            if anchors.isdisjoint(words[i : i + SHINGLE]):
                anchors.add(max(words[i : i + SHINGLE], key=len))
    return sorted(anchors)


def _templates(spark: SparkSession, notices: dict[str, tuple[str, ...]]) -> Column:
    """Each license with the shingles of its wordings and the bands of their windows, as one constant."""
    pairs = [F.struct(F.lit(k).alias("license"), F.lit(v).alias("notice")) for k, wordings in notices.items() for v in wordings]
    rows = spark.range(1).select(F.inline(F.array(*pairs)))
    words = rows.select("license", _words(F.col("notice")).alias("words"))
    hashed = words.select(
        "license",
        _shingles(F.col("words")).alias("shingles"),
        F.array_distinct(F.flatten(F.transform(_windows(F.col("words"), 1), lambda w: _bands(_shingles(w))))).alias("bands"),
    )
    wordings: dict[str, list[tuple]] = {}
    for r in hashed.collect():  # one row for each wording
        if r.shingles:
            wordings.setdefault(r.license, []).append((r.shingles, r.bands))
    kind = "array<struct<license:string,wordings:array<struct<shingles:array<bigint>,bands:array<bigint>>>>>"
    values = [{"license": k, "wordings": [{"shingles": a, "bands": b} for a, b in v]} for k, v in wordings.items()]
    return F.from_json(F.lit(json.dumps(values)), kind)


def find_licenses(docs: DataFrame, notices: dict[str, str | tuple[str, ...]] | None = None, least: float = CONTAINED) -> DataFrame:
    """License notices in each document, one row for each document and license.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Returns ``doc_id``,
    ``license`` and ``containment``, the share of a notice's five-word shingles that the text
    holds, at least ``least``; of a license with several wordings the best counts. Case and punctuation do not count. Notices under five words
    are not looked for. Null and empty texts give no row; repeated rows give repeated rows.
    """
    notices = {k: (v,) if isinstance(v, str) else v for k, v in (NOTICES if notices is None else notices).items()}
    anchors = _anchors([wording for wordings in notices.values() for wording in wordings])
    if not anchors:
        return docs.select("doc_id", F.lit("").alias("license"), F.lit(0.0).alias("containment")).limit(0)
    templates = _templates(docs.sparkSession, notices)
    anchored = F.array(*map(F.lit, anchors))
    some = "|".join(re.escape(a) for a in anchors)
    rows = docs.where(F.lower("text").rlike(some)).select("doc_id", _words(F.col("text")).alias("words"))
    near = F.filter(_windows(F.col("words"), STRIDE), lambda w: F.arrays_overlap(w, anchored))
    rows = rows.select("doc_id", F.transform(near, _shingles).alias("windows"))
    rows = rows.select(
        "doc_id",
        F.array_distinct(F.flatten("windows")).alias("shingles"),
        F.array_distinct(F.flatten(F.transform("windows", _bands))).alias("bands"),
    )

    def contained(wording: Column) -> Column:
        return F.size(F.array_intersect(wording["shingles"], F.col("shingles"))) / F.size(wording["shingles"])

    def best(template: Column) -> Column:
        retrieved = F.filter(template["wordings"], lambda w: F.arrays_overlap(w["bands"], F.col("bands")))
        return F.struct(template["license"].alias("license"), F.array_max(F.transform(retrieved, contained)).alias("containment"))

    return rows.select("doc_id", F.inline(F.transform(templates, best))).where(F.col("containment") >= least)
