"""Search for license notices in texts.

A passage and a license template are compared by the Dice coefficient of their sets
of word pairs, after case and punctuation are taken away.  A passage can only reach
the wanted coefficient if it shares enough pairs with a template, which rules out
nearly all templates for nearly all texts before anything is compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricewise.llm.text_arrays import MULTIPLIERS, Words, blocks, mix, utf8_bytes
from pricewise.session import ship_package

DICE = 0.8

#: Notices and headers as their publishers word them.
TEMPLATES = {
    "Apache-2.0": "Licensed under the Apache License, Version 2.0.",
    "Apache-2.0 header": (
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance "
        "with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0"
    ),
    "GPL-3.0": "This work is licensed under the GNU General Public License, version 3.",
    "GPL-3.0 header": (
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public "
        "License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."
    ),
    "MIT": "Released under the MIT License.",
    "MIT text": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation the "
        "rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit "
        "persons to whom the Software is furnished to do so, subject to the following conditions"
    ),
    "BSD text": (
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
        "following conditions are met"
    ),
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0.",
    "CC-BY-4.0": "This work is licensed under a Creative Commons Attribution 4.0 International License.",
    "CC-BY-SA-4.0": "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
    "MPL-2.0 header": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not "
        "distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."
    ),
    "LGPL header": (
        "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General "
        "Public License as published by the Free Software Foundation; either version 2.1 of the License, or (at your option) any later version."
    ),
    "ISC text": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, "
        "provided that the above copyright notice and this permission notice appear in all copies."
    ),
    "CC0-1.0": (
        "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work."
    ),
    "Unlicense text": (
        "This is free and unencumbered software released into the public domain. Anyone is free to copy, modify, publish, use, "
        "compile, sell, or distribute this software, either in source code form or as a compiled binary, for any purpose, "
        "commercial or non-commercial, and by any means."
    ),
    "Apache-2.0 text": (
        "Subject to the terms and conditions of this License, each Contributor hereby grants to You a perpetual, worldwide, "
        "non-exclusive, no-charge, royalty-free, irrevocable copyright license to reproduce, prepare Derivative Works of, "
        "publicly display, publicly perform, sublicense, and distribute the Work and such Derivative Works in Source or Object form."
    ),
    "GPL text": (
        "The GNU General Public License is a free, copyleft license for software and other kinds of works. The licenses for most "
        "software and other practical works are designed to take away your freedom to share and change the works."
    ),
    "All rights reserved": "All rights reserved.",
}

#: Lower case for letters, a space for ASCII punctuation; other bytes stay.
_PLAIN = np.frombuffer(bytes(c if c > 127 or chr(c).isalnum() else 32 for c in bytes(range(256)).lower()), np.uint8)


def word_pairs(data: np.ndarray, offsets: np.ndarray) -> tuple[Words, np.ndarray]:
    """Words of the texts without case and punctuation, and a hash of each with the next
    word (0 for the last word of a text)."""
    words = Words(_PLAIN[data], offsets)
    pairs = np.zeros(len(words.value), np.uint64)
    if len(pairs) > 1:
        same = words.text[1:] == words.text[:-1]
        pairs[:-1] = np.where(same, mix(words.value[:-1] * MULTIPLIERS[5] + words.value[1:]), 0)
    return words, pairs


class LicenseSearch:
    """Finds (text, template name, Dice coefficient, start, end) in a block of texts."""

    def __init__(self, templates: dict[str, str], dice: float):
        self.dice = dice
        self.pairs = {}
        for name, text in templates.items():
            data = np.frombuffer(text.encode(), np.uint8)
            found = np.unique(word_pairs(data, np.array([0, len(data)]))[1])
            self.pairs[name] = found[found != 0]
        self.any = np.unique(np.concatenate([np.zeros(0, np.uint64), *self.pairs.values()]))

    def __call__(self, data: np.ndarray, offsets: np.ndarray) -> list[tuple[int, str, float, int, int]]:
        words, pairs = word_pairs(data, offsets)
        if not len(self.any):
            return []
        hits = np.flatnonzero(self.any[np.minimum(np.searchsorted(self.any, pairs), len(self.any) - 1)] == pairs)
        found = []
        for name, template in self.pairs.items():
            size = len(template)
            # Dice d with a passage of s pairs needs d * (size + s) / 2 shared ones, and
            # s is at least their number
            least = max(1, int(np.ceil(self.dice * size / (2 - self.dice) - 1e-9)))
            own = hits[np.isin(pairs[hits], template)]
            longest = int(size * (2 - self.dice) / self.dice)
            text = words.text[own]
            enough = np.flatnonzero(np.bincount(text, minlength=1) >= least)
            for t in enough:
                places = own[text == t]
                found += self._passages(name, template, places, pairs, words, longest, least, int(t), offsets)
        return found

    def _passages(self, name, template, places, pairs, words, longest, least, text, offsets):
        """Passages between two hits that reach the coefficient: from left to right, the
        likest that starts at the first possible hit."""
        found, k = [], 0
        while k + least <= len(places):
            until = int(np.searchsorted(places, places[k] + longest))
            best = (0.0, k)
            for last in range(k + least - 1, until):
                passage = np.unique(pairs[places[k] : places[last] + 1])
                dice = 2 * np.isin(passage, template).sum() / (len(passage) + len(template))
                best = max(best, (dice, last))
            if best[0] < self.dice:
                k += 1
                continue
            start, end = words.start[places[k]], words.end[places[best[1]] + 1]
            zero = words.points[offsets[text]]
            found.append((text, name, float(best[0]), int(words.points[start] - zero), int(words.points[end] - zero)))
            k = best[1] + 1
        return found


def find_licenses(
    docs: DataFrame, templates: dict[str, str] | None = None, id_col: str = "doc_id", text_col: str = "text", dice: float = DICE
) -> DataFrame:
    """License notices in each document, wherever they stand.

    Returns a row for each notice: id, ``license`` (name of the template), ``dice``, and
    ``start`` and ``end`` in characters.  A passage that is like several templates gives
    a row for each; documents without a notice give none.  Null and empty texts hold
    nothing.  Repeated rows each give their rows."""
    ship_package(docs.sparkSession)
    templates = TEMPLATES if templates is None else templates
    given = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    kind = given.schema["id"].dataType.simpleString()

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        search = LicenseSearch(templates, dice)
        types = pa.int64(), pa.string(), pa.float64(), pa.int32(), pa.int32()
        for batch in batches:
            data, offsets = utf8_bytes(batch.column("text"))
            for i, j in blocks(offsets):
                found = search(data[offsets[i] : offsets[j]], offsets[i : j + 1] - offsets[i])
                if found:
                    text, *columns = (pa.array(x, t) for x, t in zip(zip(*found, strict=True), types, strict=True))
                    yield pa.RecordBatch.from_arrays(
                        [batch.column("id").slice(i, j - i).take(text), *columns], names=["id", "license", "dice", "start", "end"]
                    )

    return given.mapInArrow(scan, f"id {kind}, license string, dice double, start int, end int").withColumnRenamed("id", id_col)
