"""Finds licence notices in documents, with the part matched and where it stands.

1. Every run of three words of a template is hashed, and of each
   ``WINDOW`` neighbouring hashes the smallest is kept.  These winnowed
   fingerprints form an inverted index: fingerprint to template and place.
2. Documents are winnowed alike.  Any match of ``WINDOW + 2`` words shares a
   fingerprint, which names a template and where it would begin.  Shorter
   templates keep all their hashes, and all hashes of a document are looked up
   among them.
3. There the template is aligned with the document's words.  The alignment may
   leave out or skip words, but strays at most ``BAND`` words from the diagonal.
4. Of matches that overlap, the one with the most matched words stays, then the
   one with the highest coverage: similar notices are told apart by it.

Words are runs of letters and digits; case does not count.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlens.llm.hashing import shingle_hashes, text_chunks, word_hashes

GRAM, WINDOW, BAND = 3, 3, 4

#: Customary notices by which a text states its licence.
NOTICES = {
    "MIT": "Released under the MIT License.",
    "Apache-2.0": "Licensed under the Apache License, Version 2.0.",
    "GPL-3.0": "This work is licensed under the GNU General Public License, version 3.",
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0.",
    "CC-BY-4.0": "This work is licensed under a Creative Commons Attribution 4.0 International License.",
    "CC-BY-SA-4.0": "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
    "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    "BSD": "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file.",
    "All-Rights-Reserved": "All rights reserved.",
}


def winnow(words: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(hashes, place of their first word, whether winnowing keeps them) of each text of a chunk."""
    grams, ends = shingle_hashes(words, bounds, GRAM)
    counts = np.diff(ends)
    place = np.repeat(bounds[:-1] - ends[:-1], counts) + np.arange(len(grams))
    text = np.repeat(np.arange(len(counts)), counts)
    kept = np.repeat(counts < WINDOW, counts)
    if len(grams) >= WINDOW:
        windows = np.lib.stride_tricks.sliding_window_view(grams, WINDOW)
        least = np.arange(len(windows)) + windows.argmin(axis=1)
        kept[least[text[:len(windows)] == text[WINDOW - 1:]]] = True
    return grams, place, kept


def align(template: np.ndarray, words: np.ndarray) -> tuple[int, int, int]:
    """Most words matched in order within the band: (matches, first word, end).

    ``words`` begins BAND words before the place where the template would begin.
    """
    width = 2 * BAND + 1
    # (matches, minus span, first, end) of the best alignment that ends in each cell of the band.
    best = [(0, 0, 0, 0)] * (width + 1)
    for i, word in enumerate(template):
        row = [(0, 0, 0, 0)] * (width + 1)
        for j in range(width):
            at = i + j
            cell = max(best[j + 1], row[j - 1] if j else (0, 0, 0, 0))
            if at < len(words) and words[at] == word:
                matches, _, first, _ = best[j]
                first = first if matches else at
                cell = max(cell, (matches + 1, first - at - 1, first, at + 1))
            row[j] = cell
        best = row
    matches, _, first, end = max(best)
    return matches, first, end


class NoticeIndex:
    """Inverted index over the winnowed fingerprints of templates."""

    def __init__(self, templates: Mapping[str, str]):
        self.names, self.words, found = list(templates), [], []
        for number, text in enumerate(templates.values()):
            data = np.frombuffer(text.encode(), np.uint8)
            words, _, _, bounds = word_hashes(data, np.array([0, len(data)]))
            prints, place, kept = winnow(words, bounds)
            self.words.append(words)
            found += [(int(h), number, int(p)) for h, p, k in zip(prints, place, kept) if k or len(words) < WINDOW + GRAM - 1]
        found.sort()
        self.prints = np.array([x[0] for x in found], np.uint64)
        self.template, self.place = np.array([x[1:] for x in found], np.int64).reshape(-1, 2).T
        self.short = np.array([len(words) < WINDOW + GRAM - 1 for words in self.words], bool)

    def scan(self, data: np.ndarray, offsets: np.ndarray, least: float) -> Iterator[tuple[int, str, int, float, int, int]]:
        """(text, name, matched words, coverage, first byte, end byte) of each notice in a chunk."""
        words, starts, ends, bounds = word_hashes(data, offsets)
        prints, place, kept = winnow(words, bounds)
        low, high = np.searchsorted(self.prints, prints, "left"), np.searchsorted(self.prints, prints, "right")
        hits = np.flatnonzero(high > low)
        many = (high - low)[hits]
        entry = np.arange(many.sum()) + np.repeat(low[hits] - np.cumsum(many) + many, many)
        begin = np.repeat(place[hits], many) - self.place[entry]
        text = np.repeat(np.searchsorted(bounds, place[hits], "right") - 1, many)
        valid = np.repeat(kept[hits], many) | self.short[self.template[entry]]
        last: tuple[int, int] | None = None
        done = 0
        found = []
        for number, row, at in sorted(set(zip(self.template[entry[valid]].tolist(), text[valid].tolist(), begin[valid].tolist()))):
            template = self.words[number]
            if last == (number, row) and at <= done:
                continue
            first = max(int(bounds[row]), at - BAND)
            pad = first - (at - BAND)
            part = np.concatenate([np.zeros(pad, np.uint64), words[first:min(int(bounds[row + 1]), at + len(template) + BAND)]])
            matches, a, b = align(template, part)
            if matches >= least * len(template):
                last, done = (number, row), at - BAND + b - 1
                a, b = a + at - BAND, b + at - BAND - 1
                found.append((-matches, -matches / len(template), number, row, a, b))
        taken = np.zeros(len(words), bool)
        for matches, coverage, number, row, a, b in sorted(found):
            if not taken[a:b + 1].any():
                taken[a:b + 1] = True
                yield row, self.names[number], -matches, -coverage, int(starts[a] - offsets[row]), int(ends[b] - offsets[row])


def scan_licenses(docs: DataFrame, templates: Mapping[str, str] = NOTICES, id_col: str = "doc_id",
                  text_col: str = "text", coverage: float = 0.8) -> DataFrame:
    """One row for every notice found: id, ``license``, ``matched_words``, ``coverage``, ``start`` and ``end``.

    ``coverage`` is the part of the template's words that was matched; ``start`` and
    ``end`` are bytes of the UTF-8 text.  Null, empty and wordless texts hold no
    notice.  Every occurrence and every row counts, also where ids repeat.
    """
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = NoticeIndex(templates)
        for batch in batches:
            for row, data, offsets in text_chunks(batch["text"]):
                found = list(index.scan(data, offsets, coverage))
                if found:
                    text, *columns = zip(*found)
                    yield pa.RecordBatch.from_arrays(
                        [batch["id"].take(pa.array([row + t for t in text])), *map(pa.array, columns)],
                        ["id", "license", "matched_words", "coverage", "start", "end"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(scan, f"id {kind}, license string, matched_words long, coverage double, start long, end long") \
               .withColumnRenamed("id", id_col)


def document_licenses_from(spark: SparkSession, tables: str) -> DataFrame:
    """Licence notices in all documents."""
    return scan_licenses(spark.read.parquet(f"{tables}/documents.parquet"))
