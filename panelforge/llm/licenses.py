"""Licence notices in documents, found even where their wording has small edits."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelforge.llm.common import text_bytes


class Notice(NamedTuple):
    """Words of a notice, its label, and how many character edits still match."""

    words: str
    label: str
    max_edits: int


#: Notices whose exact wording counts on its own.
PHRASES = (
    Notice("gnu general public license", "gpl", 3),
    Notice("apache license", "apache", 1),
    Notice("cc by", "cc-by", 0),
    Notice("mit license", "mit", 1),
)
#: Further short notices.
NOTICES = (
    Notice("gnu lesser general public license", "lgpl", 3),
    Notice("mozilla public license", "mpl", 2),
    Notice("creative commons attribution", "cc-by", 3),
    Notice("creative commons zero", "cc0", 2),
    Notice("cc by nc", "cc-by-nc", 0),
    Notice("cc by sa", "cc-by-sa", 0),
    Notice("permission is hereby granted free of charge to any person obtaining a copy", "mit", 6),
    Notice("redistribution and use in source and binary forms", "bsd", 4),
    Notice("all rights reserved", "all-rights-reserved", 2),
)
#: Bytes that part words: everything in ASCII but digits and letters. A-Z become a-z.
_PLAIN = bytes(
    c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c >= 128 else 32 for c in range(256)
)


def plain_words(text: bytes) -> list[bytes]:
    """Lower-cased runs of digits, letters and non-ASCII characters."""
    return text.translate(_PLAIN).split()


def spaces_before[Text: (str, bytes)](text: Text, places: Sequence[int], space: Text) -> Iterator[int]:
    """Number of spaces before each of some ascending places; no part of the text is counted twice."""
    total, done = 0, 0
    for place in places:
        total += text.count(space, done, place)
        done = place
        yield total


class NoticeSearch:
    """Bounded-error search for a list of notices.

    A notice with at most k edits holds one of its k + 1 pieces unchanged, so
    exact finds of the pieces lead to every match. The ``regex`` library then
    verifies each candidate window with at most k errors, from its start to
    its end, so a close match does not hide a less close one before it.
    """

    def __init__(self, notices: Sequence[Notice]) -> None:
        self.notices = []
        for notice in notices:
            words, k = f" {notice.words} ", notice.max_edits
            cuts = [len(words) * i // (k + 1) for i in range(k + 2)]
            seeds = [(lo, words[lo:hi].encode()) for lo, hi in zip(cuts, cuts[1:], strict=False)]
            fuzzy = regex.compile(rf"(?e)(?<= )(?:{regex.escape(notice.words)}){{e<={k}}}(?= )")
            self.notices.append((notice, words.encode(), seeds, fuzzy))

    def spans(self, words: list[bytes]) -> Iterator[tuple[int, int, int, int]]:
        """(notice index, first word, last word, edits) of every match in a word list."""
        text = b" " + b" ".join(words) + b" "
        for index, (notice, exact, seeds, fuzzy) in enumerate(self.notices):
            starts = set()
            for offset, seed in seeds:
                at = text.find(seed)
                while at >= 0:
                    starts.add(at - offset)
                    at = text.find(seed, at + 1)
            if not starts:
                continue
            hits = [s for s in sorted(starts) if s >= 0 and text.startswith(exact, s)]
            for first in spaces_before(text, hits, b" "):
                yield index, first, first + notice.words.count(" "), 0
            if notice.max_edits:
                yield from self._edited(text, index, starts, hits)

    def _edited(self, text: bytes, index: int, starts: set[int], hits: list[int]) -> Iterator[tuple[int, int, int, int]]:
        notice, exact, _, fuzzy = self.notices[index]
        slack = notice.max_edits + 1
        windows: list[list[int]] = []
        for s in sorted(starts.difference(hits)):
            lo, hi = max(0, s - slack * 4), min(len(text), s + len(exact) + slack * 4)
            if windows and lo <= windows[-1][1]:
                windows[-1][1] = hi
            else:
                windows.append([lo, hi])
        whole = [(max(text.rfind(b" ", 0, lo + 1), 0), text.find(b" ", hi - 1)) for lo, hi in windows]
        for (lo, hi), before in zip(whole, spaces_before(text, [lo for lo, _ in whole], b" "), strict=True):
            window = text[lo : hi + 1 if hi >= 0 else len(text)].decode("utf-8", "replace")
            found = [match for match in fuzzy.finditer(window) if any(match.fuzzy_counts)]
            for match, inside in zip(found, spaces_before(window, [m.start() for m in found], " "), strict=True):
                first = before + inside - 1
                yield index, first, first + match.group().strip().count(" "), sum(match.fuzzy_counts)


def scan_licenses(
    docs: DataFrame,
    phrases: Sequence[Notice] = PHRASES,
    notices: Sequence[Notice] = NOTICES,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Licence notices of every document: (key, n_words, matches).

    ``matches`` lists every place as (label, phrase, first_word, last_word,
    edits, similarity), words counted from 0; ``phrase`` is true for places
    of ``phrases``. Each document is searched whole. Null and empty texts
    have no words and no matches; repeated rows are scanned alike.
    """
    wanted = [*phrases, *notices]
    place = pa.struct(
        [
            ("label", pa.string()),
            ("phrase", pa.bool_()),
            ("first_word", pa.int64()),
            ("last_word", pa.int64()),
            ("edits", pa.int32()),
            ("similarity", pa.float64()),
        ]
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        search = NoticeSearch(wanted)
        for batch in batches:
            sizes, found = [], []
            for data in batch.column(1):
                words = plain_words(data.as_py())
                sizes.append(len(words))
                found.append(
                    [
                        (wanted[i].label, i < len(phrases), first, last, edits, 1 - edits / len(wanted[i].words))
                        for i, first, last, edits in search.spans(words)
                    ]
                )
            rows = [[dict(zip(place.names, m, strict=True)) for m in matches] for matches in found]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(rows, pa.list_(place))],
                names=["id", "n_words", "matches"],
            )

    schema = (
        "id long, n_words long, matches array<struct<label: string, phrase: boolean, first_word: long, "
        "last_word: long, edits: int, similarity: double>>"
    )
    rows = docs.select(F.col(key).cast("long").alias("id"), text_bytes(text).alias("text"))
    return rows.mapInArrow(run, schema).withColumnRenamed("id", key)
