"""Records of tab-separated text that is read in byte ranges.

A field that starts with a double quote ends at its first quote that is not
doubled; a tab, a line end or the end of the file must follow.  Otherwise the
line that opened the field is broken: it is set aside (with earlier lines of
the same record, if any) and the next line starts a new record.  Lines end
with LF or CRLF.

A range can start inside a quoted field.  Whether it does follows from a
summary of every range (:func:`summarize`), put together per file by
:func:`resolve`; :func:`read_range` then gives exactly the records that start
in the range, reading on past its end to finish the last one.
"""

from __future__ import annotations

import re
import sys
from collections.abc import Iterable, Iterator
from typing import BinaryIO, NamedTuple

from pyspark import cloudpickle

# Workers get this code with their tasks and need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

RECORD, BROKEN, EARLIER = "record", "broken", "earlier"
_DONE, _OPEN, _BAD = range(3)
_QUOTED_TEXT = re.compile(r'[^"]*+(?:""[^"]*+)*+')


def _follow(line: str, inside: bool) -> tuple[int, bool]:
    """How a line leaves its record, and whether that is due to the field open before it."""
    from_before, pos = inside, 0
    if not inside and line.startswith('"'):
        inside, pos = True, 1
    while True:
        if not inside:
            tab = line.find('\t"', pos)
            if tab < 0:
                return _DONE, False
            pos = tab + 2
        end = _QUOTED_TEXT.match(line, pos).end()
        if end == len(line):
            return _OPEN, from_before
        rest = line[end + 1 : end + 3]
        if rest in ("", "\r"):
            return _DONE, False
        if rest[0] != "\t":
            return _BAD, from_before
        # The tab at end + 1 may be followed by the next quoted field.
        from_before, inside, pos = False, False, end + 1


def split_fields(record: str) -> list[str]:
    """The fields of one whole record."""
    record = record.removesuffix("\r")
    if '"' not in record:
        return record.split("\t")
    fields, pos = [], 0
    while True:
        if record.startswith('"', pos):
            end = _QUOTED_TEXT.match(record, pos + 1).end()
            fields.append(record[pos + 1 : end].replace('""', '"'))
            end += 1
        else:
            end = record.find("\t", pos)
            end = len(record) if end < 0 else end
            fields.append(record[pos:end])
        if end >= len(record):
            return fields
        pos = end + 1


class Assembler:
    """Puts lines together to records; ``inside`` says that a quoted field is open before the first line."""

    def __init__(self, inside: bool = False):
        self._lines: list[str] = []
        # Index of the line that opened the open field; -1: a line before the first one.
        self._opener: int | None = -1 if inside else None
        self.earlier = inside

    @property
    def is_open(self) -> bool:
        return self._opener is not None

    def _finish(self, kind: str, count: int) -> tuple[tuple[str, str], list[str]]:
        piece = (EARLIER if self.earlier else kind, "\n".join(self._lines[:count]))
        rest = self._lines[count:]
        self._lines, self._opener, self.earlier = [], None, False
        return piece, rest

    def feed(self, line: str) -> Iterator[tuple[str, str]]:
        """Add a line; gives ``(kind, text)`` of all that is complete with it."""
        waiting = [line]
        while waiting:
            line = waiting.pop()
            if self._opener is None and '"' not in line:
                yield RECORD, line
                continue
            how, from_before = _follow(line, self._opener is not None)
            self._lines.append(line)
            opener = self._opener if from_before else len(self._lines) - 1
            if how == _OPEN:
                self._opener = opener
            elif how == _DONE:
                yield self._finish(RECORD, len(self._lines))[0]
            else:
                piece, rest = self._finish(BROKEN, opener + 1)
                yield piece
                waiting.extend(reversed(rest))

    def give_up(self) -> Iterator[tuple[str, str]]:
        """No quote closes the open field: set its line aside and read the lines after it anew."""
        while self._opener is not None:
            piece, rest = self._finish(BROKEN, self._opener + 1)
            yield piece
            for line in rest:
                yield from self.feed(line)


def _lines(stream: BinaryIO, start: int, end: int | None) -> Iterator[str]:
    """Lines that start at ``start`` or later and before ``end``."""
    pos = start
    if start:
        stream.seek(start - 1)
        pos += len(stream.readline()) - 1
    while end is None or pos < end:
        line = stream.readline()
        if not line:
            return
        pos += len(line)
        yield line.removesuffix(b"\n").decode("utf-8")


class Summary(NamedTuple):
    """What a range does to a field that is open before it, and what it leaves open."""

    closes_earlier: bool | None  # None: it holds no closing quote
    open_from_outside: bool
    open_from_inside: bool


def summarize(stream: BinaryIO, start: int, end: int) -> Summary:
    outside, inside = Assembler(), Assembler(inside=True)
    closes = None
    for line in _lines(stream, start, end):
        if '"' not in line:
            continue
        for _ in outside.feed(line):
            pass
        if closes is False:
            continue
        if closes is None:
            how, from_before = _follow(line, True)
            if not from_before:
                closes = True
            elif how == _BAD:
                closes = False
                continue
        for _ in inside.feed(line):
            pass
    return Summary(closes, outside.is_open, inside.is_open)


def resolve(summaries: Iterable[Summary]) -> list[tuple[bool, bool]]:
    """For each range of one file, in order: is a field open before it, and is one open behind it."""
    summaries = list(summaries)
    will_close, later = [], False
    for s in reversed(summaries):
        will_close.append(later)
        later = later if s.closes_earlier is None else s.closes_earlier
    out, before = [], False
    for s, closes in zip(summaries, reversed(will_close)):
        behind = closes and (s.open_from_inside if before else s.open_from_outside)
        out.append((before, behind))
        before = behind
    return out


def read_range(stream: BinaryIO, start: int, end: int | None, before: bool, behind: bool) -> Iterator[tuple[str, str]]:
    """``(RECORD or BROKEN, text)`` of each record that starts in the range."""
    records = Assembler(before)
    for line in _lines(stream, start, end):
        for piece in records.feed(line):
            if piece[0] != EARLIER:
                yield piece
    if not behind:
        yield from (piece for piece in records.give_up() if piece[0] != EARLIER)
    elif not records.earlier:
        # The stream stands at the first line behind the range.
        yield next(_rest_of_record(stream, records))


def _rest_of_record(stream: BinaryIO, records: Assembler) -> Iterator[tuple[str, str]]:
    while line := stream.readline():
        yield from records.feed(line.removesuffix(b"\n").decode("utf-8"))
    yield from records.give_up()
