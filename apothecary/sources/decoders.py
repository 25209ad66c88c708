"""Readers, run inside tasks, for file formats that Spark cannot read.

A reader opens a file or an archive's member as a stream and yields its records one by one. It
carries a cut line, an open quote and the header along, so that no step holds more than a record
and a member may be larger than a task's memory. What must be known before the first record (the
encoding, or which record is the header) is found by reading the stream once before.
"""

from __future__ import annotations

import codecs
import csv
import io
import re
import shutil
import sys
import tempfile
import xml.etree.ElementTree as ET
import zipfile
from collections import deque
from collections.abc import Callable, Iterator
from functools import partial
from itertools import chain, islice
from typing import BinaryIO, NamedTuple

from apothecary.functions.text import WHITE_SPACE_CHARS

Opener = Callable[[], BinaryIO]

#: Base names of the three approved-drug archive members, by role.
ARCHIVE_ROLES = {"products.txt": "products", "patent.txt": "patent", "exclusivity.txt": "exclusivity"}
#: Header cells that identify the real header record of a biologic export.
EXPORT_HEADER_CELLS = ("n/r/u", "bla number", "applicant")
#: Delimiters a loose text file may use, in order of preference when counts tie.
SNIFF_DELIMITERS = ("~", "|", ",", "\t", ";", "^", ":")
#: What happens to a record that stays.
KEPT_ACTIONS = ("padded", "truncated", "kept")
#: Bytes read at a time, and the size above which a workbook inside an archive is unpacked to disk.
PIECE, IN_MEMORY = 1 << 20, 16 << 20


class Row(NamedTuple):
    """A finding about a file. A table gives a row with ``raw_no`` 0 for its header, then one for each record."""

    format: str  # member, unreadable, tilde, export, sheet, string or loose
    member: str | None = None
    sheet: str | None = None
    role: str | None = None
    encoding: str | None = None
    delimiter: str | None = None
    raw_no: int | None = None
    action: str | None = None
    rec_no: int | None = None  # only for records that stay
    header: list | None = None
    cells: list | None = None


ROW_SCHEMA = (
    "format string, member string, sheet string, role string, encoding string, delimiter string, raw_no bigint, "
    "action string, rec_no bigint, header array<string>, cells array<string>"
)


def _trim(cell: str | None) -> str | None:
    return None if cell is None else cell.strip(WHITE_SPACE_CHARS)


def _aligned(cells: list, width: int) -> list:
    """Cells padded with null or cut to a width, trimmed, blank to null."""
    return [_trim(c) or None for c in cells[:width]] + [None] * (width - len(cells))


# ---------------------------------------------------------------- text


def is_utf8(opened: Opener) -> bool:
    decoder = codecs.getincrementaldecoder("utf-8")()
    with opened() as file:
        try:
            while piece := file.read(PIECE):
                decoder.decode(piece)
            decoder.decode(b"", final=True)
        except UnicodeDecodeError:
            return False
    return True


def decide_encoding(opened: Opener) -> str:
    """BOM first, then the NUL pattern of UTF-16 without BOM, then valid UTF-8, else cp1252."""
    with opened() as file:
        start = file.read(6)
    if start.startswith(codecs.BOM_UTF8):
        return "utf-8-sig"
    if start.startswith((codecs.BOM_UTF16_LE, codecs.BOM_UTF16_BE)):
        return "utf-16"
    zero = [at for at, byte in enumerate(start) if not byte]
    if {1, 3, 5} <= set(zero) and 0 not in zero:
        return "utf-16le"
    if {0, 2, 4} <= set(zero):
        return "utf-16be"
    return "utf-8" if is_utf8(opened) else "cp1252"


def _text(opened: Opener, encoding: str, newline: str | None) -> Iterator[str]:
    """Decoded lines; undecodable bytes become U+FFFD, a BOM is dropped."""
    with io.TextIOWrapper(opened(), encoding, errors="replace", newline=newline) as lines:
        first = next(lines, None)
        if first is not None:
            yield from chain([first.removeprefix("\ufeff")], lines)


def text_lines(opened: Opener, encoding: str) -> Iterator[str]:
    """Lines without their end, which is LF, CR LF or CR."""
    return (line.removesuffix("\n") for line in _text(opened, encoding, None))


def _delimited(lines: Iterator[str], split: Callable[[str], list], row: Row, min_header: int, exact: bool = False) -> Iterator[Row]:
    """The header row and the records of delimited lines without blank ones. Longer records than the header are
    skipped and shorter ones padded; with ``exact``, both are skipped."""
    lines = (line for line in lines if _trim(line))
    first = next(lines, None)
    header = None if first is None else [_trim(h) for h in split(first)]
    yield row._replace(raw_no=0, header=header, cells=row.cells or header)
    if header is None or len(header) < min_header:
        return
    kept = 0
    for raw_no, cells in enumerate(map(split, lines), 1):
        if len(cells) == len(header) or len(cells) < len(header) and not exact:
            kept += 1
            yield row._replace(raw_no=raw_no, action="kept", rec_no=kept, header=header, cells=_aligned(cells, len(header)))


def tilde_rows(opened: Opener, member: str, role: str) -> Iterator[Row]:
    """A tilde-delimited member; the cells of its header row are those of the very first line, blank or not."""
    encoding = decide_encoding(opened)
    first = [_trim(h) for h in next(text_lines(opened, encoding), "").split("~")]
    row = Row("tilde", member, role=role, encoding=encoding, cells=first)
    return _delimited(text_lines(opened, encoding), lambda line: line.split("~"), row, 3)


def sniff(line: str) -> str | None:
    """The most frequent listed delimiter of a line (ties in list order), or None if none occurs."""
    best = max(SNIFF_DELIMITERS, key=line.count)
    return best if best in line else None


def loose_rows(opened: Opener) -> Iterator[Row]:
    """A text without NUL, with NBSP as a space, split by the delimiter of its first line or else at white space."""
    encoding = decide_encoding(opened)

    def lines() -> Iterator[str]:
        return (line.replace("\0", "").replace("\u00a0", " ") for line in text_lines(opened, encoding))

    delimiter = sniff(next((line for line in lines() if _trim(line)), ""))
    row = Row("loose", encoding=encoding, delimiter=delimiter)
    if delimiter:
        return _delimited(lines(), lambda line: line.split(delimiter), row, 1)
    return _delimited(lines(), lambda line: re.split(f"[{re.escape(WHITE_SPACE_CHARS)}]+", _trim(line)), row, 2, exact=True)


# ---------------------------------------------------------------- quoted CSV


def csv_records(opened: Opener) -> Iterator[list[str]]:
    """RFC 4180 records; quoted cells keep commas, doubled quotes and line breaks."""
    csv.field_size_limit(sys.maxsize)  # a cell may be as long as its file
    return csv.reader(_text(opened, "utf-8-sig", ""))


def is_export_header(record: list) -> bool:
    return {(_trim(c) or "").lower() for c in record}.issuperset(EXPORT_HEADER_CELLS)


def repair_action(cells: list, header: list) -> str:
    """What happens to a record below ``header``, whose names are trimmed."""
    trimmed = [_trim(c) or "" for c in cells]
    if not any(trimmed):
        return "dropped_blank"
    if trimmed == [h or "" for h in header]:
        return "dropped_header"
    if len(cells) * 2 < len(header):
        return "dropped_short"
    return "padded" if len(cells) < len(header) else "truncated" if len(cells) > len(header) else "kept"


def export_rows(records: Callable[[], Iterator[list]], row: Row, is_text: Callable[[], bool]) -> Iterator[Row]:
    """A table below its title lines: the header is the first export header, else the first record.

    Without an export header, what is no text gives nothing.
    """
    place = next((i for i, record in enumerate(records()) if is_export_header(record)), None)
    if place is None and not is_text():
        return
    rest = islice(records(), place or 0, None)
    raw = next(rest, None)
    if raw is None:
        return
    header, kept = [_trim(h) for h in raw], 0
    yield row._replace(raw_no=0, header=header, cells=raw)
    for raw_no, cells in enumerate(rest, 1):
        action = repair_action(cells, header)
        kept += action in KEPT_ACTIONS
        yield row._replace(raw_no=raw_no, action=action, rec_no=kept if action in KEPT_ACTIONS else None, header=header, cells=_aligned(cells, len(header)))


def string_rows(opened: Opener) -> Iterator[Row]:
    """A headered CSV as it is written, without empty records."""
    records = filter(None, csv_records(opened))
    header = next(records, None)
    if header is not None:
        yield Row("string", raw_no=0, header=header, cells=header)
        for no, cells in enumerate(records, 1):
            yield Row("string", raw_no=no, action="kept", rec_no=no, header=header, cells=cells[:len(header)] + [None] * (len(header) - len(cells)))


# ---------------------------------------------------------------- archives and workbooks


def open_archive(file: BinaryIO) -> zipfile.ZipFile | None:
    """An archive whose members can all be unpacked; None if it is not one."""
    try:
        archive = zipfile.ZipFile(file)
        return None if archive.testzip() else archive
    except Exception:  # whatever a damaged file leads to
        return None


_MAIN = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
_LINK = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}"
_RELATION = "{http://schemas.openxmlformats.org/package/2006/relationships}Relationship"


def _elements(file: BinaryIO, tag: str) -> Iterator[ET.Element]:
    """The elements of a tag as they end. Those read before are forgotten, so the tree never grows."""
    with file:
        above: list[ET.Element] = []
        for event, node in ET.iterparse(file, ("start", "end")):
            if event == "start":
                above.append(node)
                continue
            above.pop()
            if node.tag == tag:
                yield node
                if above:
                    above[-1].clear()


def _text_of(node: ET.Element | None) -> str | None:
    return None if node is None else "".join(t.text or "" for t in node.iter(f"{_MAIN}t"))


def _column_index(ref: str | None, fallback: int) -> int:
    letters = re.match("[A-Z]+", ref or "")
    number = 0
    for letter in letters[0] if letters else "":
        number = number * 26 + ord(letter) - ord("A") + 1
    return number - 1 if letters else fallback


def sheet_records(opened: Opener, shared: list[str]) -> Iterator[list[str | None]]:
    """Rows of a sheet with any filled cell. A cell is its shared or inline text, or its value as written; a missing one is null."""
    for row in _elements(opened(), f"{_MAIN}row"):
        cells: dict[int, str] = {}
        for i, c in enumerate(row.findall(f"{_MAIN}c")):
            value = _text_of(c.find(f"{_MAIN}is")) if c.get("t") == "inlineStr" else c.findtext(f"{_MAIN}v")
            if value is not None:
                cells[_column_index(c.get("r"), i)] = shared[int(value)] if c.get("t") == "s" else value
        if any(cells.values()):
            yield [cells.get(i) for i in range(max(cells) + 1)]


def _sheets(book: zipfile.ZipFile) -> list[tuple[str, Callable[[], Iterator[list]]]]:
    """Name and records of every sheet of a workbook; a broken sheet raises."""
    files = set(book.namelist())
    if "xl/workbook.xml" not in files:
        return []
    shared = [_text_of(si) for si in _elements(book.open("xl/sharedStrings.xml"), f"{_MAIN}si")] if "xl/sharedStrings.xml" in files else []
    targets = {}
    if "xl/_rels/workbook.xml.rels" in files:
        for relation in ET.fromstring(book.read("xl/_rels/workbook.xml.rels")).iter(_RELATION):
            target = relation.get("Target", "").lstrip("/")
            targets[relation.get("Id")] = target if target.startswith("xl/") else f"xl/{target}"
    found = []
    for i, sheet in enumerate(ET.fromstring(book.read("xl/workbook.xml")).iterfind(f"{_MAIN}sheets/{_MAIN}sheet"), 1):
        target = targets.get(sheet.get(f"{_LINK}id"), f"xl/worksheets/sheet{i}.xml")
        if target in files:
            records = partial(sheet_records, partial(book.open, target), shared)
            deque(records(), maxlen=0)
            found.append((sheet.get("name"), records))
    return found


def workbook_rows(file: BinaryIO, member: str | None) -> Iterator[Row]:
    """Every sheet of a workbook, in its order; a workbook with a broken part gives none."""
    book = open_archive(file)
    if book is None:
        yield Row("unreadable", member)
        return
    try:
        sheets = _sheets(book)
    except Exception:  # whatever damaged XML leads to
        return
    for name, records in sheets:
        yield from export_rows(records, Row("sheet", member, name), lambda: True)


def archive_rows(file: BinaryIO, formats: set[str]) -> Iterator[Row]:
    """Every member of an archive with its role, and the tables of the wanted formats.

    An archive with text files holds the approved-drug members, each the first of its name; one without
    holds tables as CSV or workbooks.
    """
    archive = open_archive(file)
    if archive is None:
        yield Row("unreadable")
        return
    members = [info for info in archive.infolist() if not info.is_dir()]
    bases = [info.filename.rsplit("/", 1)[-1].lower() for info in members]
    has_text = any(base.endswith(".txt") for base in bases)
    for i, (info, base) in enumerate(zip(members, bases, strict=True)):
        extension = base.rpartition(".")[2] if "." in base else ""
        table = extension if extension in ("csv", "xlsx") else None
        role = (ARCHIVE_ROLES.get(base) if base not in bases[:i] else None) if has_text else table
        yield Row("member", info.filename, role=role, action="drugs" if has_text else "tables")
        opened = partial(archive.open, info)
        if role in ARCHIVE_ROLES.values() and "tilde" in formats:
            yield from tilde_rows(opened, info.filename, role)
        if table == "csv" and "export" in formats:
            yield from export_rows(partial(csv_records, opened), Row("export", info.filename), partial(is_utf8, opened))
        if table == "xlsx" and "sheet" in formats:
            with tempfile.SpooledTemporaryFile(IN_MEMORY) as unpacked, opened() as packed:
                shutil.copyfileobj(packed, unpacked, PIECE)
                yield from (row for row in workbook_rows(unpacked, info.filename) if row.format != "unreadable")


def file_rows(opened: Opener, kinds: list[str], formats: set[str]) -> Iterator[Row]:
    """All rows of a landed file that is to be read as each of ``kinds``: archive, workbook, export, string or loose."""
    for kind in kinds:
        if kind == "archive":
            yield from archive_rows(opened(), formats)
        elif kind == "workbook":
            yield from workbook_rows(opened(), None)
        elif kind == "export":
            yield from export_rows(partial(csv_records, opened), Row("export"), partial(is_utf8, opened))
        else:
            yield from (string_rows if kind == "string" else loose_rows)(opened)
