"""Readers hold little of a file, and odd or damaged files do no harm (all contents are made up for the tests)."""

import io
import tracemalloc
import zipfile
from functools import partial

import pytest

from apothecary.sources import decoders
from tests.test_landing import _xlsx, _zip

PRODUCT_LINE = "ASPIRIN~TABLET;ORAL~Asp\n"


def _rows(data, kind="archive", *formats):
    return decoders.file_rows(partial(io.BytesIO, data), [kind], set(formats))


def _archive(name, header, line, times):
    packed = io.BytesIO()
    with zipfile.ZipFile(packed, "w", zipfile.ZIP_DEFLATED) as z, z.open(name, "w") as member:
        member.write(header.encode())
        for _ in range(times // 1_000):
            member.write((line * 1_000).encode())
    return packed.getvalue()


@pytest.mark.parametrize("name, kind, header, line", [
    ("products.txt", "tilde", "Ingredient~DF;Route~Trade_Name\n", PRODUCT_LINE),
    ("purple.csv", "export", "Title\nN/R/U,BLA Number,Applicant\n", 'N,"1\n2",Acme\n'),
])
def test_large_members_are_read_in_pieces(name, kind, header, line):
    data = _archive(name, header, line, 400_000)
    tracemalloc.start()
    last = None
    for last in _rows(data, "archive", kind):
        pass
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert last.rec_no == 400_000
    assert peak < 6 << 20


def test_large_sheets_are_read_row_by_row():
    data = _xlsx([("One", [["N/R/U", "BLA Number", "Applicant"]] + [["N", str(i), "Acme"] for i in range(20_000)])])
    tracemalloc.start()
    count = sum(1 for row in _rows(data, "workbook") if row.rec_no)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert count == 20_000
    assert peak < len(data) + (6 << 20)


def test_lines_and_encodings():
    text = "Ä~b~c\r\n1~2\r\r3~4~5\n6~7~8~9\n ~ ~x"
    for encoding, name in (("utf-8", "utf-8"), ("utf-8-sig", "utf-8-sig"), ("utf-16", "utf-16"), ("utf-16-le", "utf-16le"), ("cp1252", "cp1252")):
        header, *rows = (r for r in _rows(_zip([("a/PRODUCTS.txt", text.replace("Ä", "Aa" if encoding == "utf-16-le" else "Ä").encode(encoding))]), "archive", "tilde")
                         if r.format == "tilde")
        assert header.encoding == name
        assert [r.cells for r in rows] == [["1", "2", None], ["3", "4", "5"], [None, None, "x"]]
        assert [r.rec_no for r in rows] == [1, 2, 3]


def test_damaged_files():
    whole = _archive("products.txt", "a~b~c\n", PRODUCT_LINE, 2_000)
    broken = bytearray(whole)
    broken[60] ^= 0xFF  # within the packed member
    assert [r.format for r in _rows(bytes(broken), "archive", "tilde")] == ["unreadable"]
    assert [r.format for r in _rows(b"", "archive", "tilde")] == ["unreadable"]
    assert [r.format for r in _rows(b"PK", "workbook")] == ["unreadable"]
    sheet = _zip([("xl/workbook.xml", b"<workbook"), ("xl/worksheets/sheet1.xml", b"")])
    assert list(_rows(sheet, "workbook")) == []
    for kind in ("export", "string"):
        assert list(_rows(b"", kind)) == []


def test_loose_text_takes_its_most_frequent_delimiter():
    found = list(_rows("\n a|b|c,d \n1|2\n\n1|2|3|4\nx |\0y|z".encode(), "loose"))
    assert {r.delimiter for r in found} == {"|"}
    assert [r.cells for r in found[1:]] == [["1", "2", None], ["x", "y", "z"]]
    aligned = list(_rows(b"a   b\n1 \t 2\n1 2 3\n1", "loose"))
    assert [r.cells for r in aligned[1:]] == [["1", "2"]]
