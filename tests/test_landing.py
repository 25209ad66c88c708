"""Landing-zone scans on small files built here (all file contents are made up for the tests)."""

import datetime as dt
import io
import zipfile

from apothecary.functions.batches import map_batches
from apothecary.sources import landing

SCHEMA = "path string, modification_time timestamp, length bigint, content binary"
STAMP = dt.datetime(2026, 1, 1)


def _files(spark, items):
    return spark.createDataFrame([(p, STAMP, len(b), bytearray(b)) for p, b in items], SCHEMA)


def _zip(members):
    """An archive of the members plus an incompressible filler, so it passes the size screen."""
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        for name, data in members:
            z.writestr(name, data)
        z.writestr("readme.pdf", bytes(range(256)) * 5)
    return buf.getvalue()


PRODUCTS = "Ingredient~DF;Route~Trade_Name\nA~TABLET;ORAL~X\n\n B ~ CAPSULE ~\n1~\"x~3~4\n"
EXCL = "Appl_No~Product_No~Exclusivity_Code~Exclusivity_Date\n000001~001~NCE~2030-01-01\n"


def test_admission_and_signatures(spark):
    files = _files(spark, [
        ("a/small.csv", b"x" * 1023),
        ("a/ok.csv", b"x" * 1024),
        ("a/page.csv", b"  <!DOCTYPE html>" + b"x" * 2000),
        ("a/readme.md", b"x" * 5000),
        ("a/img.txt", b"\x89PNG\r\n\x1a\n" + b"0" * 2000),
        ("a/doc.CSV", b"%PDF-1.7" + b"0" * 10),
        ("a/web.txt", b"\r\n \t<html><body>" + b"0" * 10),
    ])
    admitted = {r.path: r.kind for r in landing.scan_landing_zone(files).collect()}
    assert admitted == {"a/ok.csv": "csv"}
    sigs = {r.path: r.signature for r in landing.file_signatures(files).collect()}
    assert sigs == {"a/img.txt": "png", "a/doc.CSV": "pdf", "a/web.txt": "html", "a/page.csv": "html"}


def test_archive_members_tilde_and_encodings(spark):
    utf16 = ("\ufeff" + EXCL).encode("utf-16-le")
    archives = [
        ("z/one.zip", _zip([("dir/PRODUCTS.TXT", PRODUCTS.encode("utf-8")), ("exclusivity.txt", EXCL.encode("cp1252"))])),
        ("z/two.zip", _zip([("Exclusivity.txt", utf16), ("x/products.txt", b"\xef\xbb\xbf" + PRODUCTS.encode()),
                            ("patent.txt", b"Appl_No~Product_No\n1~2\n")])),
        ("z/bad.zip", b"PK\x03\x04" + b"0" * 2000),
    ]
    files = _files(spark, archives)
    members = {(r.path, r.role): (r.member, r.found) for r in landing.scan_archive_members(files).collect()}
    assert members[("z/one.zip", "patent")] == (None, False)
    assert members[("z/one.zip", "products")] == ("dir/PRODUCTS.TXT", True)
    enc = {(r.path, r.member): (r.encoding, r.header) for r in landing.scan_encoding_fallback(files).collect()}
    assert enc[("z/two.zip", "Exclusivity.txt")] == ("utf-16", ["Appl_No", "Product_No", "Exclusivity_Code", "Exclusivity_Date"])
    assert enc[("z/two.zip", "x/products.txt")][0] == "utf-8-sig"
    tilde = landing.scan_tilde_text(files)
    prod = [tuple(r.cells) for r in tilde.where("path = 'z/one.zip' and member = 'dir/PRODUCTS.TXT'").orderBy("rec_no").collect()]
    assert prod == [("A", "TABLET;ORAL", "X"), ("B", "CAPSULE", None)]
    one = sorted(tuple(r.cells) for r in tilde.where("member like '%xclusivity%'").collect())
    assert one[0] == one[1] == ("000001", "001", "NCE", "2030-01-01")
    # the patent member has only two header names, so it yields no records
    assert tilde.where("member = 'patent.txt'").count() == 0


def _big(text: str) -> bytes:
    return (text + "\n" * max(0, 1100 - len(text))).encode()


EXPORT = (
    '"Listing of products"\r\n"Monthly export"\r\n\r\n'
    "N/R/U,BLA Number,Applicant,Strength,Status,Status\r\n"
    'N,100,Acme,"80MG/4ML\n(20MG/ML)",a,b\r\n'
    "N/R/U,BLA Number,Applicant,Strength,Status,Status\r\n"
    ",,,,,\r\n"
    "R,101,Beta\r\n"
    "U,102\r\n"
    "N,103,Gamma,1,2,3,4\r\n"
)


def test_preamble_csv_header_search_and_repair(spark):
    files = _files(spark, [("p/purple-1.csv", _big(EXPORT))])
    actions = [r.action for r in landing.repair_ragged_rows(files).orderBy("raw_no").collect()]
    assert actions[:6] == ["kept", "dropped_header", "dropped_blank", "padded", "dropped_short", "truncated"]
    rows = landing.scan_preamble_csv(files).orderBy("rec_no").collect()
    assert [r.rec_no for r in rows] == [1, 2, 3]
    assert rows[0].cells[3] == "80MG/4ML\n(20MG/ML)"
    assert rows[1].cells == ["R", "101", "Beta", None, None, None]
    assert rows[2].cells == ["N", "103", "Gamma", "1", "2", "3"]
    dups = [(r.name, r.occurrences) for r in landing.duplicate_headers(files).collect()]
    assert dups == [("Status", 2)]


def _xlsx(sheets):
    wb = ['<?xml version="1.0"?><workbook xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main" '
          'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships"><sheets>']
    rels = ['<?xml version="1.0"?><Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">']
    members = []
    for i, (name, rows) in enumerate(sheets, start=1):
        wb.append(f'<sheet name="{name}" sheetId="{i}" r:id="rId{i}"/>')
        rels.append(f'<Relationship Id="rId{i}" Target="worksheets/sheet{i}.xml" Type="x"/>')
        xml = ['<worksheet xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"><sheetData>']
        for r, row in enumerate(rows, start=1):
            xml.append(f'<row r="{r}">')
            for c, v in enumerate(row):
                if v is not None:
                    xml.append(f'<c r="{chr(65 + c)}{r}" t="inlineStr"><is><t>{v}</t></is></c>')
            xml.append("</row>")
        xml.append("</sheetData></worksheet>")
        members.append((f"xl/worksheets/sheet{i}.xml", "".join(xml)))
    wb.append("</sheets></workbook>")
    rels.append("</Relationships>")
    members += [("xl/workbook.xml", "".join(wb)), ("xl/_rels/workbook.xml.rels", "".join(rels)),
                ("padding.bin", "0" * 1200)]
    return _zip(members)


def test_workbook_sheets(spark):
    book = _xlsx([
        ("Products", [["Title"], ["N/R/U", "BLA Number", "Applicant"], ["N", "100", "Acme"], [None, None, None],
                      ["R", None, "Beta"]]),
        ("Notes", [["a", "b"], ["1", "2"]]),
    ])
    files = _files(spark, [("w/book.xlsx", book)])
    rows = sorted((r.sheet, r.rec_no, tuple(r.cells)) for r in landing.scan_workbook_sheets(files).collect())
    assert rows == [("Notes", 1, ("1", "2")), ("Products", 1, ("N", "100", "Acme")), ("Products", 2, ("R", None, "Beta"))]


def test_sniffed_delimiter_and_whitespace_table(spark):
    piped = "Appl_No|Product_No|Code\n001|002|NCE\xa0X\n\n1|2|3|4\n"
    spaced = "APPL_NO   PRODUCT_NO   CODE\n001   001   NCE\n001 002 NCE extra\n"
    files = _files(spark, [("t/piped.txt", _big(piped)), ("t/spaced.txt", _big(spaced)), ("t/tilde.txt", _big("a_b_c~d_e\n1~2\n"))])
    sniffed = {(r.path, r.rec_no): (r.delimiter, tuple(r.cells)) for r in landing.scan_sniffed_delimiter(files).collect()}
    assert sniffed == {("t/piped.txt", 1): ("|", ("001", "002", "NCE X")), ("t/tilde.txt", 1): ("~", ("1", "2"))}
    spaced_rows = [tuple(r.cells) for r in landing.scan_whitespace_table(files).collect()]
    assert spaced_rows == [("001", "001", "NCE")]


def test_string_csv_and_curated_override(spark):
    text = "BLANumber,ProperName\n007, x \n,\"a,b\"\n"
    files = _files(spark, [("c/PB_DIM_PRODUCT.csv", text.encode()), ("c/other.csv", text.encode())])
    rows = sorted((r.rec_no, tuple(r.cells)) for r in landing.scan_string_csv(files).collect())
    assert rows == [(1, ("007", " x ")), (2, (None, "a,b"))]
    adopted = [(r.table_name, r.row_count) for r in landing.scan_curated_override(files).collect()]
    assert adopted == [("pb_dim_product", 2)]
    assert landing.scan_curated_override(files, force=True).count() == 0


def test_long_cells_and_bare_files_keep_their_rows(spark):
    long = "x" * 200_000
    text = f'BLA Number,Applicant,Proper Name\n1,A,"{long}"\n2,B,b\n3,C,c\n'.encode()
    records = landing.scan_preamble_csv(_files(spark, [("a/purple.csv", text)]))
    assert records.count() == 3
    stacked = landing.union_matching_tables(records).orderBy("rec_no").collect()
    assert [(r["bla_number"], r["applicant"]) for r in stacked] == [("1", "A"), ("2", "B"), ("3", "C")]
    assert stacked[0]["proper_name"] == long


def test_files_are_handed_to_python_in_small_batches(spark):
    files = _files(spark, [(f"x/{i}.zip", bytes(3 << 20)) for i in range(4)]).coalesce(1)
    landing.parsed_files(files)
    batches = map_batches(files.select("content"), lambda found: ((len(batch),) for batch in found), "n bigint").collect()
    assert sum(r["n"] for r in batches) == 4 and len(batches) > 1
