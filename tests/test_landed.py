"""Curated tables built from landed files, and files that give nothing (all contents are made up for the tests)."""

import io
import zipfile

from apothecary.plans import landed, links, orange, refresh
from apothecary.sources import landing
from tests.test_history import _products
from tests.test_landing import _big, _files, _zip

PRODUCTS = "~".join(landed.PRODUCT_HEADERS) + "\nASPIRIN~TABLET;ORAL~Asp~ACME~1MG~N~000001~001~AB~Jan 2, 2020~Yes~No~RX~ACME INC\n"
PATENT = "Application Number~Product Number~Patent No~Expiration Date~My Use Code\n000001~001~123~Jan 2, 2030~U-1\n"
EXCLUSIVITY = "Appl_No~Product_No~Exclusivity_Code~Exclusivity_Date\n000001~001~NCE~Jan 2, 2031\n"


def _archive(products=PRODUCTS, patent=PATENT):
    members = [("products.txt", products.encode("utf-16")), ("exclusivity.txt", EXCLUSIVITY.encode())]
    return _zip([*members, ("patent.txt", patent.encode("cp1252"))] if patent else members)


def _save(files, folder):
    files.write.parquet(str(folder / "landed_files.parquet"))
    return str(folder)


def test_archives_become_six_tables(spark, tmp_path):
    files = _files(spark, [
        ("z/1.zip", _archive()), ("z/2.zip", _archive(patent=None)), ("z/3.zip", _archive(PRODUCTS.replace("RLD", "R.L.D."))),
        ("z/4.zip", _archive(products=""))])
    counts = dict(map(tuple, refresh.orange_book_from_files(spark, _save(files, tmp_path)).collect()))
    assert counts == {name: 1 for name in counts} and len(counts) == 6
    headers = landing.tilde_headers(files)
    assert sorted(map(tuple, landed.left_out(headers, landing.missing_members(files)).collect())) == [
        ("z/2.zip", "no patent member"), ("z/3.zip", "product headers missing"), ("z/4.zip", "product headers missing")]
    tables = orange.build_tables(**landed.drug_rows(landing.tilde_tables(files), headers))
    patent = tables["ob_fact_patent"].first()
    assert (patent.ApplNo, patent.PatentNo, str(patent.PatentExpiration), patent.PatentUseCode) == ("000001", "123", "2030-01-02", "U-1")
    assert tables["ob_dim_application"].first().ApplicantName == "ACME INC"


EXPORT = "N/R/U,BLA Number,Applicant,Proprietary Name,Approval Date (US),Date of First Licensure\nN,100,Acme,Brand,Jan 2 2020,\n"


def test_biologic_tables_are_adopted_or_built(spark, tmp_path):
    items = [("p/purple.csv", _big(EXPORT))]
    ready = [(f"{folder}/pb_dim_product.csv", b"BLANumber\n" + b"7\n" * n) for folder, n in (("a", 1), ("b", 2))]
    rows = refresh.purple_book_from_files(spark, _save(_files(spark, items + ready), tmp_path)).collect()
    assert {(r.table_name, r.status, r.row_count) for r in rows if not r.force} == {
        ("pb_dim_product", "adopted", 2), ("pb_dim_biosimilar", "skipped", 0),
        ("pb_fact_exclusivity", "skipped", 0), ("pb_dim_application", "skipped", 0)}
    assert {r.table_name: r.row_count for r in rows if r.force and r.status == "built"} == {
        "pb_dim_product": 1, "pb_dim_biosimilar": 0, "pb_fact_exclusivity": 0, "pb_dim_application": 1}


def test_drifting_biologic_headers(spark):
    records = landing.scan_preamble_csv(_files(spark, [("p/purple.csv", _big(EXPORT))]))
    found = {r.target: (r.position, r.header) for r in landing.conform_biologic_headers(records).collect()}
    assert found == {
        "nru": (1, "N/R/U"), "bla_number": (2, "BLA Number"), "applicant": (3, "Applicant"), "proprietary_name": (4, "Proprietary Name"),
        "approval_date": (5, "Approval Date (US)"), "first_licensure_date": (6, "Date of First Licensure")}


def test_every_file_gives_records_or_a_reason(spark):
    empty = io.BytesIO()
    with zipfile.ZipFile(empty, "w") as z:
        z.writestr("picture.png", b"0" * 2000)
    files = _files(spark, [
        ("a/readme.md", b"x" * 2000), ("a/small.csv", b"x"), ("a/page.csv", b"<html>" + b"x" * 2000),
        ("a/broken.zip", b"PK" + b"0" * 2000), ("a/broken.xlsx", b"0" * 2000), ("a/purple.csv", b"%PDF\xff\xfe,\n1\n" * 200),
        ("a/other.csv", b"a,b\n1,2\n" * 200), ("a/old.xls", b"0" * 2000), ("a/empty.zip", empty.getvalue()),
        ("a/purple-cp1252.csv", _big(EXPORT).replace(b"Acme", b"Acm\xe9")), ("a/good.zip", _archive())])
    records = landing.landing_zone_records(files)
    assert {r.path for r in records.select("path").distinct().collect()} == {"a/purple-cp1252.csv", "a/good.zip"}
    assert dict(map(tuple, landing.rejected_files(files, landing.parsed_files(files)).collect())) == {
        "a/readme.md": "extension", "a/small.csv": "too_small", "a/page.csv": "web_page", "a/broken.zip": "unreadable_archive",
        "a/broken.xlsx": "unreadable_archive", "a/purple.csv": "not_text", "a/other.csv": "no_records", "a/old.xls": "no_records",
        "a/empty.zip": "no_records"}


def test_reference_licences(spark):
    columns = ["ord", "src_file", *[c for c, _ in landing.EXPORT_COLUMNS]]
    given = [{"bla_number": "1", "proprietary_name": "Brand"}, {"bla_number": "2", "proprietary_name": "BRAND"},
             {"bla_number": "3", "ref_proprietary_name": "brand"}, {"bla_number": "3", "ref_proprietary_name": "brand"},
             {"bla_number": None, "ref_proprietary_name": "other"}]
    rows = spark.createDataFrame([tuple({"ord": i, **r}.get(c) for c in columns) for i, r in enumerate(given)],
                                 ", ".join(f"{c} {'bigint' if c == 'ord' else 'string'}" for c in columns))
    assert sorted(map(str, map(tuple, links.reference_licences(rows).collect()))) == [
        "('3', 'brand', '1')", "('3', 'brand', '2')", "(None, 'other', None)"]


def test_ingredient_concepts(spark):
    products = _products(spark, [{"appl_no": "1", "product_no": "001", "ingredient": i, "ord": n, "src_file": "f"}
                                 for n, i in enumerate(["Aspirin ; caffeine;", "ASPIRIN; CAFFEINE"])])
    body = '{"properties": {"rxcui": "9", "name": " aspirin", "tty": "IN"}}'
    responses = spark.createDataFrame([(1, "properties", "9", None, body)],
                                      "response_id bigint, endpoint string, request_key string, fetched_at timestamp, body string")
    assert sorted(map(str, map(tuple, links.ingredient_concepts(products, responses).collect()))) == [
        "('1', '001', 'ASPIRIN', '9')", "('1', '001', 'CAFFEINE', None)"]
