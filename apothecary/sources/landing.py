"""Landing-zone ingestion: raw downloads in, one long table of raw records out.

Input is a DataFrame of landed files ``(path, modification_time, length, content)`` - the shape
of Spark's ``binaryFile`` source (see ``read_landing_zone``). Admission and signature checks are
Spark expressions on a file's first bytes. ``parsed_files`` then opens every file once, in the task
that holds it, and streams out what it finds: archive members, table headers and records, each as a
row of its own. All other functions select from these rows, so a job that needs several of
them can write the rows once and read them back.

Row order within a table is explicit (``rec_no``); order across files is by path.
"""

from __future__ import annotations

from functools import partial, reduce
from typing import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import ArrayType, IntegerType, StringType

from apothecary.contracts import CURATED_TABLES
from apothecary.functions.batches import limit_input, map_batches
from apothecary.functions.text import WHITE_SPACE, normalise_header, normalise_header_text, trim_space
from apothecary.sources import decoders

RECORDS_SCHEMA = "path string, member string, rec_no bigint, header array<string>, cells array<string>"

# Extensions admitted from the landing zone, and the size below which a file is a failed download.
ADMITTED_KINDS = ("csv", "xlsx", "xls", "zip")
MIN_BYTES = 1024
# Markers of a saved web page, looked for (without case) in the first bytes of an admitted file.
PAGE_MARKERS = ("<html", "<!doctype")
PAGE_PROBE_BYTES = 200

# The three approved-drug archive members.
ROLES = tuple(decoders.ARCHIVE_ROLES.values())

# Magic numbers of files that are not text, as hex prefixes, by signature name.
MAGIC_PREFIXES = (
    ("jpeg", ("FFD8FF",)),
    ("png", ("89504E470D0A1A0A",)),
    ("gif", ("474946383761", "474946383961")),
    ("pdf", ("25504446",)),
    ("zip", ("504B0304",)),
)
HTML_PROBE_BYTES = 256
HTML_STARTS = ("<!doctype html", "<html")


def read_landing_zone(spark: SparkSession, path: str) -> DataFrame:
    """A landing folder as landed files, read with Spark's ``binaryFile`` source."""
    return (
        spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
        .select("path", F.col("modificationTime").alias("modification_time"), "length", "content")
    )


def _trim(c: Column) -> Column:
    return trim_space(c)


def _clean(c: Column) -> Column:
    return F.nullif(_trim(c), F.lit(""))


def _extension(c: Column) -> Column:
    return F.lower(F.regexp_extract(c, r"\.([^./]+)$", 1))


def _base_name(c: Column) -> Column:
    return F.regexp_extract(c, r"([^/]*)$", 1)


def _head_text(n: int) -> Column:
    """The first n bytes, one character per byte, so byte markers can be searched as text."""
    return F.decode(F.substring("content", 1, n), "ISO-8859-1")


# ---------------------------------------------------------------- admission and signatures


def admission(files: DataFrame) -> DataFrame:
    """Every landed file with its kind and, when rejected, the reason."""
    kind = _extension(F.col("path"))
    head = F.lower(_head_text(PAGE_PROBE_BYTES))
    is_page = reduce(lambda a, b: a | b, [F.instr(head, m) > 0 for m in PAGE_MARKERS])
    reason = (
        F.when(~kind.isin(*ADMITTED_KINDS), F.lit("extension"))
        .when(F.col("length") < MIN_BYTES, F.lit("too_small"))
        .when(is_page, F.lit("web_page"))
    )
    return files.select("path", "length", kind.alias("kind"), reason.alias("reason"), "content")


def admitted(files: DataFrame) -> DataFrame:
    return admission(files).where(F.col("reason").isNull()).drop("reason")


def scan_landing_zone(files: DataFrame) -> DataFrame:
    """(path, length, kind) of every admitted file."""
    return admitted(files).select("path", "length", "kind")


def _signature() -> Column:
    """What a file's first bytes say it is, or null where they look like text."""
    hexed = F.hex(F.substring("content", 1, 8))
    signature = F.lit(None).cast("string")
    for name, prefixes in reversed(MAGIC_PREFIXES):
        hit = reduce(lambda a, b: a | b, [hexed.startswith(p) for p in prefixes])
        signature = F.when(hit, F.lit(name)).otherwise(signature)
    head = F.lower(F.regexp_replace(_head_text(HTML_PROBE_BYTES), f"^[{WHITE_SPACE}]+", ""))
    is_html = reduce(lambda a, b: a | b, [head.startswith(s) for s in HTML_STARTS])
    return F.coalesce(signature, F.when(is_html, F.lit("html")))


def file_signatures(files: DataFrame) -> DataFrame:
    """(path, signature, severity): .txt/.csv downloads that are really binary files or web pages."""
    text_like = _extension(F.col("path")).isin("txt", "csv")
    return (
        files.where(text_like)
        .select("path", _signature().alias("signature"))
        .where(F.col("signature").isNotNull())
        .withColumn("severity", F.lit("ERROR"))
    )


# ---------------------------------------------------------------- opening files

PARSED_SCHEMA = f"path string, {decoders.ROW_SCHEMA}"
FORMATS = ("member", "tilde", "export", "sheet")


def _reads() -> Column:
    """As what a landed file is to be read: several kinds may fit, or none."""
    path, kind = F.lower("path"), _extension(F.col("path"))
    usable = F.col("reason").isNull()
    loose = (kind == "txt") & (F.col("length") >= MIN_BYTES) & _signature().isNull()
    return F.array_compact(F.array(
        F.when(usable & (kind == "zip"), "archive"), F.when(usable & (kind == "xlsx"), "workbook"),
        F.when(usable & (kind == "csv") & path.contains("purple"), "export"),
        F.when(_curated_name().isin(*CURATED_TABLES), "string"), F.when(loose, "loose")))


# The kinds of files in which each format is found.
FOUND_IN = {
    "member": ("archive",), "tilde": ("archive",), "export": ("archive", "export"), "sheet": ("archive", "workbook"),
    "string": ("string",), "loose": ("loose",),
}


def parsed_files(files: DataFrame, *formats: str) -> DataFrame:
    """What is found in landed files, as rows of ``PARSED_SCHEMA``; see ``decoders.Row``.

    Without ``formats`` these are the admitted files' tables and archive members. Each file is opened once
    and read record by record; a file that cannot be opened gives a row ``unreadable``.
    """
    limit_input(files.sparkSession)
    wanted = set(formats or FORMATS)
    kinds = F.array(*[F.lit(kind) for kind in sorted({kind for name in wanted for kind in FOUND_IN[name]})])
    called = admission(files).select("path", F.array_intersect(_reads(), kinds).alias("kinds"), "content").where(F.size("kinds") > 0)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            for path, kinds, content in zip(batch["path"], batch["kinds"], batch["content"], strict=True):
                opened = partial(pa.BufferReader, content.as_buffer())
                for row in decoders.file_rows(opened, kinds.as_py(), wanted):
                    if row.format in wanted or row.format == "unreadable":
                        yield path.as_py(), *row

    return map_batches(called, rows, PARSED_SCHEMA)


def _headers(parsed: DataFrame, name: str) -> DataFrame:
    return parsed.where((F.col("format") == name) & (F.col("raw_no") == 0))


def _records(parsed: DataFrame, *names: str) -> DataFrame:
    """Kept records of some formats, numbered from 1 in each table."""
    return parsed.where(F.col("format").isin(*names) & F.col("rec_no").isNotNull())


# ---------------------------------------------------------------- archives


def scan_archive_members(files: DataFrame) -> DataFrame:
    """(path, role, member, found): required members of approved-drug archives, or their tables."""
    return archive_members(parsed_files(files, "member"))


def archive_members(parsed: DataFrame) -> DataFrame:
    members = parsed.where("format = 'member'").select("path", "role", "member", "action")
    found = members.where("role is not null")
    expected = members.where("action = 'drugs'").select("path").distinct().select(
        "path", F.explode(F.array(*map(F.lit, ROLES))).alias("role"))
    drugs = expected.join(found.select("path", "role", "member"), ["path", "role"], "left").select(
        "path", "role", "member", F.col("member").isNotNull().alias("found"))
    return drugs.unionByName(found.where("action = 'tables'").select("path", "role", "member", F.lit(True).alias("found")))


def missing_members(files: DataFrame) -> DataFrame:
    """(path, role) of every approved-drug archive lacking a required member."""
    return lacking_members(parsed_files(files, "member"))


def lacking_members(parsed: DataFrame) -> DataFrame:
    return archive_members(parsed).where(~F.col("found")).select("path", "role")


# ---------------------------------------------------------------- tables


def scan_encoding_fallback(files: DataFrame) -> DataFrame:
    """(path, member, encoding, header) of every found products, patent and exclusivity member."""
    return _headers(parsed_files(files, "tilde"), "tilde").select("path", "member", "encoding", F.col("cells").alias("header"))


def tilde_tables(files: DataFrame) -> DataFrame:
    """(path, member, role, rec_no, header, cells) of every found products, patent and exclusivity member."""
    return tilde_records(parsed_files(files, "tilde"))


def tilde_records(parsed: DataFrame) -> DataFrame:
    return _records(parsed, "tilde").select("path", "member", "role", "rec_no", "header", "cells")


def scan_tilde_text(files: DataFrame) -> DataFrame:
    return tilde_tables(files).drop("role")


def scan_preamble_csv(files: DataFrame) -> DataFrame:
    """Records of biologic CSV exports, bare or in archives, below their title lines."""
    return _records(parsed_files(files, "export"), "export").select("path", "member", "rec_no", "header", "cells")


def repair_ragged_rows(files: DataFrame) -> DataFrame:
    """(path, member, raw_no, action) for every record after the header of each CSV export."""
    return parsed_files(files, "export").where("format = 'export' and raw_no > 0").select("path", "member", "raw_no", "action")


def scan_workbook_sheets(files: DataFrame) -> DataFrame:
    return _records(parsed_files(files, "sheet"), "sheet").select("path", "sheet", "rec_no", "header", "cells")


def _member_name() -> Column:
    """The member that a table stands in; for a sheet its name, after its archive member if it has one."""
    return F.when(F.col("format") != "sheet", F.col("member")).when(F.col("member").isNull(), F.col("sheet")).otherwise(
        F.concat_ws("!", "member", "sheet"))


def landing_zone_records(files: DataFrame) -> DataFrame:
    """One long table of raw records of every parsed table in the landing zone."""
    return table_records(parsed_files(files, "tilde", "export", "sheet"))


def table_records(parsed: DataFrame) -> DataFrame:
    return _records(parsed, "tilde", "export", "sheet").select("path", _member_name().alias("member"), "rec_no", "header", "cells")


def rejected_files(files: DataFrame, parsed: DataFrame) -> DataFrame:
    """(path, reason) of every landed file without any record, with the first reason that fits.

    ``parsed`` are the files' ``parsed_files``, best read back from where they were written.
    """
    not_text = F.when((_extension(F.col("path")) == "csv") & ~F.is_valid_utf8(F.col("content").cast("string")), "not_text")
    reasons = admission(files).select("path", F.coalesce("reason", not_text).alias("reason"))
    found = parsed.groupBy("path").agg(F.bool_or(F.col("rec_no").isNotNull()).alias("filled"),
                                       F.bool_or((F.col("format") == "unreadable") & F.col("member").isNull()).alias("unreadable"))
    unreadable = F.when(F.col("unreadable"), "unreadable_archive")
    return reasons.join(found, "path", "left").where("filled is null or not filled").select(
        "path", F.coalesce("reason", unreadable, F.lit("no_records")).alias("reason"))


# ---------------------------------------------------------------- loose text, string CSV


def scan_sniffed_delimiter(files: DataFrame) -> DataFrame:
    """Records of loose text files that have a delimiter."""
    return _records(parsed_files(files, "loose"), "loose").where("delimiter is not null").select("path", "delimiter", "rec_no", "header", "cells")


def scan_whitespace_table(files: DataFrame) -> DataFrame:
    """Records of loose text files whose columns are only aligned by white space."""
    return _records(parsed_files(files, "loose"), "loose").where("delimiter is null").select("path", "rec_no", "header", "cells")


def _curated_name() -> Column:
    return F.regexp_extract(F.lower(_base_name(F.col("path"))), r"^(.*)\.csv$", 1)


def curated_csv_files(files: DataFrame) -> DataFrame:
    """(path, table_name) of landed .csv files named like a curated table, in any case."""
    return files.select("path", _curated_name().alias("table_name")).where(F.col("table_name").isin(*CURATED_TABLES))


def scan_string_csv(files: DataFrame, null_tokens: tuple[str, ...] = ("",)) -> DataFrame:
    """Headered all-text CSV tables: nothing trimmed, cells equal to a null token become null."""
    tokens = F.array(*map(F.lit, null_tokens)).cast("array<string>")
    cells = F.transform("cells", lambda c: F.when(~F.array_contains(tokens, c), c))
    return _records(parsed_files(files, "string"), "string").select("path", "rec_no", "header", cells.alias("cells"))


def scan_curated_override(files: DataFrame, force: bool = False) -> DataFrame:
    """(table_name, path, row_count) of landed files that already hold a curated table."""
    if force:
        return files.sparkSession.createDataFrame([], "table_name string, path string, row_count bigint")
    counts = scan_string_csv(files).groupBy("path").agg(F.count(F.lit(1)).alias("row_count"))
    return curated_csv_files(files).join(counts, "path", "left").select(
        "table_name", "path", F.coalesce(F.col("row_count"), F.lit(0)).cast("bigint").alias("row_count")
    )


def duplicate_headers(files: DataFrame) -> DataFrame:
    """(path, member, name, occurrences, severity) for header names written more than once."""
    headers = parsed_files(files, "export", "string").where("raw_no = 0")
    counted = headers.select("path", "member", "format", F.explode("cells").alias("name")).groupBy("path", "member", "format", "name").agg(
        F.count(F.lit(1)).alias("occurrences"))
    return counted.where(F.col("occurrences") > 1).drop("format").withColumn("severity", F.lit("ERROR"))


# ---------------------------------------------------------------- header conformance

# Alias lists: normalised raw header -> contract column, per source table.
PRODUCT_ALIASES = {
    "ingredient": "ActiveIngredient",
    "dfroute": "DosageFormRoute",
    "dosageformrouteofadministration": "DosageFormRoute",
    "dosageformroute": "DosageFormRoute",
    "tradename": "TradeName",
    "proprietaryname": "TradeName",
    "productname": "TradeName",
    "applicant": "Applicant",
    "applicantcondensed": "Applicant",
    "firm": "Applicant",
    "sponsor": "Applicant",
    "strength": "Strength",
    "appltype": "ApplType",
    "newdrugapplicationtype": "ApplType",
    "applicationtype": "ApplType",
    "applno": "ApplNo",
    "newdrugapplicationnumber": "ApplNo",
    "applicationnumber": "ApplNo",
    "productno": "ProductNo",
    "productnumber": "ProductNo",
    "prodno": "ProductNo",
    "tecode": "TECode",
    "therapeuticequivalencetecode": "TECode",
    "te": "TECode",
    "approvaldate": "ApprovalDate",
    "rld": "ReferenceListedDrugFlag",
    "rs": "ReferenceStandardFlag",
    "type": "MarketingStatus",
    "marketingstatus": "MarketingStatus",
    "applicantfullname": "ApplicantName",
    "applicantname": "ApplicantName",
}
EXCLUSIVITY_ALIASES = {
    "applno": "ApplNo",
    "applicationnumber": "ApplNo",
    "newdrugapplicationnumber": "ApplNo",
    "productno": "ProductNo",
    "productnumber": "ProductNo",
    "prodno": "ProductNo",
    "exclusivitycode": "ExclusivityCode",
    "exclusivity": "ExclusivityCode",
    "exclcode": "ExclusivityCode",
    "exclusivitydate": "ExclusivityEndDate",
    "enddate": "ExclusivityEndDate",
    "expirationdate": "ExclusivityEndDate",
    "expdate": "ExclusivityEndDate",
    "notes": "Notes",
    "note": "Notes",
    "filedate": "FileDate",
    "lastupdatedate": "FileDate",
    "updatedate": "FileDate",
}
PATENT_ALIASES = {
    "applno": "ApplNo",
    "applicationnumber": "ApplNo",
    "newdrugapplicationnumber": "ApplNo",
    "productno": "ProductNo",
    "productnumber": "ProductNo",
    "prodno": "ProductNo",
    "patentno": "PatentNo",
    "patentnumber": "PatentNo",
    "patentexpirationdate": "PatentExpiration",
    "expirationdate": "PatentExpiration",
    "expdate": "PatentExpiration",
    "patentexpiredatetext": "PatentExpiration",
    "drugsubstanceflag": "DrugSubstanceFlag",
    "substance": "DrugSubstanceFlag",
    "drugproductflag": "DrugProductFlag",
    "product": "DrugProductFlag",
    "patentusecode": "PatentUseCode",
    "usecode": "PatentUseCode",
    "delistrequested": "DelistRequested",
    "delistrequestflag": "DelistRequested",
    "delistflag": "DelistRequested",
    "pediatricextension": "PediatricExtension",
    "pediatric": "PediatricExtension",
    "filedate": "FileDate",
    "lastupdatedate": "FileDate",
    "updatedate": "FileDate",
    "submissiondate": "FileDate",
}
BIOLOGIC_ALIASES = {
    "blanumber": "BLANumber",
    "propername": "ProperName",
    "proprietaryname": "ProprietaryName",
    "applicant": "Applicant",
    "dosageform": "DosageForm",
    "route": "Route",
    "routeofadministration": "Route",
    "strength": "Strength",
    "refproductproprietaryname": "ReferenceProductName",
    "referenceproductproprietaryname": "ReferenceProductName",
    "approvaldate": "BLAApprovalDate",
}
ALIASES = {
    "products": PRODUCT_ALIASES,
    "patent": PATENT_ALIASES,
    "exclusivity": EXCLUSIVITY_ALIASES,
    "biologic": BIOLOGIC_ALIASES,
}

# Ordered fuzzy candidates per contract column, tried when no alias matched.
EXCLUSIVITY_FUZZY = {
    "ApplNo": ("Appl No", "Application Number", "NDA", "ANDA", "ApplNo"),
    "ProductNo": ("Product No", "Prod No", "Product Number"),
    "ExclusivityCode": ("Exclusivity Code", "Exclusivity", "EXC Code"),
    "ExclusivityEndDate": ("Exclusivity Date", "End Date", "Expiration Date", "Exp Date"),
    "Notes": ("Notes", "Note", "Comment"),
    "FileDate": ("File Date", "Update Date", "Last Update Date"),
}
PATENT_FUZZY = {
    "ApplNo": ("Appl No", "Application Number", "NDA", "ANDA", "ApplNo"),
    "ProductNo": ("Product No", "Prod No", "Product Number"),
    "PatentNo": ("Patent No", "Patent Number"),
    "PatentExpiration": ("Patent Expiration Date", "Expiration Date", "Exp Date"),
    "PatentUseCode": ("Patent Use Code", "Use Code"),
    "DrugSubstanceFlag": ("Drug Substance Flag", "Substance"),
    "DrugProductFlag": ("Drug Product Flag", "Product"),
    "DelistRequested": ("Delist Requested", "Delist Request Flag"),
    "PediatricExtension": ("Pediatric Extension", "Pediatric"),
    "FileDate": ("File Date", "Update Date", "Last Update Date"),
}
FUZZY = {"patent": PATENT_FUZZY, "exclusivity": EXCLUSIVITY_FUZZY}


def _alias_map(source: Column) -> Column:
    """The alias map of the row's source as a map column (alias lists are small and fixed)."""
    expr = F.lit(None).cast("map<string,string>")
    for name, aliases in ALIASES.items():
        m = F.create_map(*[x for k, v in aliases.items() for x in (F.lit(k), F.lit(v))])
        expr = F.when(source == name, m).otherwise(expr)
    return expr


def tilde_headers(files: DataFrame) -> DataFrame:
    """(path, member, source, header) of every found products, patent and exclusivity member; null without any line."""
    return member_headers(parsed_files(files, "tilde"))


def member_headers(parsed: DataFrame) -> DataFrame:
    return _headers(parsed, "tilde").select("path", "member", F.col("role").alias("source"), "header")


def header_tables(files: DataFrame) -> DataFrame:
    """(path, member, source, header) of every tilde member and CSV export."""
    parsed = parsed_files(files, "tilde", "export").where("raw_no = 0")
    return parsed.select("path", "member", F.coalesce("role", F.lit("biologic")).alias("source"), "header")


def alias_targets(headers: DataFrame) -> DataFrame:
    """(path, member, source, position, header, normalised, target) for every name of header tables."""
    h = headers.select("path", "member", "source", F.posexplode("header").alias("p", "header"))
    h = h.withColumn("normalised", normalise_header(F.col("header")))
    return h.select(
        "path", "member", "source", (F.col("p") + 1).cast("int").alias("position"), "header", "normalised",
        F.element_at(_alias_map(F.col("source")), F.col("normalised")).alias("target"),
    )


def conform_aliases(files: DataFrame) -> DataFrame:
    """(path, member, position, header, normalised, target) for every header name."""
    return alias_targets(header_tables(files)).drop("source")


EXCLUSIVITY_TARGETS = ("ApplNo", "ProductNo", "ExclusivityCode", "ExclusivityEndDate", "Notes", "FileDate")


def conform_contract(files: DataFrame) -> DataFrame:
    """Exclusivity member records projected onto the contract columns by their alias mapping."""
    targets = conform_aliases(files).groupBy("path", "member").agg(
        F.sort_array(F.collect_list(F.struct("position", "target"))).alias("t")
    )
    mapping = targets.select(
        "path", "member",
        *[
            F.array_position(F.transform("t", lambda x: x["target"]), F.lit(name)).alias(f"_{name}")
            for name in EXCLUSIVITY_TARGETS
        ],
    )
    records = tilde_tables(files).where(F.col("role") == "exclusivity")
    j = records.join(mapping, ["path", "member"])
    return j.select(
        "path", "rec_no",
        *[
            F.when(F.col(f"_{name}") > 0, F.get(F.col("cells"), (F.col(f"_{name}") - 1).cast("int"))).alias(name)
            for name in EXCLUSIVITY_TARGETS
        ],
    )


def conform_fuzzy(files: DataFrame) -> DataFrame:
    """(path, member, target, position, header, method) resolving patent and exclusivity columns."""
    return fuzzy_picks(tilde_headers(files))


def fuzzy_picks(headers: DataFrame) -> DataFrame:
    """The header that each contract column takes in every patent and exclusivity member.

    Aliases first; a column still unmapped takes, for each of its candidates in order, the
    header whose normalised form equals the candidate's, else the leftmost header containing it.
    Headers already claimed by an alias or by an earlier column are not considered.
    """
    named = alias_targets(headers.where(F.col("source").isin(*FUZZY)))
    per_table = named.groupBy("path", "member", "source").agg(
        F.sort_array(F.collect_list(F.struct("position", "header", "normalised", "target"))).alias("cols")
    )
    out = []
    for source, columns in FUZZY.items():
        t = per_table.where(F.col("source") == source).withColumn("free", F.filter("cols", lambda c: c["target"].isNull()))
        chosen = []
        for target, candidates in columns.items():
            aliased = F.get(F.filter("cols", lambda c: c["target"] == target), 0)
            picks = []
            for cand in candidates:
                token = normalise_header_text(cand)
                picks.append(F.get(F.filter("free", lambda c: c["normalised"] == token), 0))
                picks.append(F.get(F.filter("free", lambda c: F.instr(c["normalised"], token) > 0), 0))
            picked = f"picked_{target}"
            t = t.withColumn(picked, F.when(aliased.isNull(), F.coalesce(*picks)))
            t = t.withColumn("free", F.filter("free", lambda c: ~c["position"].eqNullSafe(F.col(picked)["position"])))
            chosen.append(F.struct(
                F.lit(target).alias("target"), F.coalesce(aliased, F.col(picked)).alias("c"),
                F.when(aliased.isNull(), "fuzzy").otherwise("alias").alias("method"),
            ))
        out.append(t.select("path", "member", F.explode(F.array(*chosen)).alias("x")))
    both = reduce(lambda a, b: a.unionByName(b), out)
    return both.where(F.col("x.c").isNotNull()).select(
        "path", "member", "x.target", F.col("x.c.position").alias("position"), F.col("x.c.header").alias("header"), "x.method"
    )


PATENT_TARGETS = (
    "ApplNo", "ProductNo", "PatentNo", "PatentExpiration", "DrugSubstanceFlag", "DrugProductFlag", "PatentUseCode",
    "DelistRequested", "PediatricExtension", "FileDate",
)


def project_members(records: DataFrame, picks: DataFrame, targets: tuple[str, ...]) -> DataFrame:
    """Member records with the cells under the headers picked for ``targets``; null where none is picked."""
    at = picks.groupBy("path", "member").agg(F.map_from_entries(F.collect_list(F.struct("target", "position"))).alias("at"))
    return records.join(at, ["path", "member"], "left").select(
        "path", "member", "rec_no",
        *[F.get("cells", F.try_element_at("at", F.lit(name)) - 1).alias(name) for name in targets])


def conform_patent_members(files: DataFrame) -> DataFrame:
    """Patent member records under the contract columns that ``conform_fuzzy`` picks."""
    return project_members(tilde_tables(files).where(F.col("role") == "patent"), conform_fuzzy(files), PATENT_TARGETS)


# Biologic export columns by the normalised header of the export.
EXPORT_COLUMNS = (
    ("nru", "nru"),
    ("bla_number", "blanumber"),
    ("applicant", "applicant"),
    ("proprietary_name", "proprietaryname"),
    ("proper_name", "propername"),
    ("strength", "strength"),
    ("dosage_form", "dosageform"),
    ("route", "routeofadministration"),
    ("approval_date", "approvaldate"),
    ("ref_proprietary_name", "refproductproprietaryname"),
    ("ref_proper_name", "refproductpropername"),
    ("licensure", "licensure"),
    ("marketing_status", "marketingstatus"),
    ("first_licensure_date", "dateoffirstlicensure"),
    ("exclusivity_exp_date", "exclusivityexpirationdate"),
    ("first_interchangeable_excl_date", "firstinterchangeableexclusivityexpdate"),
    ("ref_product_excl_date", "refproductexclusivityexpdate"),
    ("orphan_excl_date", "orphanexclusivityexpdate"),
)


@pandas_udf(ArrayType(StringType()))
def _normalise_array_udf(headers: pd.Series) -> pd.Series:
    return pd.Series(
        [None if h is None else [normalise_header_text(x) for x in h] for h in headers], dtype=object
    )


def _biologic_tables(records: DataFrame) -> DataFrame:
    """(path, member, header, norm) of every table among the records that looks like a biologic listing."""
    tables = records.select("path", "member", "header").dropDuplicates(["path", "member"])
    tables = tables.withColumn("norm", _normalise_array_udf(F.col("header")))
    return tables.where(F.array_contains("norm", "blanumber") & F.arrays_overlap(
        "norm", F.array(F.lit("applicant"), F.lit("proprietaryname"), F.lit("propername"))))


def _stacked(records: DataFrame, positions: DataFrame) -> DataFrame:
    """Records of the tables in ``positions`` (path, member, at), each export column taking the cell at its position."""
    at = positions.select(F.col("path").alias("_path"), F.col("member").alias("_member"), "at")
    same = (F.col("path") == F.col("_path")) & F.col("member").eqNullSafe(F.col("_member"))  # bare files have no member
    return records.join(at, same).select(
        "path", "member", "rec_no",
        *[F.when(F.col("at")[i] > 0, F.get("cells", F.col("at")[i] - 1)).alias(c) for i, (c, _) in enumerate(EXPORT_COLUMNS)],
    )


def union_matching_tables(records: DataFrame) -> DataFrame:
    """Records of every biologic-looking table stacked by column name into the export's columns."""
    exact = F.array(*[F.array_position("norm", F.lit(n)).cast("int") for _, n in EXPORT_COLUMNS])
    return _stacked(records, _biologic_tables(records).withColumn("at", exact))


# Names that a biologic column's normalised header may have, in the order in which columns choose.
EXPORT_HEADERS = {
    "nru": ("nru",),
    "bla_number": ("blanumber",),
    "applicant": ("applicant",),
    "proprietary_name": ("proprietaryname",),
    "proper_name": ("propername",),
    "strength": ("strength",),
    "dosage_form": ("dosageform",),
    "route": ("routeofadministration", "route"),
    "approval_date": ("approvaldate",),
    "ref_proprietary_name": ("refproductproprietaryname", "referenceproductproprietaryname"),
    "ref_proper_name": ("refproductpropername", "referenceproductpropername"),
    "first_licensure_date": ("dateoffirstlicensure",),
    "licensure": ("licensure",),
    "marketing_status": ("marketingstatus",),
    "exclusivity_exp_date": ("exclusivityexpirationdate",),
    "first_interchangeable_excl_date": ("firstinterchangeableexclusivityexpdate",),
    "ref_product_excl_date": ("refproductexclusivityexpdate",),
    "orphan_excl_date": ("orphexclusivityexpdate", "orphanexclusivityexpdate"),
}
# Columns whose header must be one of the names; the others may also take a header that contains one.
EXACT_ONLY = ("nru", "bla_number", "applicant", "proprietary_name", "proper_name", "strength", "dosage_form", "route")


def pick_export_headers(normalised: list[str]) -> list[int]:
    """The 1-based position of the header that each of ``EXPORT_COLUMNS`` takes; 0 where it takes none."""
    taken: dict[str, int] = {}
    for column, names in EXPORT_HEADERS.items():
        equal = [i for i, header in enumerate(normalised, 1) if header in names]
        if equal:
            taken[column] = equal[0]
    for column, names in EXPORT_HEADERS.items():
        if column not in taken and column not in EXACT_ONLY:
            free = [i for i, header in enumerate(normalised, 1)
                    if i not in taken.values() and any(name in header for name in names)]
            if free:
                taken[column] = free[0]
    return [taken.get(column, 0) for column, _ in EXPORT_COLUMNS]


@pandas_udf(ArrayType(IntegerType()))
def _pick_export_headers_udf(normalised: pd.Series) -> pd.Series:
    return normalised.map(pick_export_headers)


def biologic_headers(records: DataFrame) -> DataFrame:
    """(path, member, header, at): which header each export column takes in every biologic-looking table."""
    return _biologic_tables(records).select("path", "member", "header", _pick_export_headers_udf("norm").alias("at"))


def conform_biologic_headers(records: DataFrame) -> DataFrame:
    """(path, member, target, position, header) for every export column found in a biologic-looking table."""
    targets = F.array(*[F.lit(c) for c, _ in EXPORT_COLUMNS])
    picks = biologic_headers(records).select("path", "member", "header", F.explode(F.arrays_zip(targets.alias("target"), "at")).alias("x"))
    return picks.where("x.at > 0").select(
        "path", "member", "x.target", F.col("x.at").alias("position"), F.get("header", F.col("x.at") - 1).alias("header"))


def biologic_rows(records: DataFrame) -> DataFrame:
    """Biologic records as delivered export rows: ``ord`` (path, member and record), ``src_file`` and the export columns."""
    rows = _stacked(records, biologic_headers(records))
    return rows.select(F.struct("path", "member", "rec_no").alias("ord"), F.col("path").alias("src_file"), *[c for c, _ in EXPORT_COLUMNS])


def adopted_names(files: DataFrame, names: list[str]) -> list[str]:
    """Which of the named curated tables have landed ready-made."""
    return [r["table_name"] for r in curated_csv_files(files).where(F.col("table_name").isin(names)).select("table_name").distinct().collect()]


def adopted_tables(files: DataFrame, force: bool = False) -> dict[str, DataFrame]:
    """Curated tables delivered ready-made in the landing zone, typed by their contracts.

    Each adopted file's text cells are placed by header name onto the table's columns (missing
    columns null) and cast with ``try_cast``, so a bad cell becomes null rather than failing. Of
    several files for one table, the one with the greatest path counts.
    """
    from apothecary.contracts import TABLES

    if force:
        return {}
    found = curated_csv_files(files).groupBy("table_name").agg(F.max("path").alias("path")).collect()  # a row per table
    out = {}
    for name, path in found:
        t = scan_string_csv(files.where(F.col("path") == path))
        cols = []
        for field in TABLES[name].schema.fields:
            pos = F.array_position(F.col("header"), F.lit(field.name)).cast("int")
            text = F.when(pos > 0, F.get(F.col("cells"), pos - 1))
            cols.append(text.try_cast(field.dataType).alias(field.name))
        out[name] = t.select(*cols)
    return out
