"""Landing-zone jobs over the delivered ``landed_files`` table (see ``sources.landing``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from apothecary.session import read_input
from apothecary.sources import landing


def _files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "landed_files")


def scan_landing_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    return landing.scan_landing_zone(_files(spark, data_dir))


def check_file_signatures(spark: SparkSession, data_dir: str) -> DataFrame:
    return landing.file_signatures(_files(spark, data_dir))


def scan_archive_members(spark: SparkSession, data_dir: str) -> DataFrame:
    return landing.scan_archive_members(_files(spark, data_dir))


def scan_encoding_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    return landing.scan_encoding_fallback(_files(spark, data_dir))


def scan_tilde_text(spark: SparkSession, data_dir: str) -> DataFrame:
    return landing.scan_tilde_text(_files(spark, data_dir))


def scan_preamble_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    return landing.scan_preamble_csv(_files(spark, data_dir))


def repair_ragged_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return landing.repair_ragged_rows(_files(spark, data_dir))


def scan_workbook_sheets(spark: SparkSession, data_dir: str) -> DataFrame:
    return landing.scan_workbook_sheets(_files(spark, data_dir))


def scan_sniffed_delimiter(spark: SparkSession, data_dir: str) -> DataFrame:
    return landing.scan_sniffed_delimiter(_files(spark, data_dir))


def scan_whitespace_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return landing.scan_whitespace_table(_files(spark, data_dir))


def scan_string_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    return landing.scan_string_csv(_files(spark, data_dir))


def scan_curated_override(spark: SparkSession, data_dir: str) -> DataFrame:
    return landing.scan_curated_override(_files(spark, data_dir))


def check_duplicate_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    return landing.duplicate_headers(_files(spark, data_dir))


def conform_aliases(spark: SparkSession, data_dir: str) -> DataFrame:
    return landing.conform_aliases(_files(spark, data_dir))


def conform_fuzzy(spark: SparkSession, data_dir: str) -> DataFrame:
    return landing.conform_fuzzy(_files(spark, data_dir))


def conform_contract(spark: SparkSession, data_dir: str) -> DataFrame:
    return landing.conform_contract(_files(spark, data_dir))


def conform_patent_members(spark: SparkSession, data_dir: str) -> DataFrame:
    return landing.conform_patent_members(_files(spark, data_dir))


def missing_members(spark: SparkSession, data_dir: str) -> DataFrame:
    return landing.missing_members(_files(spark, data_dir))


def union_matching_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    return landing.union_matching_tables(landing.landing_zone_records(_files(spark, data_dir)))


def conform_biologic_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    return landing.conform_biologic_headers(landing.landing_zone_records(_files(spark, data_dir)))
