"""Refresh, validation and load jobs: the pipeline a data team runs end to end.

* ``*_refresh`` build one registry's curated tables and publish them as one version;
* ``quality_*`` run the checks over freshly built tables (and the landing zone);
* ``load_*`` and ``gated_publish`` move curated tables into catalog tables, parents first,
  only when validation allows it;
* ``full_refresh`` chains everything: build, stage, validate, then load or block.
"""

from __future__ import annotations

import logging
import os
from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from apothecary import catalog
from apothecary.contracts import FOREIGN_KEYS, GROUPS, KEYED_TABLES, TABLES, load_order
from apothecary.functions import clean, yes_no_bool
from apothecary.operators import profile, quality
from apothecary.plans import concepts, curated, landed, orange, purple, serving
from apothecary.session import new_run_id, output_root, read_input
from apothecary.sinks import COUNTS_SCHEMA, publish, read_published
from apothecary.sources import landing

logger = logging.getLogger(__name__)

CURATED = "curated"
STAGING = "staging"
SERVING = "serving"
FINDINGS = "findings"
DATABASE = "curated"


def _root(spark: SparkSession, *parts: str) -> str:
    return os.path.join(output_root(spark), *parts)


# ---------------------------------------------------------------- refresh jobs


def orange_book_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and publish the six approved-drug tables; returns (table_name, row_count)."""
    return publish(curated.build_group(spark, data_dir, "ob"), _root(spark, CURATED))


def purple_book_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and publish the four biologic tables; returns (table_name, row_count)."""
    return publish(curated.build_group(spark, data_dir, "pb"), _root(spark, CURATED))


def concept_graph_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expand the seeds and publish the three concept tables plus the summary."""
    seeds = read_input(spark, data_dir, "seed_names")
    responses = read_input(spark, data_dir, "concept_responses")
    e = concepts.expand(seeds, responses, persist=True)
    tables = dict(e.tables())
    tables["rxnorm_summary"] = e.summary()
    return publish(tables, _root(spark, CURATED))


def serving_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and publish the five serving tables."""
    return publish(serving.serving_tables(spark, data_dir), _root(spark, SERVING))


def _ingested(spark: SparkSession, files: DataFrame) -> DataFrame:
    """Open every landed file once; publish what is found, the rejected files and the missing members."""
    root = _root(spark, "landing")
    publish({"parsed_files": landing.parsed_files(files)}, root)
    parsed = read_published(spark, root, "parsed_files")
    publish({"rejected_files": landing.rejected_files(files, parsed), "missing_members": landing.lacking_members(parsed)}, root)
    return parsed


def landing_zone_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every record of the landing zone's tables, by path."""
    return landing.table_records(_ingested(spark, read_input(spark, data_dir, "landed_files"))).orderBy("path", "member", "rec_no")


def landing_zone_rejected_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every landed file that gives no records, with the reason."""
    _ingested(spark, read_input(spark, data_dir, "landed_files"))
    return read_published(spark, _root(spark, "landing"), "rejected_files")


def orange_book_from_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and publish the six approved-drug tables from landed archives; returns (table_name, row_count).

    Archives left out are published with their reason as ``left_out_archives``.
    """
    return publish(_drug_tables(spark, _ingested(spark, read_input(spark, data_dir, "landed_files"))), _root(spark, CURATED))


def _drug_tables(spark: SparkSession, parsed: DataFrame) -> dict[str, DataFrame]:
    headers = landing.member_headers(parsed)
    publish({"left_out_archives": landed.left_out(headers, landing.lacking_members(parsed))}, _root(spark, "landing"))
    return orange.build_tables(**landed.drug_rows(landing.tilde_records(parsed), headers))


def _biologic_tables(spark: SparkSession, files: DataFrame, parsed: DataFrame, force: bool) -> dict[str, DataFrame]:
    """Biologic tables that landed ready-made; without any, or by force, those built from landed exports."""
    adopted = {name: t for name, t in landing.adopted_tables(files, force).items() if TABLES[name].group == "pb"}
    return adopted or purple.build_tables(landing.biologic_rows(landing.table_records(parsed)))


def purple_book_from_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Adopt landed ready-made biologic tables, or build them from landed exports; then build them all by force.

    Returns (force, table_name, status, row_count). Without force, one adopted table is enough to build none.
    """
    files = read_input(spark, data_dir, "landed_files")
    parsed, out = _ingested(spark, files), []
    names = [name for name, table in TABLES.items() if table.group == "pb"]
    for force in (False, True):
        tables = _biologic_tables(spark, files, parsed, force)
        rows = dict(map(tuple, publish(tables, _root(spark, CURATED)).collect()))  # a row per table
        status = "built" if force or not landing.adopted_names(files, names) else "adopted"
        out += [(force, name, status if name in rows else "skipped", rows.get(name, 0)) for name in names]
    return spark.createDataFrame(out, "force boolean, table_name string, status string, row_count bigint")


def snapshot_append_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append every monthly patent delivery to a fresh target, repeats across deliveries kept.

    Each delivery is made distinct within itself only; all deliveries are appended in one job,
    each into its own ``src_file`` partition, so delivery order cannot change the result.
    """
    patents = read_input(spark, data_dir, "ob_patents")
    target = _root(spark, "snapshot_append", new_run_id())
    deliveries = orange.fact_patent_by_delivery(patents)
    append_deliveries(deliveries, target)
    return spark.read.schema(deliveries.schema).parquet(target).select(*deliveries.columns)


def append_deliveries(deliveries: DataFrame, target: str) -> None:
    """Append delivery rows to a target folder without removing repeats."""
    deliveries.write.mode("append").parquet(target)


# ---------------------------------------------------------------- checks


def _key_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Not cached: counting rows and grouping keys each compute only the few columns they need. Tables without a key are left out."""
    built = curated.build_all(spark, data_dir)
    tables = {name: built[name] for name in KEYED_TABLES}
    return quality.key_measures(tables, quality.table_contract(tables))


def table_row_census(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.row_census(curated.build_all(spark, data_dir)).select(
        "table_name", F.coalesce(F.col("row_count"), F.lit(0)).cast("bigint").alias("row_count")
    )


def check_table_contract(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.table_contract(curated.build_all(spark, data_dir))


def check_duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.duplicate_keys(_key_measures(spark, data_dir))


def check_null_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.null_keys(_key_measures(spark, data_dir))


def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orphans of every relation; only the columns that relations use are built."""
    built = curated.build_all(spark, data_dir)
    used = _relation_columns()
    return quality.foreign_keys({name: built[name].select(*sorted(columns)) for name, columns in used.items() if built.get(name) is not None})


def _relation_columns() -> dict[str, set[str]]:
    """The columns that relations use, by table."""
    used: dict[str, set[str]] = {}
    for fk in FOREIGN_KEYS:
        used.setdefault(fk.child, set()).update(fk.columns)
        used.setdefault(fk.parent, set()).update(fk.columns)
    return used


def profile_column_types(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.profile_tables({k: v for k, v in curated.build_all(spark, data_dir).items() if v is not None})


def findings(tables: dict, files: DataFrame | None) -> DataFrame:
    sigs = landing.file_signatures(files) if files is not None else None
    dups = landing.duplicate_headers(files) if files is not None else None
    return quality.quality_report(tables, sigs, dups)


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """All findings over freshly built tables and the landing zone; the findings are published.

    ``operators.quality.passes`` gives the verdict on them.
    """
    files = read_input(spark, data_dir, "landed_files")
    root = _root(spark, FINDINGS)
    publish({"quality_findings": findings(_staged_keys(spark, curated.build_all(spark, data_dir)), files)}, root)
    return read_published(spark, root, "quality_findings")


def _staged_keys(spark: SparkSession, tables: dict[str, DataFrame | None]) -> dict[str, DataFrame | None]:
    """All rows of the tables, built once for many checks: columns of keys and relations are staged, the others are null."""
    used, root = _relation_columns(), _root(spark, STAGING, new_run_id())
    kept = {}
    for name, df in tables.items():
        if df is not None:
            checked = used.get(name, set()) | set(TABLES[name].keys)
            kept[name] = df.select(*([c for c in df.columns if c in checked] or df.columns[:1]))
    if kept:
        publish(kept, root)
    out: dict[str, DataFrame | None] = dict.fromkeys(tables)
    for name, narrow in kept.items():
        staged = read_published(spark, root, name, narrow.schema)
        out[name] = staged.select(*[F.col(f.name) if f.name in narrow.columns else F.lit(None).cast(f.dataType).alias(f.name)
                                    for f in tables[name].schema.fields])
    return out


# ---------------------------------------------------------------- loading


def coerce_flags(df: DataFrame) -> DataFrame:
    """Columns whose name contains 'flag' become booleans by the yes/no vocabulary."""
    return df.select(
        *[
            yes_no_bool(F.col(f"`{c}`").cast("string")).alias(c) if "flag" in c.lower() else F.col(f"`{c}`")
            for c in df.columns
        ]
    )


def coerce_flag_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    patents = read_input(spark, data_dir, "ob_patents")
    flags = [c for c in patents.columns if "flag" in c.lower()]
    return coerce_flags(patents.select("ord", *flags))


def prepare_for_load(df: DataFrame) -> DataFrame:
    """Text cells trimmed (blank to null) and flag columns as booleans."""
    cleaned = df.select(
        *[clean(F.col(f"`{f.name}`")).alias(f.name) if f.dataType.simpleString() == "string" else F.col(f"`{f.name}`")
          for f in df.schema.fields]
    )
    return coerce_flags(cleaned)


def _ensure_namespace(spark: SparkSession, database: str) -> str:
    location = _root(spark, "catalog", f"{database}.db")
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION '{location}'")
    return location


def load_table(df: DataFrame | None, name: str, mode: str = "replace", database: str = DATABASE) -> int:
    """Load one table into ``database.name``; returns rows loaded (0 leaves the target untouched)."""
    (_, status, rows), = load_tables({name: df}, mode, database)
    if status == "failed":
        raise RuntimeError(f"{name} could not be loaded")
    return rows


def load_tables(tables: dict[str, DataFrame | None], mode: str = "replace", database: str = DATABASE) -> list[tuple[str, str, int]]:
    """Load tables in the given order as one change; returns (table_name, status, rows).

    Missing and empty input is skipped and leaves its target untouched, and a table that fails does not stop the
    rest. Readers see none of the new rows until all tables are written, then all of them.
    """
    if mode not in ("replace", "append"):
        raise ValueError("mode must be 'replace' or 'append'")
    out, load = [], None
    for name, df in tables.items():
        try:
            if df is not None and load is None:
                load = catalog.Load(df.sparkSession, database, _root(df.sparkSession, "catalog", database))
            rows = 0 if df is None else load.write(name, prepare_for_load(df))
            out.append((name, "loaded" if rows else "skipped", rows))
        except Exception:
            logger.exception("loading %s failed", name)
            out.append((name, "failed", 0))
    if load is not None:
        load.commit(append=mode == "append")
    return out


def sink_table_load(spark: SparkSession, data_dir: str, table: str = "ob_dim_product", mode: str = "replace") -> DataFrame:
    tables = curated.build_group(spark, data_dir, TABLES[table].group)
    rows = load_table(tables.get(table), table, mode)
    return spark.createDataFrame([(table, mode, rows)], "table_name string, mode string, rows_loaded bigint")


MANIFEST_SCHEMA = "table_name string, status string, rows bigint"


def load_manifest(tables: dict, sources: tuple[str, ...] = GROUPS, database: str = DATABASE) -> list[tuple]:
    """Load every chosen table in replace mode, parents first, as one change; a failure does not stop the rest."""
    chosen = {name: tables.get(name) for name in load_order() if TABLES[name].group in sources}
    return load_tables(chosen, "replace", database) + [(name, "skipped", 0) for name in load_order() if name not in chosen]


def sink_load_manifest(spark: SparkSession, data_dir: str, sources: tuple[str, ...] = GROUPS) -> DataFrame:
    """Build and load the chosen groups; one whose input cannot be read fails alone."""
    tables, failed = {}, set()
    for group in sources:
        try:
            tables.update(curated.build_group(spark, data_dir, group))
        except Exception:
            failed.add(group)
    rows = [(name, "failed", 0) if TABLES[name].group in failed else (name, status, count)
            for name, status, count in load_manifest(tables, sources)]
    return spark.createDataFrame(rows, MANIFEST_SCHEMA)


def stage(spark: SparkSession, data_dir: str) -> tuple[dict, dict]:
    """Build and stage every group; returns (staged tables, failed table names -> group)."""
    staged: dict = {}
    failed: dict = {}
    root = _root(spark, STAGING)
    for group in GROUPS:
        try:
            built = curated.build_group(spark, data_dir, group)
            publish(built, root)
            for name in built:
                staged[name] = read_published(spark, root, name, TABLES[name].schema)
        except Exception:
            for name, t in TABLES.items():
                if t.group == group:
                    failed[name] = group
    return staged, failed


def gated_publish(spark: SparkSession, data_dir: str, force: bool = False, skip_validate: bool = False):
    """Stage, validate (unless skipped), then load when allowed. Returns a summary and load rows."""
    staged, failed = stage(spark, data_dir)
    errors = warnings = 0
    if not skip_validate:
        tables = {name: staged.get(name) for name in TABLES}
        report = findings(tables, read_input(spark, data_dir, "landed_files"))
        root = _root(spark, FINDINGS)
        publish({"quality_findings": report}, root)
        errors, warnings = quality.error_count(read_published(spark, root, "quality_findings"))
    allowed = skip_validate or force or errors == 0
    loads = load_manifest(staged) if allowed else []
    return (errors, warnings, force, allowed), loads, failed


def sink_gated_publish(spark: SparkSession, data_dir: str, force: bool = False, skip_validate: bool = False) -> DataFrame:
    (errors, warnings, forced, _), loads, _ = gated_publish(spark, data_dir, force, skip_validate)
    published = any(status == "loaded" for _, status, _ in loads)
    return spark.createDataFrame([(errors, warnings, forced, published)], "errors bigint, warnings bigint, forced boolean, published boolean")


def full_refresh_run(spark: SparkSession, data_dir: str, force: bool = False, skip_validate: bool = False) -> DataFrame:
    """Build, validate and load all curated tables: loaded, blocked or failed per table."""
    (errors, warnings, forced, allowed), loads, failed = gated_publish(spark, data_dir, force, skip_validate)
    loaded = {name: (status, rows) for name, status, rows in loads}
    rows = []
    for name in TABLES:
        if name in failed:
            rows.append((name, "failed", 0))
        elif not allowed:
            rows.append((name, "blocked", 0))
        else:
            status, n = loaded.get(name, ("failed", 0))
            rows.append((name, "loaded" if status in ("loaded", "skipped") else status, n))
    return spark.createDataFrame(rows, "table_name string, status string, row_count bigint")


def _staged_from_files(spark: SparkSession, data_dir: str, files: DataFrame) -> tuple[dict, set[str]]:
    """The curated tables of landed files and answers, staged out of readers' sight, and the names of those whose build failed."""
    parsed = _ingested(spark, files)
    builds = {
        "ob": lambda: _drug_tables(spark, parsed),
        "pb": lambda: _biologic_tables(spark, files, parsed, force=False),
        "rxnorm": lambda: concepts.expand(*(read_input(spark, data_dir, t) for t in ("seed_names", "concept_responses")), persist=True).tables(),
    }
    staged, failed, root = {}, set(), _root(spark, STAGING, new_run_id())
    for group, build in builds.items():
        try:
            built = {name: t for name, t in build().items() if name in TABLES}
            publish(built, root)
            staged |= {name: read_published(spark, root, name, t.schema) for name, t in built.items()}
        except Exception:
            logger.exception("building %s tables failed", group)
            failed.update(name for name, t in TABLES.items() if t.group == group)
    return staged, failed


def run_from_files(spark: SparkSession, data_dir: str, database: str) -> list[tuple[bool, str, str, int]]:
    """Build all tables from landed files, validate them, and load them into ``database`` if allowed, then by force.

    Returns (force, table_name, status, row_count) for both runs. Tables whose build or load failed are ``failed``;
    of the others all are ``blocked`` where an error forbids the load. What is loaded appears as one change.
    """
    files = read_input(spark, data_dir, "landed_files")
    staged, failed = _staged_from_files(spark, data_dir, files)
    root = _root(spark, FINDINGS)
    publish({"quality_findings": findings({name: staged.get(name) for name in TABLES}, files)}, root)
    errors, _ = quality.error_count(read_published(spark, root, "quality_findings"))
    rows = []
    for force in (False, True):
        loads = {name: ("blocked", 0) for name in TABLES}
        if force or not errors:
            loads = {name: (status, count) for name, status, count in load_manifest(staged, database=database)}
        rows += [(force, name, *(("failed", 0) if name in failed else loads[name])) for name in TABLES]
    return rows


def full_run_from_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """``run_from_files`` into a database of its own, without earlier tables."""
    rows = run_from_files(spark, data_dir, f"registry_{new_run_id()}")
    return spark.createDataFrame(rows, "force boolean, table_name string, status string, row_count bigint")


def check_loaded_tables(spark: SparkSession, database: str = DATABASE) -> DataFrame:
    """Findings for each curated table as readers of ``database`` see it; the run fails if any is an ERROR."""
    return quality.table_findings({name: catalog.loaded(spark, database, _root(spark, "catalog", database), name) for name in TABLES})


def published_tables_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """The state of the tables that a full run from landed files leaves to readers."""
    database = f"registry_{new_run_id()}"
    run_from_files(spark, data_dir, database)
    return check_loaded_tables(spark, database)


def sink_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every curated table as headered CSV, overwriting earlier output."""
    tables = curated.build_all(spark, data_dir)
    root = _root(spark, "csv")
    rows = []
    for name, df in tables.items():
        if df is None:
            continue
        written = Observation()
        write_csv(df.observe(written, F.count(F.lit(1)).alias("rows")), os.path.join(root, name))
        rows.append((name, written.get["rows"]))
    return spark.createDataFrame(rows, COUNTS_SCHEMA)


def write_csv(df: DataFrame, path: str) -> None:
    """Headered CSV in contract order: null as an empty cell, dates as yyyy-MM-dd, quotes doubled."""
    (
        df.write.mode("overwrite")
        .option("header", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("nullValue", "")
        .option("dateFormat", "yyyy-MM-dd")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


# Declared database column types of the concept tables, by column name; any other column is
# NVARCHAR(400).
DECLARED_TYPES = {
    "IngredientRxCUI": "VARCHAR(20)",
    "ProductRxCUI": "VARCHAR(20)",
    "NDC11": "VARCHAR(11)",
    "OrphanFlag": "BIT",
    "SpecialtyFlag": "BIT",
    "IsCurrent": "BIT",
    "RefrigeratedFlag": "BIT",
    "UnitsPerPack": "DECIMAL(18,4)",
    "PackSize": "NVARCHAR(120)",
    "UoM": "NVARCHAR(120)",
    "GTIN": "NVARCHAR(120)",
    "RxTTY": "NVARCHAR(120)",
    "Strength": "NVARCHAR(120)",
    "Route": "NVARCHAR(120)",
    "BrandName": "NVARCHAR(300)",
    "GenericName": "NVARCHAR(300)",
    "PreferredName": "NVARCHAR(300)",
    "DosageForm": "NVARCHAR(300)",
    "AtcClass": "NVARCHAR(60)",
}
DEFAULT_DECLARED = "NVARCHAR(400)"
DECLARED_DATABASE = "concepts"


def declared_type(column: str) -> str:
    return DECLARED_TYPES.get(column, DEFAULT_DECLARED)


def spark_type(declared: str) -> str:
    """The catalog type that enforces a declared type: (N)VARCHAR(n) keeps its bound, BIT is boolean."""
    if declared == "BIT":
        return "boolean"
    if declared.startswith("NVARCHAR"):
        return declared[1:].lower()
    return declared.lower()


def _fits(column: str):
    t = declared_type(column)
    v = F.col(f"`{column}`")
    if "VARCHAR" in t:
        limit = int(t[t.index("(") + 1:-1])
        return v.isNull() | (F.length(v.cast("string")) <= limit)
    if t == "BIT":
        return v.isNull() | v.cast("string").isin("0", "1")
    return v.isNull() | v.cast("string").try_cast("decimal(18,4)").isNotNull()


def _value_type(column: str) -> str:
    """Type of the values written into a declared column (bounded text is written as string)."""
    t = spark_type(declared_type(column))
    return "string" if t.startswith("varchar") else t


def load_declared(tables: dict, database: str = DECLARED_DATABASE) -> list[tuple]:
    """Load concept tables parents first with declared types; rows with a value that does not fit
    its declared type are rejected (counted, not loaded)."""
    out = []
    for name in [n for n in load_order() if n in tables and tables[n] is not None]:
        df = tables[name]
        spark = df.sparkSession
        fits = reduce(lambda a, b: a & b, [_fits(c) for c in df.columns])
        marked = df.withColumn("_fits", fits).persist()
        counts = marked.agg(F.count_if("_fits").alias("ok"), F.count_if(~F.col("_fits")).alias("bad")).first()
        location = _ensure_namespace(spark, database)
        ddl = ", ".join(f"`{c}` {spark_type(declared_type(c))}" for c in df.columns)
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS `{database}`.`{name}` ({ddl}) USING parquet "
            f"LOCATION '{os.path.join(location, name)}'"
        )
        good = marked.where("_fits").select(*[F.col(f"`{c}`").cast(_value_type(c)).alias(c) for c in df.columns])
        good.write.insertInto(f"`{database}`.`{name}`", overwrite=True)
        marked.unpersist()
        out.append((name, int(counts["ok"]), int(counts["bad"])))
    return out


def sink_declared_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the concept tables with declared column types; (table_name, rows_loaded, rows_rejected)."""
    tables = curated.build_group(spark, data_dir, "rxnorm")
    return spark.createDataFrame(load_declared(tables), "table_name string, rows_loaded bigint, rows_rejected bigint")


def load_jdbc(
    df: DataFrame,
    url: str,
    table: str,
    mode: str = "replace",
    properties: dict | None = None,
    batch_rows: int = 1000,
    partitions: int | None = None,
) -> int:
    """Load a curated table into a JDBC database after the same cleaning as catalog loads.

    Rows are inserted in batches of ``batch_rows`` by ``partitions`` parallel connections; the
    created table uses the declared column types (bounded text as VARCHAR). Missing or empty
    input loads nothing and leaves the target untouched. Returns rows loaded.
    """
    if df is None:
        return 0
    prepared = prepare_for_load(df)
    rows = prepared.count()
    if rows == 0:
        return 0
    if partitions:
        prepared = prepared.repartition(partitions)
    bounded = [
        f"{c} {declared_type(c).replace('NVARCHAR', 'VARCHAR')}"
        for c in prepared.columns
        if "VARCHAR" in declared_type(c) and c in DECLARED_TYPES
    ]
    writer = prepared.write.mode("overwrite" if mode == "replace" else "append").option("batchsize", batch_rows)
    if bounded and mode == "replace":
        writer = writer.option("createTableColumnTypes", ", ".join(bounded))
    writer.jdbc(url, table, properties=properties or {})
    return rows
