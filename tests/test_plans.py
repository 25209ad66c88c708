"""Physical-plan properties of the table builders, and laws of the cleaning rules."""

import contextlib
import io
import re

import pytest

from apothecary.plans import concepts, orange, purple, serving

BUILDERS = [
    orange.dim_product_job, orange.dim_application_job, orange.dim_product_te_job, orange.fact_patent_job,
    purple.dim_product_job, purple.dim_application_job, purple.fact_exclusivity_job,
    serving.ob_products_job, concepts.dim_product_job, concepts.dim_productpack_job,
]


def _plan(df, mode: str = "simple") -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode)
    return out.getvalue()


@pytest.mark.parametrize("job", BUILDERS, ids=[j.__module__.split(".")[-1] + "." + j.__name__ for j in BUILDERS])
def test_no_python_and_no_global_window(spark, sf001, job):
    plan = _plan(job(spark, sf001))
    assert "EvalPython" not in plan and "MapInPandas" not in plan
    windows = re.findall(r"Window \[.*", plan)
    for window in windows:
        # Window [functions], [partition keys], [order keys]: the partition keys must not be empty
        assert not re.search(r"\], \[\], \[", window), window


def test_scan_reads_only_needed_columns(spark, sf001):
    plan = _plan(orange.dim_product_job(spark, sf001), "formatted")
    schemas = re.findall(r"ReadSchema: struct<([^>]*)>", plan)
    assert schemas and all("applicant_full_name" not in s and "approval_date" not in s for s in schemas)


def test_cleaning_is_idempotent(spark, sf001):
    once = purple.clean_rows_job(spark, sf001)
    twice = purple.clean_rows(once)
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, twice.collect()))


@pytest.mark.parametrize("job", [orange.dim_product_te_job, orange.dim_tecode_job], ids=["bridge", "vocabulary"])
def test_codes_are_split_once_for_equal_cells(spark, sf001, job):
    kind, keys = re.findall(r"(\w+Aggregate)\(keys=\[([^\]]*)\]", _plan(job(spark, sf001)))[-1]  # nearest to the scan
    assert kind == "HashAggregate" and "te_code" in keys
