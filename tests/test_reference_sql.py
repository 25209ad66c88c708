"""Each builder equals its reference SQL, on the regular and on the odd tables."""

import pytest

from apothecary.plans import orange, purple, serving
from tests.oracle import assert_same

CASES = [
    (orange.dim_product_job, orange.DIM_PRODUCT_SQL),
    (orange.dim_application_job, orange.DIM_APPLICATION_SQL),
    (orange.dim_tecode_job, orange.DIM_TECODE_SQL),
    (orange.dim_product_te_job, orange.DIM_PRODUCT_TE_SQL),
    (orange.fact_exclusivity_job, orange.FACT_EXCLUSIVITY_SQL),
    (orange.fact_patent_job, orange.FACT_PATENT_SQL),
    (orange.application_from_listing_job, orange.APPLICATION_FROM_LISTING_SQL),
    (orange.distinct_product_cells_job, orange.DISTINCT_PRODUCT_CELLS_SQL),
    (orange.parse_dates_job, orange.PARSE_DATES_SQL),
    (orange.yes_no_job, orange.YES_NO_SQL),
    (orange.split_form_route_job, orange.SPLIT_FORM_ROUTE_SQL),
    (orange.split_code_list_job, orange.SPLIT_CODE_LIST_SQL),
    (serving.ob_products_job, serving.OB_PRODUCTS_SQL),
    (purple.clean_rows_job, purple.CLEAN_ROWS_SQL),
    (purple.coalesce_sources_job, purple.COALESCE_SOURCES_SQL),
    (purple.fallback_empty_column_job, purple.FALLBACK_EMPTY_COLUMN_SQL),
    (purple.filter_any_populated_job, purple.FILTER_ANY_POPULATED_SQL),
    (purple.derive_presence_flags_job, purple.DERIVE_PRESENCE_FLAGS_SQL),
    (purple.dedupe_keep_first_job, purple.DEDUPE_KEEP_FIRST_SQL),
    (purple.dim_product_job, purple.DIM_PRODUCT_SQL),
    (purple.dim_biosimilar_job, purple.DIM_BIOSIMILAR_SQL),
    (purple.fact_exclusivity_job, purple.FACT_EXCLUSIVITY_SQL),
    (purple.dim_application_job, purple.DIM_APPLICATION_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[j.__module__.split(".")[-1] + "." + j.__name__ for j, _ in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, which, job, sql):
    data_dir = request.getfixturevalue(which)
    assert_same(job(spark, data_dir), sql, data_dir)
