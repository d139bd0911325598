"""Jobs compared with their DuckDB reference SQL on the sample tables,
including the odd copy with nulls, repeated rows and repeated keys."""

from __future__ import annotations

import duckdb
import pytest

from surveyframe.operators import catalog, definitions, landing, layout, questions
from surveyframe.plans import jobs
from tests.compare import same_rows

CASES = {
    "export_job_status": (jobs.export_job_status, landing.EXPORT_JOB_STATUS_SQL),
    "export_landing_lag": (jobs.export_landing_lag, landing.EXPORT_LANDING_LAG_SQL),
    "duplicate_landings": (jobs.duplicate_landings, landing.DUPLICATE_LANDINGS_SQL),
    "read_catalog_pages": (jobs.read_catalog_pages, catalog.READ_CATALOG_PAGES_SQL),
    "survey_catalog": (jobs.survey_catalog, catalog.SURVEY_CATALOG_SQL),
    "catalog_upsert": (jobs.catalog_upsert, catalog.CATALOG_UPSERT_SQL),
    "catalog_history": (jobs.catalog_history, catalog.CATALOG_HISTORY_SQL),
    "definition_quarantine": (jobs.definition_quarantine, definitions.DEFINITION_QUARANTINE_SQL),
    "read_definitions": (jobs.read_definitions, definitions.READ_DEFINITIONS_SQL),
    "question_attributes": (jobs.question_attributes, questions.QUESTION_ATTRIBUTES_SQL),
    "question_type_mix": (jobs.question_type_mix, questions.QUESTION_TYPE_MIX_SQL),
    "flow_nodes": (jobs.flow_nodes, layout.FLOW_NODES_SQL),
    "embedded_fields": (jobs.embedded_fields, layout.EMBEDDED_FIELDS_SQL),
    "block_elements": (jobs.block_elements, layout.BLOCK_ELEMENTS_SQL),
}
TABLES = ["catalog_pages", "survey_definitions", "export_jobs", "export_records", "export_archives"]


def run_sql(folder: str, sql: str):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con.execute(sql).df()


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("which", ["small", "odd"])
def test_job_matches_sql(spark, request, name, which):
    folder = request.getfixturevalue(which)
    job, sql = CASES[name]
    got = job(spark, folder).toPandas()
    expected = run_sql(folder, sql)
    assert list(got.columns) == list(expected.columns)
    ok, diff = same_rows(expected, got)
    assert ok, diff
