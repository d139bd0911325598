"""Runnable jobs: each takes a SparkSession and the folder holding the
landed tables, and returns the result DataFrame without collecting it.

These are the entry points a scheduler calls; the operators they compose
live in ``surveyframe.operators``, ``surveyframe.sources`` and
``surveyframe.streaming``.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from surveyframe.functions.html import with_clean_text
from surveyframe.operators import associations as A
from surveyframe.operators import catalog as C
from surveyframe.operators import definitions as D
from surveyframe.operators import estimates as M
from surveyframe.operators import exports as E
from surveyframe.operators import landing as G
from surveyframe.operators import layout as L
from surveyframe.operators import library as LB
from surveyframe.operators import models as ML
from surveyframe.operators import questions as Q
from surveyframe.operators import responses as R
from surveyframe.operators import segments as SG
from surveyframe.operators import summaries as S
from surveyframe.operators import weights as W
from surveyframe.plans.materialized import bucketed_table, snapshot, written_table
from surveyframe.plans.tables import export_tables, table
from surveyframe.sources import exports as X
from surveyframe.sources import pages as P
from surveyframe.sources.shared import new_state_dir
from surveyframe.streaming import streams as ST
from surveyframe.streaming.kept import KeptTable, refresh_codebook, upsert_catalog

DEFAULT_CUTOFF = _dt.datetime(2026, 7, 1, 0, 0, 0)


_LANDINGS: dict[tuple, E.Landing] = {}


def _landing(spark: SparkSession, folder: str) -> E.Landing:
    """The export landing of the folder; one per snapshot of its files, so
    jobs of one application share its decoded archives and header tables."""
    inputs = [_path(folder, t) for t in ("export_jobs", "export_records", "export_archives")]
    key = (spark.sparkContext.applicationId, snapshot(spark, inputs))
    if key not in _LANDINGS:
        for old in [k for k in _LANDINGS if k[0] == key[0]]:
            _LANDINGS.pop(old).release()
        _LANDINGS[key] = E.Landing(*export_tables(spark, folder))
    return _LANDINGS[key]


def _responses(spark: SparkSession, folder: str) -> DataFrame:
    """The response table of the folder, written once and shared by the summaries."""
    return bucketed_table(
        spark,
        "survey-responses",
        [_path(folder, t) for t in ("export_jobs", "export_records", "export_archives")],
        lambda parts: R.survey_responses(_landing(spark, folder), parts=parts),
        ["survey_id", "response_id"],
    )


def _codebook(spark: SparkSession, folder: str) -> DataFrame:
    """The codebook of the folder, written once."""
    return written_table(
        spark,
        "survey-codebook",
        [_path(folder, "survey_definitions")],
        lambda: L.survey_codebook(_defs(spark, folder)),
        L.CODEBOOK_COLUMNS,
    )


# ------------------------------------------------------------ response table


def survey_responses(spark: SparkSession, folder: str) -> DataFrame:
    """Long response table of each survey's latest usable pull."""
    return _responses(spark, folder)


def responses_until(spark: SparkSession, folder: str, cutoff: _dt.datetime = DEFAULT_CUTOFF) -> DataFrame:
    """Response table restricted to responses that ended by ``cutoff``."""
    return R.survey_responses(_landing(spark, folder), cutoff=cutoff)


def align_answers(spark: SparkSession, folder: str) -> DataFrame:
    """Labelled and coded cells aligned by column name and response id."""
    return R.align_answers(_landing(spark, folder))


def response_cqid(spark: SparkSession, folder: str) -> DataFrame:
    """Question id and codebook key of every aligned cell."""
    return R.response_cqid(_landing(spark, folder))


def melt_export(spark: SparkSession, folder: str) -> DataFrame:
    """Every usable export as long cells."""
    return R.melt_export(_landing(spark, folder))


def numeric_screen(spark: SparkSession, folder: str) -> DataFrame:
    """Coded cells with their numeric screen."""
    return R.numeric_screen(_landing(spark, folder))


# ------------------------------------------------------------ summaries


def choice_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Answer counts per survey, question and choice key."""
    return S.choice_counts(_responses(spark, folder))


def choice_shares(spark: SparkSession, folder: str) -> DataFrame:
    """Answer counts with their share of the question's answers."""
    return S.choice_shares(_responses(spark, folder))


def question_response_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Share of responses that answered each question column."""
    return S.question_response_rates(_responses(spark, folder))


def survey_completion_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Finish rate and median duration per survey."""
    return S.survey_completion_stats(_responses(spark, folder))


def dropoff_points(spark: SparkSession, folder: str) -> DataFrame:
    """Where respondents quit, per question column."""
    return S.dropoff_points(_responses(spark, folder), _question_columns(spark, folder))


def _question_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Question columns of each survey's latest labelled export, in order."""
    landing = _landing(spark, folder)
    labelled = landing.pulls().select("survey_id", F.col("l_export").alias("export_id"))
    columns = E.column_dictionary(landing).filter(F.col("qid").contains("QID")).join(labelled, "export_id")
    return columns.select("survey_id", "col_no", "q_recode", "qid")


def daily_response_volume(spark: SparkSession, folder: str) -> DataFrame:
    """Responses per survey and end day."""
    return S.daily_response_volume(_responses(spark, folder))


def open_text_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Profile of free-text answers per text column."""
    return S.open_text_stats(_responses(spark, folder))


def respondent_wide(spark: SparkSession, folder: str) -> DataFrame:
    """One row per response with maps of answers and codes."""
    return S.respondent_wide(_responses(spark, folder))


def question_associations(spark: SparkSession, folder: str) -> DataFrame:
    """How strongly the answers to each two closed questions go together."""
    return A.question_associations(_responses(spark, folder))


def respondent_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Segments of respondents who answer alike, with their typical answers."""
    return SG.respondent_segments(_responses(spark, folder))


def rank_mean_positions(spark: SparkSession, folder: str) -> DataFrame:
    """Mean rank per item of ranking questions."""
    return S.rank_mean_positions(_responses(spark, folder))


def choice_counts_by_site(spark: SparkSession, folder: str) -> DataFrame:
    """Answer counts split by the embedded site field."""
    return S.choice_counts_by_site(_responses(spark, folder))


# ------------------------------------------------------------ catalog

def _pages(spark: SparkSession, folder: str) -> DataFrame:
    return table(spark, folder, "catalog_pages")


def read_catalog_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Parsed catalog pages with readability flags."""
    return P.read_catalog_pages(_pages(spark, folder))


def survey_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """One catalog row per listed survey element."""
    return C.survey_catalog(_pages(spark, folder))


def catalog_upsert(spark: SparkSession, folder: str, kept: str | None = None) -> DataFrame:
    """Current catalog, one row per survey, after the folder's pages are
    merged into the table at ``kept`` (by default a new one)."""
    catalog = KeptTable(spark, kept or new_state_dir(spark, "catalog"), "survey_id")
    return upsert_catalog(catalog, _pages(spark, folder))


def catalog_history(spark: SparkSession, folder: str) -> DataFrame:
    """Validity intervals of survey names and active flags."""
    return C.catalog_history(_pages(spark, folder))


def catalog_page_chain(spark: SparkSession, folder: str) -> DataFrame:
    """Crawl chains of the survey list pages."""
    return C.catalog_page_chain(_pages(spark, folder))


# ------------------------------------------------------------ definitions

def _defs(spark: SparkSession, folder: str) -> DataFrame:
    return table(spark, folder, "survey_definitions")


def read_definitions(spark: SparkSession, folder: str) -> DataFrame:
    """Parsed definition fetches with shape counts."""
    return P.read_definitions(_defs(spark, folder))


def definition_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Definition fetches that cannot be used, with the reason."""
    return D.definition_quarantine(_defs(spark, folder))


def flatten_paths(spark: SparkSession, folder: str) -> DataFrame:
    """Leaves of every survey's question tree in document order."""
    return Q.flatten_paths(_defs(spark, folder))


def question_attributes(spark: SparkSession, folder: str) -> DataFrame:
    """One row per question with its main attributes."""
    return Q.question_attributes(_defs(spark, folder))


def question_settings(spark: SparkSession, folder: str) -> DataFrame:
    """Nested question settings by dotted name."""
    return Q.question_settings(Q.flatten_paths(_defs(spark, folder)))


def choice_settings(spark: SparkSession, folder: str) -> DataFrame:
    """Per-choice settings keyed by choice."""
    return Q.choice_settings(Q.flatten_paths(_defs(spark, folder)))


def choices(spark: SparkSession, folder: str) -> DataFrame:
    """One row per answer choice."""
    return Q.choices(Q.flatten_paths(_defs(spark, folder)))


def choice_order(spark: SparkSession, folder: str) -> DataFrame:
    """Display order of each question's choices."""
    return Q.choice_order(_defs(spark, folder))


def answer_scale(spark: SparkSession, folder: str) -> DataFrame:
    """Answer scale points of matrix and side-by-side questions."""
    return Q.answer_scale(Q.flatten_paths(_defs(spark, folder)))


def recode_map(spark: SparkSession, folder: str) -> DataFrame:
    """Recode value of each choice."""
    return Q.recode_map(Q.flatten_paths(_defs(spark, folder)))


def question_sheet(spark: SparkSession, folder: str) -> DataFrame:
    """Attributes, settings and scale labels of every question, the library's too."""
    own, library = (
        Q.question_sheet(table(spark, folder, name)).select(
            "survey_id", F.lit(name == "library_definitions").alias("in_library"), "qid", "attributes", "settings", "labels"
        )
        for name in ("survey_definitions", "library_definitions")
    )
    return own.unionByName(library)


def library_question_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Library questions that each survey question repeats."""
    return LB.library_question_matches(_defs(spark, folder), table(spark, folder, "library_definitions"))


def question_text_clean(spark: SparkSession, folder: str) -> DataFrame:
    """Plain text of question and choice HTML."""
    defs = _defs(spark, folder)
    return Q.question_text_clean(defs, Q.flatten_paths(defs))


def question_type_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Questions and surveys per type and selector."""
    return Q.question_type_mix(Q.question_attributes(_defs(spark, folder)))


def flow_nodes(spark: SparkSession, folder: str) -> DataFrame:
    """Top-level flow nodes."""
    return L.flow_nodes(_defs(spark, folder))


def flow_tree(spark: SparkSession, folder: str) -> DataFrame:
    """Flow nodes at any depth."""
    return L.flow_tree(_defs(spark, folder))


def embedded_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Embedded data fields of each flow."""
    return L.embedded_fields(_defs(spark, folder))


def block_elements(spark: SparkSession, folder: str) -> DataFrame:
    """Elements of every block."""
    return L.block_elements(_defs(spark, folder))


def place_blocks(spark: SparkSession, folder: str) -> DataFrame:
    """Block elements placed at their flow positions."""
    return L.place_blocks(_defs(spark, folder))


def orphan_questions(spark: SparkSession, folder: str) -> DataFrame:
    """Questions no live block shows."""
    return L.orphan_questions(_defs(spark, folder))


def survey_codebook(spark: SparkSession, folder: str) -> DataFrame:
    """The codebook of each survey's latest usable definition."""
    return _codebook(spark, folder)


def codebook_with_embedded(spark: SparkSession, folder: str) -> DataFrame:
    """Codebook with embedded data fields as rows."""
    return L.survey_codebook(_defs(spark, folder), include_embedded=True)


def codebook_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Questions added, removed or changed between consecutive fetches."""
    return D.codebook_changes(_defs(spark, folder))


def codebook_refresh(spark: SparkSession, folder: str, kept: str | None = None) -> DataFrame:
    """Codebook of each survey's latest definition, after the folder's
    fetches are merged into the table at ``kept`` (by default a new one)."""
    codebook = KeptTable(spark, kept or new_state_dir(spark, "codebook"), "survey_id")
    return refresh_codebook(codebook, _defs(spark, folder)).select(*L.CODEBOOK_COLUMNS, "fetched_at")


def html_to_text(spark: SparkSession, folder: str) -> DataFrame:
    """Plain text of every stored web page."""
    pages = table(spark, folder, "pages")
    return with_clean_text(pages.select("page_id", "html"), "html", "text").select("page_id", "text")


# ------------------------------------------------------------ landing


def read_exports(spark: SparkSession, folder: str) -> DataFrame:
    """Cells of every distinct landed CSV record."""
    return X.read_exports(table(spark, folder, "export_records"))


def read_export_archives(spark: SparkSession, folder: str) -> DataFrame:
    """CSV records of every readable ZIP export."""
    return X.read_export_archives(table(spark, folder, "export_archives"))


def export_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Export jobs that cannot feed the response table."""
    return _landing(spark, folder).quarantine()


def column_dictionary(spark: SparkSession, folder: str) -> DataFrame:
    """Column dictionary of every usable export."""
    return E.column_dictionary(_landing(spark, folder))


def export_job_status(spark: SparkSession, folder: str) -> DataFrame:
    """Export jobs per survey by status."""
    return G.export_job_status(table(spark, folder, "export_jobs"))


def export_landing_lag(spark: SparkSession, folder: str) -> DataFrame:
    """Time from request to landing of each complete export."""
    return G.export_landing_lag(*export_tables(spark, folder))


def duplicate_landings(spark: SparkSession, folder: str) -> DataFrame:
    """Exports that landed more than once."""
    _, records, archives = export_tables(spark, folder)
    return G.duplicate_landings(records, archives)


def export_column_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Columns added or removed between consecutive pulls."""
    return G.export_column_drift(_landing(spark, folder))


def export_pair_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Responses present in only one export of a pull."""
    return G.export_pair_gaps(_landing(spark, folder))


def duplicate_responses(spark: SparkSession, folder: str) -> DataFrame:
    """Response ids recorded twice within one export."""
    return G.duplicate_responses(_landing(spark, folder))


def new_responses_per_pull(spark: SparkSession, folder: str) -> DataFrame:
    """New and dropped responses per pull."""
    return G.new_responses_per_pull(_landing(spark, folder))


def responses_all_pulls(spark: SparkSession, folder: str) -> DataFrame:
    """Every pull merged, each response from its newest pull."""
    return G.responses_all_pulls(_landing(spark, folder))


def code_label_map(spark: SparkSession, folder: str) -> DataFrame:
    """Label of every exported code, per column."""
    return G.code_label_map(R.align_answers(_landing(spark, folder)))


def survey_inventory(spark: SparkSession, folder: str) -> DataFrame:
    """Overview row per survey across all landed tables."""
    return G.survey_inventory(
        C.survey_catalog(_pages(spark, folder)),
        _defs(spark, folder),
        table(spark, folder, "export_jobs"),
        _responses(spark, folder),
    )


# ------------------------------------------------------------ joined summaries


def _attributes(spark: SparkSession, folder: str) -> DataFrame:
    return Q.question_attributes(_defs(spark, folder))


def matrix_row_means(spark: SparkSession, folder: str) -> DataFrame:
    """Mean code per matrix statement."""
    return S.matrix_row_means(_responses(spark, folder), _attributes(spark, folder))


def straightlining(spark: SparkSession, folder: str) -> DataFrame:
    """Responses with one answer across a matrix question."""
    return S.straightlining(_responses(spark, folder), _attributes(spark, folder))


def scale_reliability(spark: SparkSession, folder: str) -> DataFrame:
    """Cronbach's alpha of every matrix question."""
    return S.scale_reliability(_responses(spark, folder), _attributes(spark, folder))


def nps_by_question(spark: SparkSession, folder: str) -> DataFrame:
    """Net promoter score per NPS question."""
    return S.nps_by_question(_responses(spark, folder), _attributes(spark, folder))


def multi_select_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Picks per choice of multi-select questions."""
    return S.multi_select_counts(R.align_answers(_landing(spark, folder)), _attributes(spark, folder))


def unmatched_response_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Response keys the current definition does not know."""
    defs = _defs(spark, folder)
    known = (
        Q.choices(Q.flatten_paths(defs)).select("survey_id", "cqid")
        .unionByName(Q.question_attributes(defs).select("survey_id", F.col("qid").alias("cqid")))
        .distinct()
    )
    return S.unmatched_response_keys(_responses(spark, folder), known)


def unused_choices(spark: SparkSession, folder: str) -> DataFrame:
    """Choices no response of the latest pull selected."""
    defs = _defs(spark, folder)
    return S.unused_choices(_responses(spark, folder), Q.choices(Q.flatten_paths(defs)))


def responses_with_codebook(spark: SparkSession, folder: str) -> DataFrame:
    """Response rows with codebook question text and choice label."""
    codebook = _codebook(spark, folder)
    return S.responses_with_codebook(_responses(spark, folder), codebook)


def approx_distinct_respondents(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct respondents per survey over all landed exports."""
    return M.approx_distinct_respondents(_landing(spark, folder))


def approx_duration_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated duration percentiles per survey."""
    return S.approx_duration_quantiles(_responses(spark, folder))


def approx_frequent_text_answers(spark: SparkSession, folder: str) -> DataFrame:
    """Frequent free-text answers per text column."""
    return M.approx_frequent_text_answers(_responses(spark, folder))


def sample_responses_per_survey(spark: SparkSession, folder: str) -> DataFrame:
    """Reproducible ten percent sample of responses per survey."""
    return S.sample_responses(_responses(spark, folder), fraction=0.1, seed=42)


# ------------------------------------------------------------ incremental and streaming


def responses_incremental_load(spark: SparkSession, folder: str) -> DataFrame:
    """Response table loaded quarter by quarter of landing time."""
    jobs_t, records, archives = export_tables(spark, folder)
    bounds = ST.quarter_bounds(spark, records, archives)
    store = ST.incremental_load(spark, jobs_t, records, archives, bounds, ST.fresh_state(spark, "incremental-load"))
    return store.responses()


def stream_responses_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Response table kept current from a stream of export records."""
    jobs_t = table(spark, folder, "export_jobs")
    state = ST.fresh_state(spark, "responses-ingest")
    return ST.ingest_responses(spark, _path(folder, "export_records"), jobs_t, state).responses()


def stream_choice_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Answer counts kept current from a stream of export records."""
    jobs_t = table(spark, folder, "export_jobs")
    state = ST.fresh_state(spark, "choice-counts")
    return ST.ingest_responses(spark, _path(folder, "export_records"), jobs_t, state, keep_counts=True).counts()


def stream_late_responses(spark: SparkSession, folder: str) -> DataFrame:
    """On-time and late responses per survey and end day, from a stream."""
    return ST.late_arrivals(spark, _path(folder, "export_records"), ST.fresh_state(spark, "late-responses"))


def stream_export_status(spark: SparkSession, folder: str) -> DataFrame:
    """Export job status per survey, from a stream of job rows."""
    return ST.export_status_stream(spark, _path(folder, "export_jobs"), ST.fresh_state(spark, "export-status"))


def stream_catalog_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Current catalog upserted from a stream of catalog pages."""
    return ST.catalog_upsert_stream(spark, _path(folder, "catalog_pages"), ST.fresh_state(spark, "catalog-upsert"))


def _path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


# ------------------------------------------------------------ models


def open_text_topics(spark: SparkSession, folder: str) -> DataFrame:
    """Free-text answers labelled with topics learned from their words."""
    return ML.open_text_topics(_responses(spark, folder))


def topic_share_by_survey(spark: SparkSession, folder: str) -> DataFrame:
    """Share of each free-text topic per survey and text column."""
    return ML.topic_share_by_survey(open_text_topics(spark, folder))


def _early_questions(spark: SparkSession, folder: str) -> DataFrame:
    return ML.early_questions(_question_columns(spark, folder))


def completion_predictor(spark: SparkSession, folder: str) -> DataFrame:
    """Probability of not finishing for every response."""
    return ML.completion_predictor(_responses(spark, folder), _early_questions(spark, folder))


def completion_drivers(spark: SparkSession, folder: str) -> DataFrame:
    """Answers by their weight in the model of unfinished responses."""
    questions = E.question_texts(_landing(spark, folder))
    return ML.completion_drivers(_responses(spark, folder), _early_questions(spark, folder), questions)


# ------------------------------------------------------------ population


def response_weights(spark: SparkSession, folder: str) -> DataFrame:
    """Weight of every response, so that surveys match their population."""
    return W.response_weights(_responses(spark, folder), table(spark, folder, "population_counts"))


def population_estimates(spark: SparkSession, folder: str) -> DataFrame:
    """How each survey's whole population would answer."""
    return W.population_estimates(_responses(spark, folder), response_weights(spark, folder))
