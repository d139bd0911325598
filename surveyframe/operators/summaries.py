"""Summaries over the long response table.

All of them are partial (map-side) aggregations keyed by survey and
question, so the shuffle carries one row per group and partition, not one
per cell; a survey that holds a large share of the rows is spread over
many tasks before its groups are merged.  Tables with a row per question or
column of a survey are broadcast, whatever their size: they are small beside the
answers, which stay with their response.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from surveyframe.functions.keys import FLOAT_LITERAL


def answered_question_rows(responses: DataFrame) -> DataFrame:
    """Rows answering a question: ``qid`` contains QID, answer not NULL."""
    return responses.filter(F.col("qid").contains("QID") & F.col("txt_answer").isNotNull())


def choice_counts(responses: DataFrame) -> DataFrame:
    """How many response rows gave each answer to each question:
    ``survey_id, qid, cqid, txt_answer, n``.  Repeated rows count each time."""
    return (
        answered_question_rows(responses)
        .groupBy("survey_id", "qid", "cqid", "txt_answer")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def choice_shares(responses: DataFrame) -> DataFrame:
    """Choice counts with each answer's share of its question's answers."""
    counts = choice_counts(responses)
    totals = counts.groupBy("survey_id", "qid").agg(F.sum("n").alias("total"))
    return counts.join(totals, ["survey_id", "qid"]).select(
        "survey_id", "qid", "cqid", "txt_answer", "n", (F.col("n") / F.col("total")).alias("share")
    )


def as_number(text: Column) -> Column:
    """A text read as a double when it is a float literal, else NULL."""
    return F.when(text.rlike(FLOAT_LITERAL), F.replace(F.trim(text), F.lit("_"), F.lit("")).try_cast("double"))


def whole_number(text: Column) -> Column:
    """A text read as a double when its value is a whole number, else NULL."""
    value = as_number(text)
    return F.when((F.abs(value) < float(1 << 53)) & (value == F.floor(value)), value)


def distinct_responses(responses: DataFrame) -> DataFrame:
    """Distinct non-NULL ``(survey_id, response_id)``."""
    return responses.filter(F.col("response_id").isNotNull()).select("survey_id", "response_id").distinct()


def per_response_value(responses: DataFrame, q_recode: str, name: str) -> DataFrame:
    """``(survey_id, response_id, <name>)``: one answer per response of the
    column ``q_recode`` (copies of a response are identical)."""
    return (
        responses.filter((F.col("q_recode") == q_recode) & F.col("response_id").isNotNull())
        .groupBy("survey_id", "response_id")
        .agg(F.max("txt_answer").alias(name))
    )


def question_response_rates(responses: DataFrame) -> DataFrame:
    """Per question column, responses that answered it out of all responses
    of the survey's pull."""
    base = distinct_responses(responses.filter(F.col("q_recode") == "ResponseID"))
    totals = base.groupBy("survey_id").agg(F.count(F.lit(1)).alias("responses"))
    q = responses.filter(F.col("qid").contains("QID"))
    answered = q.groupBy("survey_id", "q_recode").agg(
        F.max("qid").alias("qid"),
        F.count_distinct(
            F.when(F.col("txt_answer").isNotNull(), F.col("response_id"))
        ).alias("answered"),
    )
    out = answered.join(totals, "survey_id", "left").select(
        "survey_id",
        "q_recode",
        "qid",
        F.coalesce(F.col("responses"), F.lit(0)).cast("bigint").alias("responses"),
        F.col("answered").cast("bigint").alias("answered"),
    )
    return out.withColumn(
        "rate", F.when(F.col("responses") > 0, F.col("answered") / F.col("responses"))
    )


def exact_median(values: DataFrame, key: str, value: str) -> DataFrame:
    """Exact median of ``value`` per ``key`` (mean of the two middle values
    for an even count).

    Values are first counted per ``(key, value)``; the running count is
    then taken over the distinct values of a key only, so a key with many
    rows is never sorted or buffered whole in one task."""
    counted = values.filter(F.col(value).isNotNull()).groupBy(key, value).agg(F.count(F.lit(1)).alias("c"))
    w = Window.partitionBy(key).orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = counted.select(
        key,
        value,
        F.sum("c").over(w).alias("upto"),
        F.sum("c").over(Window.partitionBy(key)).alias("n"),
        "c",
    )
    lo = F.floor((F.col("n") + 1) / 2)
    hi = F.ceil((F.col("n") + 1) / 2)
    first = F.col("upto") - F.col("c") + 1
    holds_lo = (first <= lo) & (F.col("upto") >= lo)
    holds_hi = (first <= hi) & (F.col("upto") >= hi)
    return ranked.groupBy(key).agg(
        ((F.max(F.when(holds_lo, F.col(value))) + F.max(F.when(holds_hi, F.col(value)))) / 2).alias("median")
    )


def response_outcomes(responses: DataFrame) -> DataFrame:
    """``survey_id, response_id, finished, duration`` as text, one row per
    response and one for a survey's rows without a response id."""

    def answer(column: str) -> Column:
        return F.max(F.when(F.col("q_recode") == column, F.col("txt_answer")))

    return responses.groupBy("survey_id", "response_id").agg(
        answer("Finished").alias("finished"), answer("Duration (in seconds)").alias("duration")
    )


def survey_completion_stats(responses: DataFrame) -> DataFrame:
    """Per survey: responses, finished ones, finish rate and median duration."""
    each = response_outcomes(responses)
    known = F.col("response_id").isNotNull()
    # a survey whose rows all lack a response id has no responses
    counts = each.groupBy("survey_id").agg(
        F.count(F.when(known, 1)).alias("responses"),
        F.count(F.when(known & (F.col("finished") == "True"), 1)).alias("finished"),
    )
    durations = each.filter(known).select("survey_id", as_number(F.col("duration")).alias("d"))
    return counts.join(exact_median(durations, "survey_id", "d"), "survey_id", "left").select(
        "survey_id",
        "responses",
        "finished",
        F.when(F.col("responses") > 0, F.col("finished") / F.col("responses")).alias("finish_rate"),
        F.col("median").alias("median_duration"),
    )


def dropoff_points(responses: DataFrame, columns: DataFrame) -> DataFrame:
    """Where respondents quit, per question column in questionnaire order.

    ``columns``: ``survey_id, col_no, q_recode, qid`` of the question columns.
    answered counts responses with an answer in the column, reached those with
    one there or later, and quit the unfinished ones whose last answer it is."""
    asked = columns.select("survey_id", "q_recode", "col_no")
    rows = responses.filter("response_id is not null").join(F.broadcast(asked), ["survey_id", "q_recode"], "left")
    finished = F.max((F.col("q_recode") == "Finished") & (F.col("txt_answer") == "True"))
    each = rows.groupBy("survey_id", "response_id").agg(
        F.collect_set(F.when(F.col("txt_answer").isNotNull(), F.col("col_no"))).alias("given"),
        F.coalesce(finished, F.lit(False)).alias("finished"),
    )
    each = each.select("survey_id", "finished", F.array_max("given").alias("last"), F.explode("given").alias("col_no"))
    is_last = F.col("col_no") == F.col("last")
    counts = each.groupBy("survey_id", "col_no").agg(
        F.count("*").alias("answered"),
        F.count(F.when(is_last, 1)).alias("ended"),
        F.count(F.when(is_last & ~F.col("finished"), 1)).alias("quit"),
    )
    later = Window.partitionBy("survey_id").orderBy(F.desc("col_no"))
    every = columns.join(counts, ["survey_id", "col_no"], "left").fillna(0, ["answered", "ended", "quit"])
    return every.withColumn("reached", F.sum("ended").over(later)).select(
        "survey_id",
        "col_no",
        "q_recode",
        "qid",
        "answered",
        "reached",
        "quit",
        F.when(F.col("reached") > 0, F.col("quit") / F.col("reached")).alias("quit_rate"),
    )


def daily_response_volume(responses: DataFrame) -> DataFrame:
    """Distinct responses per survey and the day their EndDate names."""
    shape = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\z"
    ok = F.col("txt_answer").rlike(shape) & F.try_to_timestamp(
        F.col("txt_answer"), F.lit("yyyy-MM-dd HH:mm:ss")
    ).isNotNull()
    return (
        responses.filter((F.col("q_recode") == "EndDate") & ok & F.col("response_id").isNotNull())
        .select("survey_id", F.to_date(F.substring("txt_answer", 1, 10)).alias("day"), "response_id")
        .groupBy("survey_id", "day")
        .agg(F.count_distinct("response_id").alias("responses"))
    )


def open_text_stats(responses: DataFrame) -> DataFrame:
    """Per free-text column: answers given, their length, placeholders."""
    text = responses.filter(F.col("qid").endswith("TEXT"))
    given = F.col("txt_answer").isNotNull() & (F.trim(F.regexp_replace("txt_answer", r"(?U)\s", " ")) != "")
    placeholder = F.lower(F.regexp_replace("txt_answer", r"(?U)^\s+|\s+\z", "")).isin("n/a", "na", "none", "nan", "-")
    chars = F.length("txt_answer")
    return text.groupBy("survey_id", "q_recode").agg(
        F.count(F.when(given, 1)).alias("answers"),
        F.avg(F.when(given, chars)).alias("mean_chars"),
        F.max(F.when(given, chars)).cast("int").alias("max_chars"),
        F.count(F.when(given & placeholder, 1)).alias("placeholders"),
    )


def respondent_wide(responses: DataFrame) -> DataFrame:
    """One row per response with maps of its answers and codes by column."""
    response = ["survey_id", "response_id"]
    rows = responses.filter(F.col("response_id").isNotNull())
    code = F.when(_has_code(F.col("num_answer")), F.col("num_answer"))
    # copies of a response repeat its columns
    cells = rows.groupBy(*response, "q_recode").agg(F.min("txt_answer").alias("answer"), F.min(code).alias("code"))

    def by_column(value: str) -> Column:
        given = F.col(value).isNotNull() & (F.col("q_recode") != "ResponseID")
        return F.map_from_entries(F.array_sort(F.collect_list(F.when(given, F.struct("q_recode", value)))))

    return cells.groupBy(*response).agg(by_column("answer").alias("answers"), by_column("code").alias("codes"))


def rank_mean_positions(responses: DataFrame) -> DataFrame:
    """Mean rank of each item of ranking questions."""
    rows = responses.filter(F.col("qid").endswith("-Rank")).withColumn("rank", whole_number(F.col("num_answer")))
    rows = rows.filter("rank is not null")
    return rows.groupBy("survey_id", "cqid").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("rank").alias("mean_rank"),
        F.count(F.when(F.col("rank") == 1, 1)).alias("first_places"),
    )


def choice_counts_by_site(responses: DataFrame) -> DataFrame:
    """Choice counts split by the response's embedded ``site`` answer."""
    site = (
        responses.filter((F.col("q_recode") == "site") & F.col("response_id").isNotNull())
        .select("survey_id", "response_id", F.col("txt_answer").alias("site"))
    )
    rows = answered_question_rows(responses)
    return (
        rows.join(site, ["survey_id", "response_id"], "left")
        .groupBy("survey_id", "qid", "cqid", "txt_answer", "site")
        .agg(F.count(F.lit(1)).alias("n"))
    )


# ------------------------------------------------- joined with definitions

_STATEMENT = r"^QID[0-9]+-[0-9]+\z"


def matrix_statements(responses: DataFrame, attributes: DataFrame) -> DataFrame:
    """Response rows of matrix statements (``qid`` is ``QIDn-r`` and
    ``QIDn`` is a Matrix question), with ``question`` = ``QIDn``."""
    matrix = attributes.filter(F.col("question_type") == "Matrix").select(
        "survey_id", F.col("qid").alias("question")
    )
    rows = responses.filter(F.col("qid").rlike(_STATEMENT)).withColumn(
        "question", F.substring_index("qid", "-", 1)
    )
    return rows.join(F.broadcast(matrix), ["survey_id", "question"], "left_semi")


def _has_code(c: Column) -> Column:
    return c.isNotNull() & (c != "")


def matrix_row_means(responses: DataFrame, attributes: DataFrame) -> DataFrame:
    """Mean numeric code per statement of each matrix question."""
    rows = matrix_statements(responses, attributes)
    code = F.when(_has_code(F.col("num_answer")), as_number(F.col("num_answer")))
    return rows.groupBy("survey_id", "qid").agg(
        F.count(F.when(_has_code(F.col("num_answer")), 1)).alias("n"),
        F.avg(code).alias("mean_code"),
    )


def straightlining(responses: DataFrame, attributes: DataFrame) -> DataFrame:
    """Responses giving one answer to every statement of a matrix question
    (at least three statements answered)."""
    rows = matrix_statements(responses, attributes).filter(
        F.col("response_id").isNotNull() & _has_code(F.col("num_answer"))
    )
    per = rows.groupBy("survey_id", "question", "response_id").agg(
        F.count_distinct("qid").alias("rows_answered"),
        F.count_distinct("num_answer").alias("codes"),
    )
    return per.filter(F.col("rows_answered") >= 3).select(
        "survey_id",
        "question",
        "response_id",
        F.col("rows_answered").cast("int").alias("rows_answered"),
        (F.col("codes") == 1).alias("straight"),
    )


def scale_reliability(responses: DataFrame, attributes: DataFrame) -> DataFrame:
    """Cronbach's alpha of each matrix question: whether its statements
    measure one thing and may be averaged.

    Only responses with a score for every statement count (n).  alpha is NULL
    for fewer than two statements or responses, or when all totals are equal."""
    score = as_number(F.col("num_answer"))
    finite = score.isNotNull() & ~F.isnan(score) & (F.abs(score) != float("inf"))
    scores = matrix_statements(responses, attributes).filter(finite).withColumn("score", score)
    question = ["survey_id", "question"]
    sizes = scores.groupBy(question).agg(F.count_distinct("q_recode").cast("int").alias("statements"))
    # copies of a response are identical
    once = scores.filter("response_id is not null").groupBy(*question, "response_id", "q_recode").agg(
        F.max("score").alias("score")
    )
    each = once.groupBy(*question, "response_id").agg(F.array_sort(F.collect_list(F.struct("q_recode", "score"))).alias("s"))
    whole = each.join(F.broadcast(sizes), question).filter(F.size("s") == F.col("statements"))
    total = F.aggregate("s", F.lit(0.0), lambda a, e: a + e["score"])
    # the total is one more statement, without a name
    parts = F.concat("s", F.array(F.struct(F.lit(None).cast("string").alias("q_recode"), total.alias("score"))))
    spread = whole.select(*question, F.explode(parts).alias("e")).groupBy(*question, "e.q_recode").agg(
        F.var_samp("e.score").alias("variance"),
        F.count("*").alias("n"),
        (F.min("e.score") != F.max("e.score")).alias("differs"),
    )
    is_total = F.col("q_recode").isNull()
    spread = spread.groupBy(question).agg(
        F.max("n").alias("n"),
        F.sum(F.when(~is_total, F.col("variance"))).alias("parts"),
        F.max(F.when(is_total & F.col("differs"), F.col("variance"))).alias("whole"),
    )
    k = F.col("statements")
    alpha = F.when((k > 1) & (F.col("whole") > 0), k / (k - 1) * (1 - F.col("parts") / F.col("whole")))
    return sizes.join(spread, question, "left").select(
        *question, "statements", F.coalesce("n", F.lit(0)).alias("n"), F.round(alpha, 6).alias("alpha")
    )


def nps_by_question(responses: DataFrame, attributes: DataFrame) -> DataFrame:
    """Net promoter score of every NPS question."""
    nps = attributes.filter(F.col("selector") == "NPS").select("survey_id", "qid")
    rows = responses.join(F.broadcast(nps), ["survey_id", "qid"], "left_semi")
    rows = rows.withColumn("score", whole_number(F.col("num_answer"))).filter("score between 0 and 10")
    agg = rows.groupBy("survey_id", "qid").agg(
        F.count(F.lit(1)).alias("n"),
        F.count(F.when(F.col("score") >= 9, 1)).alias("promoters"),
        F.count(F.when(F.col("score") <= 6, 1)).alias("detractors"),
    )
    return agg.filter(F.col("n") > 0).withColumn(
        "nps", F.lit(100.0) * (F.col("promoters") - F.col("detractors")) / F.col("n")
    )


def multi_select_counts(aligned: DataFrame, attributes: DataFrame) -> DataFrame:
    """Picks per choice of multi-select questions, splitting joined codes."""
    mavr = attributes.filter(F.col("selector") == "MAVR").select(
        "survey_id", F.col("qid").alias("import_id")
    )
    rows = aligned.filter(F.col("coded").isNotNull()).join(mavr, ["survey_id", "import_id"], "left_semi")
    pieces = rows.select(
        "survey_id", F.col("import_id").alias("qid"), F.explode(F.split("coded", ",")).alias("p")
    ).select("survey_id", "qid", F.trim("p").alias("choice_key")).filter(F.col("choice_key") != "")
    return pieces.groupBy("survey_id", "qid", "choice_key").agg(F.count(F.lit(1)).alias("picks")).select(
        "survey_id", "qid", "choice_key", F.concat("qid", F.lit("-"), "choice_key").alias("cqid"), "picks"
    )


def unmatched_response_keys(responses: DataFrame, known_keys: DataFrame) -> DataFrame:
    """Response keys matching no choice or question of the survey's current
    definition; counted before they are compared, so the comparison sees
    one row per key."""
    counts = answered_question_rows(responses).groupBy("survey_id", "cqid").agg(F.count(F.lit(1)).alias("n"))
    return counts.join(known_keys, ["survey_id", "cqid"], "left_anti")


def unused_choices(responses: DataFrame, choice_rows: DataFrame) -> DataFrame:
    """Choices that no response of the survey's latest pull selected."""
    surveys = responses.select("survey_id").distinct()
    used = responses.filter(F.col("txt_answer").isNotNull()).select("survey_id", "cqid").distinct()
    return (
        choice_rows.join(surveys, "survey_id", "left_semi")
        .join(used, ["survey_id", "cqid"], "left_anti")
        .select("survey_id", "cqid", "qid", "display")
    )


def responses_with_codebook(responses: DataFrame, codebook: DataFrame) -> DataFrame:
    """Response rows with the codebook's question text and choice label."""
    cb = codebook.select("survey_id", "cqid", "question_text", "display")
    return responses.join(F.broadcast(cb), ["survey_id", "cqid"], "left").select(
        "survey_id", "pull_id", "q_recode", "qid", "response_id", "num_answer", "txt_answer", "cqid",
        "question_text", "display",
    )


# ---------------------------------------------------------- estimates


def approx_duration_quantiles(responses: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """p50, p90 and p99 of response duration per survey from mergeable
    quantile sketches (rank error about 1/accuracy of n)."""
    dur = per_response_value(responses, "Duration (in seconds)", "duration")
    vals = dur.select("survey_id", as_number(F.col("duration")).alias("d")).filter(F.col("d").isNotNull())
    q = F.percentile_approx("d", [0.5, 0.9, 0.99], accuracy)
    return vals.groupBy("survey_id").agg(q.alias("q")).select(
        "survey_id",
        F.col("q")[0].alias("p50"),
        F.col("q")[1].alias("p90"),
        F.col("q")[2].alias("p99"),
    )


def sample_responses(responses: DataFrame, fraction: float = 0.1, seed: int = 42) -> DataFrame:
    """Reproducible Bernoulli sample of distinct responses: a response is
    kept when a seeded hash of its ids falls below ``fraction``, so the
    sample does not depend on partitioning or order."""
    scale = 1 << 30
    bucket = F.pmod(F.xxhash64(F.lit(seed), "survey_id", "response_id"), F.lit(scale))
    return distinct_responses(responses).filter(bucket < F.lit(int(fraction * scale)))
