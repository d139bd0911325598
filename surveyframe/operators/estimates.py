"""Estimates that stay cheap at any scale: distinct respondents from
HyperLogLog sketches and frequent free-text answers from per-partition
Misra-Gries summaries.  Both merge small per-partition states instead of
shuffling every distinct value."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from surveyframe.operators.exports import Landing
from surveyframe.operators.responses import response_id_cells

# registers of the respondent sketch, as a power of two: about 1.6 % standard
# error, and small groups are kept as plain lists, whose counts are exact
RESPONDENT_SKETCH = 12


def approx_distinct_respondents(landing: Landing, size: int = RESPONDENT_SKETCH) -> DataFrame:
    """Estimated distinct non-NULL response ids per survey over the response
    records of every readable landed file, any kind and any pull."""
    ids = response_id_cells(landing, landing.raw_files, landing.headers).select(
        "survey_id", F.col("response_id").alias("rid")
    )
    return ids.groupBy("survey_id").agg(F.hll_sketch_estimate(F.hll_sketch_agg("rid", size)).cast("bigint").alias("estimate"))


_SUMMARY_SCHEMA = T.StructType(
    [
        T.StructField("survey_id", T.StringType()),
        T.StructField("q_recode", T.StringType()),
        T.StructField("answer", T.StringType()),
        T.StructField("n", T.LongType()),
    ]
)


def _misra_gries(capacity: int):
    """Partition function keeping at most ``capacity`` counters per group.

    Each Arrow batch is counted exactly, merged into the running summary,
    and the summary is cut back to ``capacity`` counters by subtracting
    the (capacity+1)-th largest count, so every kept count undercounts by
    at most (rows seen in this partition) / (capacity + 1)."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        summary: dict[tuple[str, str], dict[str, int]] = {}
        for pdf in batches:
            counts = pdf.groupby(["survey_id", "q_recode", "answer"], dropna=False).size()
            for (sid, col, ans), c in counts.items():
                group = summary.setdefault((sid, col), {})
                group[ans] = group.get(ans, 0) + int(c)
            for key, group in summary.items():
                if len(group) > capacity:
                    cut = sorted(group.values(), reverse=True)[capacity]
                    summary[key] = {a: c - cut for a, c in group.items() if c > cut}
        rows = [(sid, col, a, c) for (sid, col), group in summary.items() for a, c in group.items()]
        yield pd.DataFrame(rows, columns=["survey_id", "q_recode", "answer", "n"])

    return run


def approx_frequent_text_answers(responses: DataFrame, epsilon: float = 0.0025) -> DataFrame:
    """Frequent answers of each free-text column with estimated counts.

    Answers are trimmed and lower-cased.  Summaries keep about 1/epsilon
    counters per column and partition; their merged counts undercount by at
    most epsilon of the column's answers.  Answers whose estimate reaches
    0.75% of the column's answers are returned, so every answer with at
    least 1% is returned and none under 0.5%."""
    answers = responses.filter(F.col("qid").endswith("TEXT")).select(
        "survey_id",
        "q_recode",
        F.lower(F.regexp_replace("txt_answer", r"(?U)^\s+|\s+\z", "")).alias("answer"),
    ).filter(F.col("answer").isNotNull() & (F.col("answer") != ""))
    capacity = int(1 / epsilon)
    summaries = answers.mapInPandas(_misra_gries(capacity), _SUMMARY_SCHEMA)
    merged = summaries.groupBy("survey_id", "q_recode", "answer").agg(F.sum("n").alias("n_est"))
    totals = answers.groupBy("survey_id", "q_recode").agg(F.count(F.lit(1)).alias("total"))
    return (
        merged.join(totals, ["survey_id", "q_recode"])
        .filter(F.col("n_est") >= F.col("total") * F.lit(0.0075))
        .select("survey_id", "q_recode", "answer", F.col("n_est").cast("bigint").alias("n_est"))
    )
