"""Responses weighted to known counts of the surveyed population, and what
the whole population would answer by these weights."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ROUNDS = 100
CLOSE = 1e-9


def rake(n: np.ndarray, values: np.ndarray, people: np.ndarray) -> tuple[np.ndarray, bool]:
    """Weight of one response of each cell, and whether all shares were met.

    n: responses per cell.  values, people: a row per cell and a column per
    field, with the cell's value there and the people who have that value.
    Each round scales the weights field by field to the people's shares.
    """
    fields = []
    for value, count in zip(values.T, people.T):
        _, first, code = np.unique(value.astype(str), return_index=True, return_inverse=True)
        fields.append((code, count[first] / count[first].sum()))
    weight = np.ones(len(n))

    def shares(code: np.ndarray) -> np.ndarray:
        return np.bincount(code, weight * n) / (weight @ n)

    def met() -> bool:
        return all(np.abs(shares(code) - target).max() <= CLOSE for code, target in fields)

    for _ in range(ROUNDS):
        if met():
            break
        for code, target in fields:
            weight = weight * (target / shares(code))[code]
    return weight * n.sum() / (weight @ n), met()


def response_weights(responses: DataFrame, population: DataFrame) -> DataFrame:
    """``survey_id, response_id, weight, matched`` per response of the surveys
    that ask a field of ``population`` (survey_id, field, value, people).

    Weights have a mean of 1 per survey.  A response without a counted value
    in each of the survey's fields has none.  Responses are counted per
    combination of values first, so that a survey's weights are found from as
    many rows as it has combinations, however many responses there are.
    """
    targets = population.filter("people > 0").select("survey_id", "field", "value", "people").distinct()
    rows = responses.filter("response_id is not null and q_recode != 'ResponseID'")
    rows = rows.select("survey_id", "response_id", F.col("q_recode").alias("field"), F.col("txt_answer").alias("value"))
    named = targets.select("survey_id", "field").distinct()
    asked = responses.select("survey_id", F.col("q_recode").alias("field")).distinct().join(named, ["survey_id", "field"])
    asked = asked.groupBy("survey_id").agg(F.count("*").alias("fields"))

    known = F.when(F.col("people").isNotNull(), F.struct("field", "value", "people"))
    each = rows.join(F.broadcast(targets), ["survey_id", "field", "value"], "left").groupBy("survey_id", "response_id")
    each = each.agg(F.array_sort(F.collect_set(known)).alias("cell")).join(asked, "survey_id")
    complete = F.size("cell") == F.col("fields")
    each = each.select("survey_id", "response_id", F.when(complete, F.to_json("cell")).alias("key"), "cell")
    cells = each.filter("key is not null").groupBy("survey_id", "key").agg(F.first("cell").alias("cell"), F.count("*").alias("n"))

    def weigh(survey: pd.DataFrame) -> pd.DataFrame:
        column = lambda name: np.array([[value[name] for value in cell] for cell in survey["cell"]], object)
        weight, matched = rake(survey["n"].to_numpy(float), column("value"), column("people").astype(float))
        return survey[["survey_id", "key"]].assign(weight=weight, matched=matched)

    found = cells.groupBy("survey_id").applyInPandas(weigh, "survey_id string, key string, weight double, matched boolean")
    return each.drop("cell").join(found, ["survey_id", "key"], "left").select("survey_id", "response_id", "weight", "matched")


def population_estimates(responses: DataFrame, weights: DataFrame) -> DataFrame:
    """Share of the population giving each answer, per survey and column.

    weights: see ``response_weights``; only matched ones count.  effective_n
    is the number of equally weighted responses that would be as precise.
    """
    rows = responses.filter(F.col("qid").contains("QID") & F.col("txt_answer").isNotNull())
    rows = rows.select("survey_id", "response_id", "q_recode", "txt_answer").distinct()
    column = ["survey_id", "q_recode"]
    counts = rows.join(weights.filter("matched"), ["survey_id", "response_id"]).groupBy(*column, "txt_answer").agg(
        F.count("*").alias("n"), F.sum("weight").alias("w"), F.sum(F.col("weight") * F.col("weight")).alias("squares")
    )
    totals = counts.groupBy(*column).agg(
        F.sum("w").alias("total"), (F.sum("w") * F.sum("w") / F.sum("squares")).alias("effective_n")
    )
    # a row per column of a survey, few beside the answers
    return counts.join(F.broadcast(totals), column).select(
        *column, "txt_answer", "n", (F.col("w") / F.col("total")).alias("weighted_share"), "effective_n"
    )
