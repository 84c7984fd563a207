"""Model intent transitions as an absorbing Markov chain."""

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col

from chatledger.functions.text import fill_null
from chatledger.functions.turns import is_escalation
from chatledger.operators.timeline import lead_value, sum_before
from chatledger.reports.flow import answers_with_features
from chatledger.runtime import Scratch
from chatledger.vocabulary import ESCALATION_INTENT

MAX_DENSE_INTENTS = 2_000
TOLERANCE = 1e-12


def escalation_probability(
    scratch: Scratch, logs: DataFrame, max_dense_intents: int = MAX_DENSE_INTENTS
) -> DataFrame:
    """Compute each intent's escalation probability and expected number of remaining answers.

    Chains of up to `max_dense_intents` are solved directly; larger ones use distributed iteration.
    """
    answers = answers_with_features(
        logs,
        after=lead_value(col("intent")),
        escalations_before=sum_before(is_escalation()),
    )
    transition_counts = scratch.keep(
        answers.where(col("escalations_before") == 0).groupBy("intent", "after").count()
    )
    visits = transition_counts.groupBy("intent").agg(F.sum("count").alias("visits"))
    transitions = (
        transition_counts.where(~is_escalation())
        .join(visits, "intent")
        .select("intent", "after", (col("count") / col("visits")).alias("chance"))
    )
    if visits.count() <= max_dense_intents:
        schema = "intent string, probability double, expected_steps double"
        solution = transitions.groupBy().applyInPandas(_solve_directly, schema)
    else:
        solution = _solve_iteratively(scratch, scratch.keep(transitions))
    escalation_defaults = {"probability": 1.0, "expected_steps": 0.0}
    return visits.join(solution, "intent", "left").fillna(escalation_defaults)


def _solve_directly(moves: pd.DataFrame) -> pd.DataFrame:
    intents = pd.Index(sorted(set(moves["intent"])))
    source = intents.get_indexer(moves["intent"])
    target = intents.get_indexer(moves["after"])
    transition_probs = moves["chance"].to_numpy()
    is_transient = target >= 0
    escalates = (moves["after"] == ESCALATION_INTENT).to_numpy()

    system = np.eye(len(intents))
    system[source[is_transient], target[is_transient]] -= transition_probs[is_transient]
    one_step_probs = np.bincount(
        source[escalates], transition_probs[escalates], len(intents)
    )
    probability, steps = np.linalg.solve(
        system, np.c_[one_step_probs, np.ones(len(intents))]
    ).T
    return pd.DataFrame(
        {
            "intent": intents,
            "probability": probability.clip(0, 1),
            "expected_steps": steps,
        }
    )


def _solve_iteratively(scratch: Scratch, moves: DataFrame) -> DataFrame:
    """Iterate one step at a time until the unabsorbed probability (`under_way`) is negligible."""

    def expected(value: Column) -> Column:
        return F.sum(col("chance") * value)

    estimate = (
        moves.select("intent")
        .distinct()
        .selectExpr(
            "intent", "0d AS probability", "0d AS expected_steps", "1d AS under_way"
        )
    )
    escalates = col("after").eqNullSafe(ESCALATION_INTENT).cast("double")
    while True:
        next_estimate = (
            moves.join(estimate.withColumnRenamed("intent", "after"), "after", "left")
            .groupBy("intent")
            .agg(
                expected(coalesce("probability", escalates)).alias("probability"),
                (1 + expected(fill_null(col("expected_steps"), 0.0))).alias(
                    "expected_steps"
                ),
                expected(fill_null(col("under_way"), 0.0)).alias("under_way"),
            )
        )
        estimate, metrics = scratch.keep_and_measure(
            next_estimate, under_way=F.max("under_way")
        )
        if (metrics["under_way"] or 0) < TOLERANCE:
            return estimate.drop("under_way")
