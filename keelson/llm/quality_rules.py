"""Quality rules with risk-controlled thresholds.

Rules compare a document's symbols per word, repeated lines, repeated three-word windows and mean
word length with limits. How strictly the limits are applied is learned for each stratum, such as a
language, from labelled documents: one factor scales all limits, and a factor may be used only if an
exact binomial test shows that it rejects at most a ``risk`` share of good documents. Factors are
tested from the loosest to the strictest and testing stops at the first failure, so trying many
factors costs no confidence; the allowed error is divided among the strata. Among the permitted
factors the one that separates the labelled documents best is taken, the loosest of equals. A stratum
with too few labels to prove anything rejects nothing beyond the base rules.
"""

from __future__ import annotations

import math
from fractions import Fraction

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keelson.llm.text_metrics import METRICS, text_metrics
from keelson.session import cut_lineage

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
# Limits at factor 1: a document is rejected where a measure reaches limit * factor.
LIMITS = {"symbols_per_word": 0.1, "dup_line_share": 0.6, "repeat_word_share": 0.5, "mean_word_chars": 10.0}
STEPS_PER_UNIT = 20
LOOSEST, STRICTEST = 80, 10  # factors 4.0 down to 0.5, in steps of 1/20
RISK, ERROR = 0.02, 0.05
LOSS_WEIGHT = 10.0


def at_most(k: int, n: int, p: Fraction | float) -> float:
    """P(X <= k) for X ~ Binomial(n, p), summed exactly in logarithms."""
    if k >= n:
        return 1.0
    i = np.arange(k)
    steps = np.log((n - i) / (i + 1.0)) + math.log(p / (1 - p))
    return float(min(1.0, np.exp(np.logaddexp.reduce(np.concatenate([[0.0], np.cumsum(steps)]) + n * math.log1p(-p)))))


def choose_factor(steps: np.ndarray, good: np.ndarray, bad: np.ndarray, risk: float, error: float) -> int | None:
    """The factor, in steps, for labelled counts by score step; None where none can be proved safe."""
    n_good, n_bad = int(good.sum()), int(bad.sum())
    best, best_gain = None, -math.inf
    for cutoff in range(LOOSEST, STRICTEST - 1, -1):
        lost = int(good[steps >= cutoff].sum())
        if n_good == 0 or at_most(lost, n_good, risk) > error:
            break
        gain = (int(bad[steps >= cutoff].sum()) / n_bad if n_bad else 0.0) - LOSS_WEIGHT * lost / n_good
        if gain > best_gain:
            best, best_gain = cutoff, gain
    return best


def score_step() -> Column:
    """The largest measure in units of its limit, in whole steps."""
    words, lines = F.greatest("n_words", F.lit(1)), F.greatest("n_lines", F.lit(1))
    measures = {"symbols_per_word": F.col("n_symbols") / words, "dup_line_share": F.col("n_dup_lines") / lines,
                "repeat_word_share": F.col("n_repeat_words") / words, "mean_word_chars": F.col("word_chars") / words}
    return F.least(F.lit(LOOSEST), F.floor(F.greatest(*(m / LIMITS[k] for k, m in measures.items())) * STEPS_PER_UNIT)).cast("int")


def apply_quality_rules(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                        stratum_col: str = "lang", label_col: str = "quality", risk: float = RISK,
                        error: float = ERROR) -> DataFrame:
    """Per row: id, the METRICS, ``base_failed`` (short or mostly repeated) and ``kept``.

    ``labels`` (id, label_col: 1 good, 0 bad) may cover any part of the documents; null labels are
    skipped. Null and empty texts have no words and fail the base rules. A null stratum is its own.
    """
    measured = text_metrics(docs, id_col, text_col, {"stratum": stratum_col}).withColumn(
        "base_failed", (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words")))
    scored = cut_lineage(measured.withColumn("step", score_step()))
    known = labels.select(F.col(id_col).alias("id"), F.col(label_col).alias("label")).where("label in (0, 1)")
    counts = scored.where(~F.col("base_failed")).join(known, "id").groupBy("stratum", "step").agg(
        F.count_if(F.col("label") == 1).alias("good"), F.count_if(F.col("label") == 0).alias("bad"))
    counts = cut_lineage(counts)
    share = error / max(1, counts.select("stratum").distinct().count())

    def choose(group: pd.DataFrame) -> pd.DataFrame:
        cutoff = choose_factor(group["step"].to_numpy(), group["good"].to_numpy(), group["bad"].to_numpy(), risk, share)
        return pd.DataFrame({"of": [group["stratum"].iloc[0]], "cutoff": pd.array([cutoff], dtype="Int32")})

    # One row per stratum and score step, however many documents there are.
    cutoffs = cut_lineage(counts.groupBy("stratum").applyInPandas(choose, "of string, cutoff int"))
    passed = F.col("cutoff").isNull() | (F.col("step") < F.col("cutoff"))
    return scored.join(cutoffs, F.col("stratum").eqNullSafe(F.col("of")), "left").select(
        F.col("id").alias(id_col), *METRICS, "base_failed", (~F.col("base_failed") & passed).alias("kept"))
