"""Predict the probability that a line fails the diamond checks, without a master lookup."""

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bezelbook.functions.dates import utc_day
from bezelbook.functions.numbers import zero_if_null
from bezelbook.models.fitting import fit_linear
from bezelbook.operators.joins import lookup
from bezelbook.staging import stage

# Grouping keys for the historical pass and failure counts used as features.
HISTORY_KEYS = {
    "desk": ("uploaded_by",),
    "style": ("style_code",),
    "values": ("style_code", "dia_wt", "dia_pcs"),
}
_OUTCOMES = {"failures": True, "passes": False}
_FOLDS = 5


def predict_failure_risk(
    validated: DataFrame, uploads: DataFrame, cutoff_date: date
) -> DataFrame:
    """Return `risk` and `failed` for single pieces of known styles received since the cutoff.

    Only outcomes from before the cutoff are used for training. Their counts are computed out of
    fold, with folds split by work order, to avoid target leakage.
    """
    eligible = validated.filter(
        (F.col("merged_set") == 0) & (F.col("wrong_style_code") == 0)
    )
    is_before_cutoff = utc_day("received_at") < F.lit(cutoff_date)
    lines = stage(
        lookup(eligible, uploads.select("book_id", "uploaded_by"), ["book_id"]).select(
            "book_id",
            "row_no",
            (F.col("weight_error") | F.col("pieces_error")).alias("failed"),
            F.when(
                is_before_cutoff, F.pmod(F.hash("work_order_id"), F.lit(_FOLDS))
            ).alias("fold"),
            (F.least(zero_if_null("dia_wt"), zero_if_null("dia_pcs")) <= 0)
            .cast("int")
            .alias("no_diamonds"),
            *[
                F.xxhash64(*columns).alias(name)
                for name, columns in HISTORY_KEYS.items()
            ],
        )
    )
    is_training = F.col("fold").isNotNull()
    examples = lines
    for name in HISTORY_KEYS:
        examples = _with_outcome_counts(examples, lines.filter(is_training), name)
    examples = stage(examples)

    count_columns = [
        f"{name}_{outcome}" for name in HISTORY_KEYS for outcome in _OUTCOMES
    ]
    features = [F.col("no_diamonds"), *map(F.log1p, count_columns)]
    failure_count, train_count = (
        examples.filter(is_training).agg(F.count_if("failed"), F.count("*")).first()
    )
    if 0 < failure_count < train_count:
        estimator = LogisticRegression(regParam=1e-4, maxIter=25)
        risk = 1 / (
            1
            + F.exp(
                -fit_linear(
                    estimator, examples.filter(is_training), features, F.col("failed")
                )
            )
        )
    else:
        risk = F.lit((failure_count + 1) / (train_count + 2))
    return examples.filter(~is_training).select(
        "book_id", "row_no", "failed", risk.alias("risk")
    )


def _with_outcome_counts(lines: DataFrame, history: DataFrame, key: str) -> DataFrame:
    """Add out-of-fold pass and failure counts from historical lines with the same key."""
    folds = range(_FOLDS)
    aggregations, count_columns = [], {}
    for outcome, failed in _OUTCOMES.items():
        fold_counts = [
            F.count_if((F.col("failed") == failed) & (F.col("fold") == n))
            for n in folds
        ]
        aggregations.append(F.array(*fold_counts).alias(outcome))
        total = sum(F.col(outcome)[n] for n in folds)
        count_columns[f"{key}_{outcome}"] = zero_if_null(total) - zero_if_null(
            F.get(outcome, "fold")
        )
    history_counts = history.groupBy(key).agg(*aggregations)
    return (
        lookup(lines, history_counts, [key])
        .withColumns(count_columns)
        .drop(key, *_OUTCOMES)
    )
