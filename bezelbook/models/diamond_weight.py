"""Estimate a style's diamond weight from its product group, stone count and metal weight."""

from datetime import date

from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bezelbook.functions.numbers import zero_if_null
from bezelbook.functions.text import false_if_null
from bezelbook.models.fitting import fit_linear
from bezelbook.operators.joins import flag_matches, lookup
from bezelbook.operators.masters import get_lookup_table
from bezelbook.staging import stage

# Fallback weight in carats per stone, used when there is no training data.
TYPICAL_STONE_WEIGHT = 0.01
# Pseudo-count that shrinks a product group's effect towards zero when the group has few styles.
_GROUP_PRIOR_STYLES = 5


def estimate_weights(
    party_styles: DataFrame,
    summaries: DataFrame,
    master_lookups: DataFrame,
    cut_off: date,
) -> DataFrame:
    """Return `predicted_wt` for diamond styles that are new since `cut_off` or have no weight.

    The model is trained only on earlier styles with a known weight. Log weight is regressed on log
    stone count and log metal weight, then adjusted by each product group's smoothed mean residual.
    """
    is_training = false_if_null(
        (F.col("style_date") < F.lit(cut_off)) & (F.col("diamond_wt") > 0)
    )
    styles = stage(
        flag_matches(
            party_styles,
            get_lookup_table(master_lookups, "grp_no"),
            ["grp_no"],
            "grouped",
        )
        .join(summaries.filter(F.col("diamond_pcs") > 0), "style_id")
        .select(
            "style_id",
            F.when(F.col("grouped"), F.col("grp_no")).alias("grp_no"),
            "diamond_wt",
            "diamond_pcs",
            "net_wt_base",
            is_training.alias("known"),
        )
    )
    training_df = styles.filter("known")
    inference_df = styles.filter(~F.col("known"))
    if training_df.isEmpty():
        fallback_weight = F.col("diamond_pcs") * TYPICAL_STONE_WEIGHT
        return inference_df.select(
            "style_id", "diamond_wt", fallback_weight.alias("predicted_wt")
        )

    log_metal_wt = F.log("net_wt_base")
    features = [
        F.log("diamond_pcs"),
        zero_if_null(log_metal_wt),
        log_metal_wt.isNull().cast("int"),
    ]
    regression = LinearRegression(solver="normal", regParam=1e-4)
    log_prediction = fit_linear(regression, training_df, features, F.log("diamond_wt"))
    residual = (F.log("diamond_wt") - log_prediction).cast("decimal(18,9)")
    group_effects = training_df.groupBy("grp_no").agg(
        (F.sum(residual).cast("double") / (F.count("*") + _GROUP_PRIOR_STYLES)).alias(
            "level"
        )
    )
    return lookup(inference_df, group_effects, ["grp_no"]).select(
        "style_id",
        "diamond_wt",
        F.exp(log_prediction + zero_if_null("level")).alias("predicted_wt"),
    )
