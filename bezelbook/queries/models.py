"""Model queries, each trained on data before a cutoff date and applied to data after it."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from bezelbook.models import (
    column_names,
    diamond_weight,
    forecast,
    style_space,
    validation_risk,
)
from bezelbook.queries.inputs import Inputs

NEW_STYLES_FROM = date(2025, 1, 1)
NEW_SHEETS_FROM = date(2025, 1, 1)
NEW_LINES_FROM = date(2025, 7, 1)
FORECAST_FROM = date(2025, 9, 1)


def substitute_styles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the three most similar styles in the same category for each style."""
    return style_space.find_substitutes(Inputs(spark, data_dir)["style_master"])


def cluster_styles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster styles into 8 workshop classes by diamond weight, stone count and gross weight."""
    return style_space.workshop_classes(Inputs(spark, data_dir)["style_master"])


def predict_diamond_weight(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the diamond weight of new styles and of styles with no recorded weight."""
    inputs = Inputs(spark, data_dir)
    return diamond_weight.estimate_weights(
        inputs["party_styles"],
        inputs["style_summaries"],
        inputs["master_lookups"],
        NEW_STYLES_FROM,
    )


def predict_validation_failure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each recent order line's risk of failing diamond validation, to prioritize review."""
    inputs = Inputs(spark, data_dir)
    validated_units = inputs.validated_units()
    return validation_risk.predict_failure_risk(
        validated_units, inputs["uploads"], NEW_LINES_FROM
    )


def forecast_diamond_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast weekly carat demand per grade for the next 13 weeks, alongside actuals."""
    return forecast.forecast_carats(
        Inputs(spark, data_dir).current_lines(), FORECAST_FROM
    )


def infer_column_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the column names of recent books from cell values alone."""
    inputs = Inputs(spark, data_dir)
    return column_names.predict_column_names(
        inputs["sheet_rows"], inputs["uploads"], NEW_SHEETS_FROM
    )
