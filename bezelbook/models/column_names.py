"""Predict order book column names from cell values, for sheets with uninformative headers."""

from datetime import date

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bezelbook.functions.dates import utc_day
from bezelbook.functions.numbers import zero_if_null, to_number
from bezelbook.models.fitting import STABLE_DECIMALS, repartition_deterministically
from bezelbook.operators.grids import SHEET_KEY, extract_data_rows, order_sheets
from bezelbook.staging import stage

LABELS = (
    "other",
    "Article code",
    "Ext Item Id",
    "Item Id",
    "Item Id Stone",
    "Qty.1",
    "SKUNo",
    "WO Srl",
    "Work Order Id",
)

# Each pattern defines a feature: the fraction of a column's cells that match it.
CELL_PATTERNS = (
    r"^[0-9]+$",
    r"^[0-9]+\.[0-9]{1,2}$",
    r"^[0-9]+\.[0-9]{3,}$",
    r"^[A-Za-z]{1,3}$",
    r"^[A-Za-z]+-[A-Za-z]+$",
    r"^[A-Za-z]+[0-9]+-[0-9]+$",
    r"^[A-Za-z]{1,3}[0-9]{6,}$",
    r"^[A-Za-z]{4,}[0-9]+",
    r"^[0-9A-Za-z]{16,}$",
    r"^[0-9]+[-/.]\w+[-/.][0-9]+",
    r"\S\s+\S",
)

_COLUMN_KEY = ["book_id", "col_no"]
_SEED = 7


def predict_column_names(
    grid: DataFrame, uploads: DataFrame, cut_off: date
) -> DataFrame:
    """Return a `predicted` name for each non-empty column of books uploaded on or after `cut_off`.

    A random forest is trained on earlier books, using their headers as the `label`. Features come
    only from the cells below the header, not from the header text or the column position.
    """
    is_past = utc_day("uploaded_at") < F.lit(cut_off)
    sheets = stage(
        order_sheets(grid).join(
            uploads.select("book_id", is_past.alias("is_past")), "book_id"
        )
    )
    columns = stage(
        _label_columns(sheets).join(_extract_column_features(grid, sheets), _COLUMN_KEY)
    )
    examples = columns.withColumn("features", array_to_vector(F.col("traits")))
    training_df = examples.filter(F.col("is_past") & F.col("label").isNotNull())
    inference_df = examples.filter(~F.col("is_past"))

    labels = F.lit(list(LABELS))
    training_count = training_df.count()
    if training_count == 0:
        return inference_df.select(*_COLUMN_KEY, "label", labels[0].alias("predicted"))
    classifier = RandomForestClassifier(
        labelCol="class", numTrees=30, maxDepth=10, seed=_SEED
    )
    indexed_df = training_df.withColumn(
        "class", F.array_position(labels, F.col("label")) - 1
    )
    model = classifier.fit(
        repartition_deterministically(indexed_df, _COLUMN_KEY, training_count)
    )
    predicted = labels[F.col("prediction").cast("int")]
    return model.transform(inference_df).select(
        *_COLUMN_KEY, "label", predicted.alias("predicted")
    )


def _label_columns(sheets: DataFrame) -> DataFrame:
    name = F.col("name")
    label = F.when(
        ~F.col("fallback"), F.when(name.isin(*LABELS), name).otherwise(LABELS[0])
    )
    return (
        sheets.select("*", F.posexplode("names").alias("index", "name"))
        .filter(name.isNotNull())
        .select(
            "book_id",
            (F.col("index") + 1).alias("col_no"),
            "is_past",
            label.alias("label"),
        )
    )


def _extract_column_features(grid: DataFrame, sheets: DataFrame) -> DataFrame:
    """Compute the feature array (`traits`) of each non-empty column from its value counts."""
    value_counts = (
        extract_data_rows(grid, sheets.select(*SHEET_KEY, "header_row"))
        .select("book_id", "row_no", F.posexplode("cells").alias("index", "cell"))
        .filter(F.col("cell").isNotNull())
        .groupBy("book_id", (F.col("index") + 1).alias("col_no"), "cell")
        .agg(
            F.count("*").alias("times"),
            F.min("row_no").alias("first_row"),
            F.max("row_no").alias("last_row"),
        )
        .withColumn("magnitude", F.log1p(F.abs(to_number(F.col("cell")))))
    )
    cell, frequency = F.col("cell"), F.col("times")

    def weighted_mean(value: Column) -> Column:
        return F.sum(value.cast("double") * frequency) / F.sum(frequency)

    features = [
        *[weighted_mean(cell.rlike(pattern)) for pattern in CELL_PATTERNS],
        weighted_mean(F.log1p(F.length(cell))),
        weighted_mean(F.col("magnitude")),
        F.count("*") / F.sum(frequency),
        F.max(frequency) / F.sum(frequency),
        # Serials and work orders occur in contiguous runs, and serials increase with row number.
        weighted_mean(F.col("last_row") - F.col("first_row") + 1 == frequency),
        F.try_divide(
            F.covar_pop("magnitude", "first_row"),
            F.stddev_pop("magnitude") * F.stddev_pop("first_row"),
        ),
    ]
    rounded = [F.round(zero_if_null(feature), STABLE_DECIMALS) for feature in features]
    return value_counts.groupBy(*_COLUMN_KEY).agg(F.array(*rounded).alias("traits"))
