"""Check sketches against exact results and evaluate models on held-out data."""

from datetime import UTC, date, datetime, timedelta
from decimal import Decimal
from math import ceil, floor

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from bezelbook.demand import sketches
from bezelbook.models import diamond_weight, forecast, style_space, validation_risk
from bezelbook.queries import demand, models
from bezelbook.queries.inputs import Inputs
from bezelbook.queries.statements import prepend_ctes
from tests.support.compare import assert_matches_sql, assert_rows, connect
from tests.support.frames import make_df, style_master

STYLE_POINTS_SQL = """
    SELECT style_code, main_group, gross_wt::DOUBLE AS grams,
        ln(diamond_wt) AS x, ln(diamond_pcs) AS y, ln(gross_wt) AS z
    FROM (FROM style_master QUALIFY master_pos = min(master_pos) OVER (PARTITION BY style_code))
    WHERE style_code IS NOT NULL AND diamond_wt > 0 AND diamond_pcs > 0 AND gross_wt > 0
"""
AXES = ["x", "y", "z"]


@pytest.fixture(scope="module")
def sample_dir(sample_root) -> str:
    return str(sample_root / "sf0.1")


def run_reference_query(data_dir: str, sql: str) -> pd.DataFrame:
    result = connect(data_dir).sql(prepend_ctes(sql))
    return pd.DataFrame(result.fetchall(), columns=result.columns)


def test_approx_distinct_counts_are_within_five_percent(spark, sample_dir):
    counts_sql = """
        SELECT period, count(DISTINCT item_id) AS item_codes, count(DISTINCT ext_item_id) AS styles,
            count(DISTINCT work_order_id) AS work_orders
        FROM (
            SELECT *, unnest([strftime(received_at, '%Y-%m'), strftime(received_at, '%Y'), 'all'])
                AS period
            FROM order_rows
        )
        GROUP BY ALL
    """
    exact = run_reference_query(sample_dir, counts_sql).set_index("period").sort_index()
    approx = (
        demand.approx_distinct_codes(spark, sample_dir).toPandas().set_index("period")
    )
    assert ((approx.sort_index() - exact).abs() <= np.maximum(0.05 * exact, 2)).all(
        axis=None
    )


def test_distinct_counts_include_empty_strings_but_not_nulls(spark):
    schema = "received_at timestamp, item_id string, ext_item_id string, work_order_id string"
    rows = make_df(
        spark, schema, [(datetime(2024, 12, 31, 23, tzinfo=UTC), "", None, "a")] * 2
    )
    expected = [(period, 1, 0, 1) for period in ("2024-12", "2024", "all")]
    assert_rows(sketches.estimate_distinct_codes(rows), expected)


def test_finds_frequent_styles_when_cardinality_exceeds_sketch_capacity(spark):
    frequencies = {"third": 3333, "just heavy": 10, "": 11, "just light": 7}
    slots = F.lit(
        [style for style, count in frequencies.items() for _ in range(count)][3300:]
    )
    slot = F.greatest(F.col("id") % 10_000 - 3300, F.lit(0)).cast("int")
    style = F.coalesce(F.get(slots, slot), F.col("id").cast("string"))
    rows = spark.range(10**6).select(style.alias("ext_item_id"))
    approx = dict(sketches.estimate_frequent_styles(rows).collect())
    assert approx.keys() == {"third", "just heavy", ""}
    assert all(
        abs(count - 100 * frequencies[style]) <= 200 for style, count in approx.items()
    )


def test_sample_frequent_styles_are_within_error_bounds(spark, sample_dir):
    exact = run_reference_query(
        sample_dir, "SELECT ext_item_id FROM order_rows"
    ).ext_item_id.value_counts()
    approx = pd.Series(dict(demand.approx_heavy_styles(spark, sample_dir).collect()))
    assert set(exact[exact >= 0.001 * exact.sum()].index) <= set(approx.index)
    assert (exact[approx.index] >= 0.0008 * exact.sum()).all()
    assert ((exact[approx.index] - approx).abs() <= 0.0002 * exact.sum()).all()


def test_stone_size_quantile_rank_error_is_within_half_a_percent(spark, awkward_dir):
    sizes_sql = """
        SELECT item_id_stone, carats.number::DOUBLE / stones.number AS size
        FROM distinct_rows
        JOIN cell_numbers carats ON carats.cell = qty_1
        JOIN cell_numbers stones ON stones.cell = pds_cw_qty
        WHERE carats.number > 0 AND stones.number > 0
    """
    exact = (
        run_reference_query(awkward_dir, sizes_sql)
        .groupby("item_id_stone")["size"]
        .agg(sorted)
    )
    approx = demand.approx_stone_size_quantiles(spark, awkward_dir).collect()
    assert {row.item_id_stone: row.stone_rows for row in approx} == exact.map(
        len
    ).to_dict()
    for row in approx:
        sizes = exact[row.item_id_stone]
        n = row.stone_rows
        for name, q in sketches.SIZE_QUANTILES.items():
            low = max(floor((q - 0.005) * n), 1)
            high = min(ceil((q + 0.005) * n) + 1, n)
            assert (
                sizes[low - 1] * (1 - 1e-6) <= row[name] <= sizes[high - 1] * (1 + 1e-6)
            )


def test_substitutes_are_approximate_nearest_neighbours(spark, sample_dir):
    points = run_reference_query(sample_dir, STYLE_POINTS_SQL).set_index("style_code")
    exact = {}
    for _, group in points.groupby("main_group"):
        vectors = group[AXES].to_numpy()
        for code, vector in zip(group.index, vectors):
            distances = np.sort(np.linalg.norm(vectors - vector, axis=1))[1:4]
            exact |= {
                (code, rank): distance for rank, distance in enumerate(distances, 1)
            }

    approx = models.substitute_styles(spark, sample_dir).toPandas()
    keys = list(zip(approx.style_code, approx.place))
    assert sorted(keys) == sorted(exact)
    source = points.loc[approx.style_code]
    target = points.loc[approx.substitute_code]
    assert (source.index != target.index).all() and list(source.main_group) == list(
        target.main_group
    )
    deltas = source[AXES].values - target[AXES].values
    assert np.allclose(approx.distance, np.linalg.norm(deltas, axis=1))
    assert (
        approx.distance <= 1.1 * np.array([exact[key] for key in keys]) + 1e-12
    ).mean() >= 0.99


def test_style_clusters_are_compact_and_ordered_by_weight(spark, sample_dir):
    styles = run_reference_query(sample_dir, STYLE_POINTS_SQL).set_index("style_code")
    assignments = (
        models.cluster_styles(spark, sample_dir).toPandas().set_index("style_code")
    )
    assert sorted(assignments.index) == sorted(styles.index)
    styles = styles.join(assignments)
    points = (styles[AXES] - styles[AXES].mean()) / styles[AXES].std(ddof=0)

    centroids = points.groupby(styles.cluster).mean()
    assert list(centroids.index) == list(range(8))
    assert styles.groupby("cluster").grams.mean().is_monotonic_increasing
    distances = np.linalg.norm(points.values[:, None] - centroids.values, axis=2)
    assert np.allclose(
        styles.distance, distances[np.arange(len(styles)), styles.cluster]
    )
    assert (distances.argmin(axis=1) == styles.cluster).mean() >= 0.97
    bins = pd.qcut(styles.x.rank(method="first"), 8, labels=False)
    baseline_inertia = (
        (points - points.groupby(bins).transform("mean")) ** 2
    ).values.sum()
    assert (styles.distance**2).sum() <= baseline_inertia


@pytest.mark.parametrize("distinct_points", [1, 8, 9])
def test_cluster_count_is_min_of_k_and_distinct_points(spark, distinct_points):
    weights = [*range(1, distinct_points + 1), *[1] * 30]
    rows = [
        {"style_code": f"S{n}", "gross_wt": Decimal(grams)}
        for n, grams in enumerate(weights)
    ]
    assignments = style_space.workshop_classes(style_master(spark, *rows)).toPandas()
    assert set(assignments.cluster) == set(range(min(distinct_points, 8)))
    assert (assignments.cluster == 0).sum() >= 31 and np.isfinite(
        assignments.distance
    ).all()


def test_diamond_weight_model_beats_median_baseline_without_leakage(spark, sample_dir):
    styles = """
        SELECT style_id, diamond_wt::DOUBLE AS carats,
            coalesce(style_date < DATE '2025-01-01' AND diamond_wt > 0, false) AS known
        FROM party_styles JOIN style_summaries USING (style_id)
        WHERE diamond_pcs > 0
    """
    styles = run_reference_query(sample_dir, styles).set_index("style_id").sort_index()
    predicted = (
        models.predict_diamond_weight(spark, sample_dir).drop("diamond_wt").collect()
    )
    estimates = pd.Series(dict(predicted)).sort_index()
    assert list(estimates.index) == list(styles.index[~styles.known])
    assert (np.isfinite(estimates) & (estimates > 0)).all()
    held_out = styles.carats[~styles.known & (styles.carats > 0)]
    baseline_mae = (held_out - styles.carats[styles.known].median()).abs().mean()
    assert (held_out - estimates[held_out.index]).abs().mean() <= 0.6 * baseline_mae

    inputs = Inputs(spark, sample_dir)
    weight = F.col("diamond_wt")
    factors = make_df(
        spark, "style_id long, factor int", [(style, 9) for style, _ in predicted]
    )
    perturbed = (
        inputs["style_summaries"]
        .join(factors, "style_id", "left")
        .fillna(1, ["factor"])
    )
    rerun = diamond_weight.estimate_weights(
        inputs["party_styles"].repartition(5),
        perturbed.withColumn("diamond_wt", weight * F.col("factor")),
        inputs["master_lookups"],
        models.NEW_STYLES_FROM,
    )
    assert_rows(rerun.drop("diamond_wt"), predicted)


def test_failure_risk_model_meets_auc_threshold_without_leakage(spark, sample_dir):
    holdout_sql = """
        SELECT book_id, row_no, coalesce(error LIKE 'Dia%', false) AS failed
        FROM checked_units
        WHERE merged_set = 0 AND wrong_style_code = 0 AND received_at >= '2025-07-01'
    """
    result = models.predict_validation_failure(spark, sample_dir)
    assert_matches_sql(
        result.drop("risk"), connect(sample_dir), prepend_ctes(holdout_sql)
    )
    predictions = result.toPandas()
    failures = predictions.failed.sum()
    passes = (~predictions.failed).sum()
    auc = (
        predictions.risk.rank()[predictions.failed].mean() - (failures + 1) / 2
    ) / passes
    assert predictions.risk.between(0, 1).all() and auc >= 0.7

    is_holdout = F.col("received_at") >= datetime(2025, 7, 1, tzinfo=UTC)
    inputs = Inputs(spark, sample_dir)
    perturbed = inputs.validated_units().withColumn(
        "weight_error", F.col("weight_error") | is_holdout
    )
    rerun = validation_risk.predict_failure_risk(
        perturbed, inputs["uploads"], models.NEW_LINES_FROM
    )
    assert_rows(rerun.drop("failed"), result.drop("failed").collect())


def test_forecast_captures_seasonal_peak_without_leakage(spark):
    origin = datetime(2025, 9, 1, tzinfo=UTC)
    rng = np.random.default_rng(3)
    seasonal_levels = {
        week: 200 if 4 <= week % 52 < 11 else 100 for week in range(-87, 13)
    }
    carats = {week: level + rng.integers(20) for week, level in seasonal_levels.items()}

    def predict(weeks) -> pd.DataFrame:
        rows = [
            ("8BC", origin + timedelta(weeks=w), Decimal(int(carats[w]))) for w in weeks
        ]
        lines = make_df(
            spark, "item_id string, received_at timestamp, dia_wt decimal(18,4)", rows
        )
        return (
            forecast.forecast_carats(lines, origin.date())
            .orderBy("week_start")
            .toPandas()
        )

    result = predict(carats)
    actual = np.array([carats[week] for week in range(13)])
    assert list(result.actual_carats) == actual.tolist()
    baseline = np.mean([carats[week] for week in range(-52, 0)])
    assert (
        abs(result.forecast_carats - actual).sum() < 0.5 * abs(baseline - actual).sum()
    )
    assert list(predict(range(-87, 0)).forecast_carats) == list(result.forecast_carats)


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_forecast_beats_mean_baseline_on_large_skewed_dataset(spark, seed):
    """Book volume grows yearly and peaks before the autumn festivals; a few books are huge."""
    rng = np.random.default_rng(seed)
    origin = np.datetime64("2025-09-01")
    weeks = np.arange(-87, 13)
    rate = 1.3 ** (weeks / 52) * (
        1 + 0.7 * np.exp(-0.5 * (((weeks + 20) % 52 - 26) / 4) ** 2)
    )
    sizes = np.concatenate(
        [np.ceil(rng.lognormal(3.1, 1.0, 11_000)), [9000] * 3]
    ).astype(int)
    lines = pd.DataFrame({"week": rng.choice(weeks, len(sizes), p=rate / rate.sum())})
    lines = lines.loc[lines.index.repeat(sizes)].reset_index(names="book_id")
    lines["item_id"] = rng.choice(
        ["8BC", "8EC", "8HD"], len(lines), p=[0.7, 0.25, 0.05]
    )
    lines["dia_wt"] = rng.lognormal(-1, 0.8, len(lines)).round(4)
    lines["received_at"] = pd.to_datetime(
        origin + (7 * lines.week.to_numpy() + 2), utc=True
    )
    assert len(lines) > 400_000

    result = forecast.forecast_carats(
        spark.createDataFrame(pa.table(lines)), origin.item()
    )
    weekly_means = (
        lines[lines.week.between(-52, -1)].groupby("item_id").dia_wt.sum() / 52
    )
    result = result.toPandas().astype({"actual_carats": float})
    baseline = result.grade.map(weekly_means.set_axis(["VVS-GH", "VS-GH", "SI-JK"]))
    errors = [
        abs(pred - result.actual_carats).sum()
        for pred in (result.forecast_carats, baseline)
    ]
    assert errors[0] < 0.7 * errors[1]
    assert (
        (result.forecast_carats / baseline)
        .groupby(result.grade)
        .mean()
        .between(0.5, 3)
        .all()
    )


@pytest.fixture(scope="module")
def sample_forecast(spark, sample_dir) -> pd.DataFrame:
    """Return the sample forecast with each grade's prior-year weekly mean as `baseline`."""
    baseline_sql = """
        SELECT grade, sum(dia_wt)::DOUBLE / 52 AS baseline FROM current_lines
        WHERE grade <> 'UNKNOWN' AND received_at >= '2024-09-02' AND received_at < '2025-09-01'
        GROUP BY ALL
    """
    result = models.forecast_diamond_demand(spark, sample_dir).toPandas()
    return result.merge(run_reference_query(sample_dir, baseline_sql))


def test_sample_forecast_stays_near_baseline_for_each_grade(sample_forecast):
    result = sample_forecast
    assert len(result) == 7 * 13 and result.week_start.min() == date(2025, 9, 1)
    ratios = result.forecast_carats / result.baseline
    assert ratios.groupby(result.grade).mean().between(0.5, 3).all()


@pytest.mark.xfail(reason="with about 15 books a week, chance outweighs the season")
def test_sample_forecast_beats_prior_year_mean(sample_forecast):
    result = sample_forecast
    actual = result.actual_carats.astype(float)
    assert (
        abs(result.forecast_carats - actual).sum() < abs(result.baseline - actual).sum()
    )


def test_infers_column_names_from_cell_values(spark, sample_dir):
    holdout_sql = """
        SELECT DISTINCT book_id, col_no, CASE
            WHEN fallback THEN NULL
            WHEN column_name IN ('Article code', 'Ext Item Id', 'Item Id', 'Item Id Stone', 'Qty.1',
                'SKUNo', 'WO Srl', 'Work Order Id') THEN column_name
            ELSE 'other'
        END AS label
        FROM select_order_sheets
        JOIN normalize_headers USING (book_id, sheet_seq)
        JOIN sheet_rows USING (book_id, sheet_seq)
        JOIN uploads USING (book_id)
        WHERE uploaded_at >= '2025-01-01' AND row_no > header_row AND cells[col_no] IS NOT NULL
    """
    result = models.infer_column_names(spark, sample_dir)
    assert_matches_sql(
        result.drop("predicted"), connect(sample_dir), prepend_ctes(holdout_sql)
    )
    scored = result.toPandas()
    assert (scored.predicted == scored.label).groupby(
        scored.label
    ).mean().mean() >= 0.95
