"""Sketches, iterative algorithms and model training handle empty input tables."""

import pyarrow.parquet as pq
import pytest

from bezelbook.queries import demand, masters, models


@pytest.fixture(scope="module")
def empty_dir(sample_root, tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("empty")
    for path in (sample_root / "sf0.001").glob("*.parquet"):
        pq.write_table(pq.read_table(path).slice(0, 0), data_dir / path.name)
    return str(data_dir)


@pytest.mark.parametrize(
    "query",
    [
        demand.approx_distinct_codes,
        demand.approx_heavy_styles,
        demand.approx_stone_size_quantiles,
        demand.style_abc_classes,
        masters.design_alias_groups,
        models.cluster_styles,
        models.forecast_diamond_demand,
        models.infer_column_names,
        models.predict_diamond_weight,
        models.predict_validation_failure,
        models.substitute_styles,
    ],
)
def test_empty_input_returns_no_rows(spark, empty_dir, query):
    assert query(spark, empty_dir).collect() == []
