"""Sort and shuffle inputs during row validation, and quarantining of invalid rows."""

import re
from decimal import Decimal

from bezelbook.audits import cells
from tests.support.compare import assert_rows
from tests.support.frames import FOOTER, make_book_rows, order_rows
from tests.support.session import configured


def get_executed_plans(spark, substring: str) -> list[str]:
    spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
    executions = spark._jsparkSession.sharedState().statusStore().executionsList()
    plans = [
        executions.apply(n).physicalPlanDescription() for n in range(executions.size())
    ]
    return [plan for plan in plans if substring in plan]


def test_sorts_and_shuffles_exclude_typed_and_partition_columns(
    spark, tmp_path, like_a_cluster
):
    orders_df = order_rows(spark, {1: make_book_rows({}, {"qty": "x"})})
    with configured(spark, {"spark.sql.maxToStringFields": "100"}):
        cells.validate_and_store_rows(orders_df, str(tmp_path))
    (plan,) = [
        plan for plan in get_executed_plans(spark, str(tmp_path)) if "typed#" in plan
    ]
    nodes = re.findall(r"\(\d+\) (?:Sort|Exchange)\b.*\nInput .*", plan)
    assert nodes and not any("typed#" in node or "table#" in node for node in nodes)
    assert spark.conf.get("spark.sql.maxConcurrentOutputFileWriters", None) is None


def test_rows_are_either_accepted_or_quarantined_across_reruns(spark, tmp_path):
    # Interleave synthetic invalid rows with valid ones so a task switches between output partitions.
    blank_row = dict.fromkeys(["wo_srl", "item_id", *cells.VALIDATED_COLUMNS])
    book_rows = make_book_rows(
        {}, {"qty": ""}, blank_row, {"qty_1": None}, {"qty_1": "2"}
    )
    orders_df = order_rows(
        spark, {1: book_rows, 2: FOOTER, 3: make_book_rows({"qty": "-1"})}
    )
    store = cells.validate_and_store_rows(orders_df.union(orders_df), str(tmp_path))
    accepted = [(1, 1, Decimal("0.1")), (1, 3, None), (1, 5, Decimal(2))]
    invalid_cells = [
        (1, 2, "qty", "", "not_a_number"),
        (1, 4, "qty_1", None, "missing"),
    ]
    assert_rows(
        cells.read_accepted_rows(store).select("book_id", "row_no", "qty_1"), accepted
    )
    assert_rows(
        cells.find_invalid_cells(store),
        [*invalid_cells, (3, 1, "qty", "-1", "negative")],
    )

    cells.validate_and_store_rows(order_rows(spark, {3: FOOTER}), str(tmp_path))
    assert_rows(
        cells.read_accepted_rows(store).select("book_id", "row_no", "qty_1"), accepted
    )
    unchanged = orders_df.filter("book_id = 1 AND row_no IN (2, 4)").collect()
    assert_rows(cells.read_quarantined_rows(store), unchanged)
