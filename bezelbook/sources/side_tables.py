"""Client-specific database tables that supplement the style master."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame

from bezelbook.clients import DEFAULT_PROFILE, SECOND_CLIENT
from bezelbook.operators.columns import require_columns
from bezelbook.operators.ordering import number_rows


@dataclass(frozen=True)
class SideTable:
    """A side table's sort columns and the column renames applied on read."""

    order: tuple[str, ...]
    renames: Mapping[str, str] = field(default_factory=dict)


SIDE_TABLES = {
    DEFAULT_PROFILE.name: {
        "design_xref": SideTable(("client_design_code", "house_design_code"))
    },
    SECOND_CLIENT.name: {
        "client_designs": SideTable(("dsg_id",), {"old_sku_no": "sku"}),
        "stock_buffers": SideTable(("bifurcation",)),
    },
}


def read_side_tables(
    read_table: Callable[[str], DataFrame], client: str
) -> dict[str, DataFrame]:
    """Return a client's side tables by name, with all their columns and a `position` row number.

    The remaining columns break ties in the sort order, so positions are deterministic across
    runs. The result is empty for a client without side tables.
    """
    tables = {}
    for name, side_table in SIDE_TABLES.get(client, {}).items():
        df = read_table(name)
        require_columns(**{name: (df, side_table.order)})
        sort_cols = list(dict.fromkeys([*side_table.order, *df.columns]))
        numbered_df = number_rows(df, [], sort_cols, "position")
        tables[name] = numbered_df.withColumnsRenamed(dict(side_table.renames))
    return tables
