"""Run options and master data for the conversion and merge jobs."""

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from bezelbook.clients import DEFAULT_PROFILE, ClientProfile
from bezelbook.errors import EmptyMasterError
from bezelbook.operators.masters import (
    MasterDatabase,
    build_client_master,
    rank_xref_entries,
)
from bezelbook.operators.validation import (
    CATEGORY_COLUMNS,
    DIAMOND_COLUMNS,
    SET_COLUMNS,
)
from bezelbook.schemas import OWN_ENTRY_HEADERS
from bezelbook.sources import master_csv
from bezelbook.staging import stage


@dataclass(frozen=True)
class Options:
    """Configuration for a single run.

    Attributes:
        run_date: The date used in sheet names. Passed explicitly rather than read from the system
            clock, so that reruns are deterministic.
        profile: Client-specific settings.
        output_name: Name for the output workbooks, overriding the one derived from the input.
        split_sets: Whether a conversion exports each component of a set as a separate row.
        by_line: Whether a merge deduplicates stone rows to one row per order line.
        computed_remarks: Whether to export a computed remark per row instead of the standard note.
        own_entry_columns: Whether source columns that no rule populates, such as 'SrNo' or
            'OrderQty', are passed through to the export unchanged.
        refreshable: Whether a conversion also persists its units, so that it can be refreshed
            after a master changes without rereading the books.
    """

    run_date: date
    profile: ClientProfile = DEFAULT_PROFILE
    output_name: str | None = None
    split_sets: bool = False
    by_line: bool = False
    computed_remarks: bool = False
    own_entry_columns: bool = False
    refreshable: bool = False

    @property
    def extra_headers(self) -> Mapping[str, str]:
        """The columns to read from workbooks in addition to those the rules require."""
        return OWN_ENTRY_HEADERS if self.own_entry_columns else {}


@dataclass(frozen=True)
class Masters:
    """The style master and the cross-reference. Steps that depend on a missing one are skipped."""

    styles: DataFrame | None = None
    xref: DataFrame | None = None

    @classmethod
    def from_csv(
        cls,
        spark: SparkSession,
        styles_path: str | None,
        xref_path: str | None,
        xref_headers: tuple[str, str] = master_csv.XREF_HEADERS,
    ) -> "Masters":
        """Load the masters from CSV, skipping any file that does not exist."""
        return cls(
            master_csv.read_style_master(spark, styles_path),
            master_csv.read_design_xref(spark, xref_path, xref_headers),
        )

    @classmethod
    def from_database(
        cls, database: MasterDatabase, xref: DataFrame, client: str
    ) -> "Masters":
        """Build the client's masters from the database tables.

        Raises EmptyMasterError if the style master has no rows for the client.
        """
        required_cols = dict.fromkeys(
            [*DIAMOND_COLUMNS, *CATEGORY_COLUMNS, *SET_COLUMNS]
        )
        styles = stage(build_client_master(database, client).select(*required_cols))
        if styles.isEmpty():
            raise EmptyMasterError(
                f"the style master has no rows for client {client!r}"
            )
        return cls(styles, rank_xref_entries(xref))
