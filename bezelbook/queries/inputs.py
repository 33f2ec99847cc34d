"""Inputs and settings shared by the built-in queries."""

from datetime import date

from pyspark.sql import DataFrame

from bezelbook.clients import DEFAULT_PROFILE
from bezelbook.operators.lines import build_order_lines
from bezelbook.operators.masters import build_client_master
from bezelbook.operators.units import build_order_units, resolve_styles
from bezelbook.operators.validation import validate
from bezelbook.operators.versions import current_lines
from bezelbook.plans.options import Masters, Options
from bezelbook.sources.tables import Tables

RUN_DATE = date(2026, 1, 15)
OPTIONS = Options(RUN_DATE)


class Inputs(Tables):
    """A folder's source tables, plus common derived DataFrames built with the default profile."""

    def lines(self) -> DataFrame:
        return build_order_lines(self["order_rows"], optional_cells=False)

    def current_lines(self) -> DataFrame:
        return current_lines(self["uploads"], self["order_rows"])

    def units(self) -> DataFrame:
        return resolve_styles(build_order_units(self.lines()), self["design_xref"])

    def validated_units(self) -> DataFrame:
        return validate(
            build_order_units(self.lines()), self["style_master"], self["design_xref"]
        )

    def file_masters(self) -> Masters:
        return Masters(self["style_master"], self["design_xref"])

    def database_master(self) -> DataFrame:
        return build_client_master(self.master_database(), DEFAULT_PROFILE.name)
