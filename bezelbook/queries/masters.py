"""Queries that build, edit and audit the style masters and the cross-reference."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bezelbook.audits import masters, xref
from bezelbook.clients import DEFAULT_PROFILE
from bezelbook.operators import edits
from bezelbook.operators.masters import build_numbered_master
from bezelbook.plans.snapshot import side_table_records, store_side_tables
from bezelbook.plans.style_table import StyleTable
from bezelbook.queries.inputs import Inputs
from bezelbook.sources.side_tables import SIDE_TABLES
from bezelbook.staging import create_output_folder


def build_style_master(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the client's 36-column style master from the manufacturer's database tables."""
    return build_numbered_master(
        Inputs(spark, data_dir).master_database(), DEFAULT_PROFILE.name
    )


def read_client_side_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store each client's side tables in order, and return every stored row as JSON."""
    inputs, client_dfs = Inputs(spark, data_dir), []
    for client in SIDE_TABLES:
        output = create_output_folder(spark, "side-tables")
        store = store_side_tables(spark, inputs.__getitem__, client, output)
        client_dfs.append(
            side_table_records(store).select(F.lit(client).alias("client"), "*")
        )
    return reduce(DataFrame.union, client_dfs)


def apply_style_edits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the master's diamond values, merge the edit feed, and return the current styles."""
    inputs = Inputs(spark, data_dir)
    table = StyleTable.at(spark, create_output_folder(spark, "styles"))
    table.start_from(inputs["style_master"])
    table.merge(inputs["style_edits"])
    return table.current()


def style_weight_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each edited style's diamond value history with validity intervals (SCD Type 2)."""
    return edits.build_value_history(Inputs(spark, data_dir)["style_edits"])


def validate_as_of_receipt(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each non-set unit against its style's values as of receipt and its current ones."""
    inputs = Inputs(spark, data_dir)
    single_units = inputs.units().filter(F.col("merged_set") == 0)
    return edits.validate_as_of(
        single_units, inputs["style_master"], inputs["style_edits"]
    )


def style_master_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find styles with conflicting master rows, which make validation depend on row order."""
    return masters.find_conflicting_styles(Inputs(spark, data_dir)["style_master"])


def master_file_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find styles that the file master and the database master would validate differently."""
    inputs = Inputs(spark, data_dir)
    return masters.detect_master_drift(inputs["style_master"], inputs.database_master())


def master_broken_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find broken database references that drop a style from the master or blank its attributes."""
    return masters.find_broken_references(Inputs(spark, data_dir).master_database())


def design_xref_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit each item code's cross-reference entries and count the lines that depend on them."""
    inputs = Inputs(spark, data_dir)
    return xref.audit_entries(
        inputs["design_xref"], inputs["style_master"], inputs.lines()
    )


def propose_xref_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propose new cross-reference entries supported by matching lines in several books."""
    inputs = Inputs(spark, data_dir)
    return xref.propose_entries(
        inputs["design_xref"], inputs["style_master"], inputs.lines()
    )


def design_alias_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group in-house codes that the cross-reference links as aliases of the same design."""
    return xref.find_alias_groups(Inputs(spark, data_dir)["design_xref"])
