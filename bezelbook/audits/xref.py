"""Maintenance of the cross-reference from client item codes to manufacturer styles."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bezelbook.operators.graph import connected_components
from bezelbook.operators.joins import flag_matches, lookup, semi_join, unmatched


def audit_entries(xref: DataFrame, master: DataFrame, lines: DataFrame) -> DataFrame:
    """Return each item code's mapped style, mapping status and number of dependent lines."""
    entries = (
        xref.filter(F.col("client_design_code").isNotNull())
        .groupBy("client_design_code")
        .agg(
            F.count("*").alias("entries"),
            F.count_distinct("house_design_code").alias("targets"),
            F.min_by("house_design_code", "xref_pos").alias("chosen_code"),
        )
    )
    dependent_counts = (
        lines.filter(F.col("ext_item_id").isNull())
        .groupBy(F.col("item_id").alias("client_design_code"))
        .agg(F.count("*").alias("dependent_lines"))
    )
    styles = master.select(F.col("style_code").alias("chosen_code"))
    status = (
        F.when(F.col("chosen_code").isNull(), "no_target")
        .when(~F.col("known"), "unknown_target")
        .when(F.col("targets") > 1, "ambiguous")
        .otherwise("ok")
    )
    return (
        entries.join(dependent_counts, "client_design_code", "left")
        .transform(flag_matches, styles, ["chosen_code"], "known")
        .fillna(0, ["dependent_lines"])
        .select(*entries.columns, status.alias("status"), "dependent_lines")
    )


def propose_entries(
    xref: DataFrame, master: DataFrame, lines: DataFrame, min_books: int = 2
) -> DataFrame:
    """For each unmapped item code, propose the master style it appears with in the most books."""
    support = lines.groupBy("item_id", F.col("ext_item_id").alias("style_code")).agg(
        F.count_distinct("book_id").alias("support")
    )
    top_style = F.min_by("style_code", F.struct(-F.col("support"), "style_code"))
    proposals = (
        semi_join(support, master, ["style_code"])
        .groupBy("item_id")
        .agg(
            top_style.alias("house_design_code"),
            F.max("support").alias("books"),
            (F.count("*") - 1).alias("rival_styles"),
        )
        .filter(F.col("books") >= min_books)
    )
    existing_entries = xref.withColumnRenamed("client_design_code", "item_id")
    return unmatched(proposals, existing_entries, ["item_id"])


def find_alias_groups(xref: DataFrame) -> DataFrame:
    """Group house codes that are linked, directly or transitively, by shared client codes."""
    mappings = xref.select("client_design_code", "house_design_code").dropna()
    # Link each client code's house codes to the smallest one to avoid generating all pairs.
    roots = mappings.groupBy("client_design_code").agg(
        F.min("house_design_code").alias("node")
    )
    edges = lookup(mappings, roots, ["client_design_code"]).select(
        "house_design_code", "node"
    )
    components = connected_components(edges.distinct().toDF("a", "b"))
    client_code_counts = (
        lookup(roots, components, ["node"]).groupBy("component").count()
    )
    return lookup(components, client_code_counts, ["component"]).select(
        F.col("node").alias("house_design_code"),
        F.col("component").alias("group_code"),
        F.col("size").alias("house_codes"),
        F.col("count").alias("client_codes"),
    )
