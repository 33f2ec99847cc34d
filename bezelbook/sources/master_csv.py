"""Read manually maintained CSV master data by header name, preserving file order."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bezelbook.errors import MissingColumnsError
from bezelbook.files import SharedPath
from bezelbook.functions.numbers import WEIGHT, to_number
from bezelbook.functions.text import null_if_empty
from bezelbook.operators.columns import missing_columns
from bezelbook.operators.ordering import number_rows_across_slices

# RFC 4180: quotes are doubled, and a quoted value may span lines.
CSV_DIALECT = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "multiLine": True,
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


@dataclass(frozen=True)
class CsvColumn:
    """A column's accepted headers, in order of preference, and its data type."""

    headers: tuple[str, ...]
    type: str = "string"

    def parse(self, cell: Column) -> Column:
        """Cast a cell to the column type, or null if invalid. Integers may be written as '24.0'."""
        if self.type != "bigint":
            return cell.try_cast(self.type)
        number = to_number(cell)
        return F.coalesce(
            cell.try_cast("bigint"), F.when(number % 1 == 0, number.cast("bigint"))
        )


STYLE_MASTER_COLUMNS = {
    "style_code": CsvColumn(("StyleCode",)),
    "sku_no": CsvColumn(("Client Style No", "SKUNo")),
    "party_name": CsvColumn(("PartyName",)),
    "main_group": CsvColumn(("MainGroupPrdctCtg",)),
    "sub_group": CsvColumn(("SubGroupPrdctCtg",)),
    "diamond_wt": CsvColumn(("DiamondWt",), WEIGHT),
    "diamond_pcs": CsvColumn(("DiamondPcs",), "bigint"),
    "gross_wt": CsvColumn(("GrossWt", "Gross Wt"), WEIGHT),
    "remark": CsvColumn(("Remark", "BaseCollectionName")),
}
XREF_HEADERS = ("ClientDesignCode", "HouseDesignCode")

_FILE_COLUMN = "_file"


def read_style_master(spark: SparkSession, path: str | None) -> DataFrame | None:
    """Read the style master and add `master_pos`. Return None if the file does not exist."""
    return read_in_file_order(spark, path, STYLE_MASTER_COLUMNS, "master_pos")


def read_design_xref(
    spark: SparkSession, path: str | None, headers: tuple[str, str] = XREF_HEADERS
) -> DataFrame | None:
    """Read the design cross-reference and add `xref_pos`. Return None if the file does not exist.

    `headers` names the client's item code column and the manufacturer's style code column.
    """
    header_map = dict(zip(("client_design_code", "house_design_code"), headers))
    columns = {name: CsvColumn((header,)) for name, header in header_map.items()}
    xref_df = read_in_file_order(spark, path, columns, "xref_pos")
    if xref_df is not None and (missing := missing_columns(xref_df, header_map)):
        raise MissingColumnsError({path: [header_map[name] for name in missing]})
    return xref_df


def read_in_file_order(
    spark: SparkSession,
    path: str | None,
    columns: Mapping[str, CsvColumn],
    position_col: str,
) -> DataFrame | None:
    """Read the `columns` present in the file and add a 1-based row number as `position_col`.

    Multiline values make a file unsplittable, so a large table should be a folder of files with
    the same header. These are read in parallel and numbered in file name order.
    Empty strings become null, and NUL characters are dropped.
    """
    if not path or not SharedPath(spark, path).exists():
        return None
    raw_df = _read_text_cells(spark, path)
    typed_cols = []
    for name, column in columns.items():
        header = next(
            (header for header in column.headers if header in raw_df.columns), None
        )
        if header is not None:
            typed_cols.append(column.parse(raw_df[f"`{header}`"]).alias(name))
    return number_rows_across_slices(
        raw_df.select(*typed_cols, _FILE_COLUMN), [], F.col(_FILE_COLUMN), position_col
    ).drop(_FILE_COLUMN)


def _read_text_cells(spark: SparkSession, path: str) -> DataFrame:
    """Read all columns as strings and add each record's source file path.

    When the parser auto-detects CRLF line endings, it also converts those inside quotes to LF. CRLF
    files are therefore split on LF, and the trailing CR is stripped from the affected cell.
    """
    reader = spark.read.options(**CSV_DIALECT, enforceSchema=False)
    file_col = F.col("_metadata.file_path").alias(_FILE_COLUMN)
    crlf_check = (
        spark.read.text(path, lineSep="\n")
        .select(F.col("value").endswith("\r"))
        .first()
    )
    if not (crlf_check and crlf_check[0]):
        return reader.csv(path).select("*", file_col)

    raw_df = reader.csv(path, lineSep="\n")
    cells = {name.removesuffix("\r"): raw_df[f"`{name}`"] for name in raw_df.columns}
    is_blank_line = F.concat_ws("", *cells.values()).eqNullSafe(raw_df[0]) & (
        raw_df[0] == "\r"
    )
    trimmed_cols = [
        null_if_empty(F.regexp_replace(cell, r"\r\z", "")) for cell in cells.values()
    ]
    return (
        raw_df.filter(~is_blank_line)
        .select(*trimmed_cols, file_col)
        .toDF(*cells, _FILE_COLUMN)
    )
