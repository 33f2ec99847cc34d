"""Test column expressions against hand-computed cases and Python reference implementations."""

import re
from datetime import date
from decimal import ROUND_HALF_UP, Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from bezelbook import codes
from bezelbook.functions import headers, instructions, item_code, metadata, naming, sets
from bezelbook.functions.dates import to_day
from bezelbook.functions.numbers import format_weight, round_weight, to_number
from bezelbook.functions.text import contains_ignore_case
from bezelbook.operators.batches import with_karat
from tests.support.frames import evaluate_rule, make_df

few_examples = settings(max_examples=15, deadline=None, database=None, derandomize=True)


def assert_rule_results(spark, rule, cases: dict) -> None:
    """Assert that the rule maps each input, a string or tuple of strings, to its expected value."""
    arguments = [case if isinstance(case, tuple) else (case,) for case in cases]
    assert dict(zip(cases, evaluate_rule(spark, rule, *zip(*arguments)))) == cases


def plain_number(cell: str) -> Decimal | None:
    if not re.fullmatch(r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *", cell):
        return None
    value = Decimal(cell)
    in_range = value.copy_abs() < Decimal("999999999999.9999995")
    return value.quantize(Decimal("0.000001"), ROUND_HALF_UP) if in_range else None


def test_to_number_parses_only_in_range_ascii_decimals(spark):
    numbers = [
        "2.0",
        "3.1E-02",
        " +.5 ",
        "5.",
        "0.0000005",
        "-0.0000005",
        "999999999999.9999994",
    ]
    extremes = [
        "0e99",
        "1e-400",
        "1e-9999999",
        "0" * 50 + "1",
        "0." + "3" * 60,
        "0.001e14",
    ]
    malformed = ["0,03", "2 pcs", "-", "", ".", "1e", "\t1", "1\n", "१२", "NaN", "1d"]
    too_large = ["1e12", "1e999999", "999999999999.9999995"]
    cells = [*numbers, *extremes, *malformed, *too_large]
    assert None not in map(plain_number, numbers + extremes)
    assert_rule_results(spark, to_number, {cell: plain_number(cell) for cell in cells})


@few_examples
@given(st.lists(st.text("0159.+-eE ", max_size=9), min_size=50))
def test_to_number_matches_python_reference(spark, cells):
    assert evaluate_rule(spark, to_number, cells) == [
        plain_number(cell) for cell in cells
    ]


def test_weights_round_half_even_and_trim_trailing_zeros(spark):
    cases = {
        "0.00005": "0.0",
        "0.00015": "0.0002",
        "0.03": "0.03",
        "20": "20.0",
        "-1.5": "-1.5",
    }
    assert_rule_results(
        spark, lambda cell: format_weight(round_weight(to_number(cell))), cases
    )


@few_examples
@given(st.lists(st.dates(date(1000, 1, 1)), min_size=10))
def test_to_day_parses_all_supported_formats(spark, days):
    formats = [
        "{0}",
        "{0} 23:59:59",
        " {0.day}-{0.month}-{0.year} ",
        "{0:%d/%m/%Y}",
        "{0:%d.%m.%Y}",
    ]
    formats.append("{0.day}-{0:%b-%Y}")
    assert_rule_results(
        spark, to_day, {fmt.format(day): day for day in days for fmt in formats}
    )


def test_to_day_returns_null_for_malformed_dates(spark):
    cells = [None, "TBD", "31-02-2025", "03/25/2025", "0-1-2025", "2025-03-09 24:00:00"]
    cells += ["1-1-25", "1/2-2025", "2025-3-9", "2025-03-09T10:00:00", "9-3-2025\n"]
    cells += ["1-Mai-2025", "9-March-2025"]
    assert_rule_results(spark, to_day, dict.fromkeys(cells))


def test_item_codes_decode_by_position(spark):
    def decode(item_id, article):
        decoders = [item_code.metal, item_code.tone, item_code.grade]
        return F.array(
            *[decoder(item_id) for decoder in decoders],
            item_code.item_size(item_id, article),
        )

    cases = {
        ("80000000001A600RBC", "RNG"): ["GA18", "P", "VVS-GH", "12"],
        ("70000000002A800YEC", "BLT"): ["GA14", "Y", "VS-GH", "FS"],
        ("70000000002A600YEC", "BRC"): ["GA14", "Y", "VS-GH", "6.5 INCH "],
        ("W0000000003ZZ72VHD", "ERG"): ["GAWHI18KT", "YW", "SI-JK", "72"],
        ("90000000004ZZ71XBB", "ERG"): ["GA09", "PW", "VVS-EF", ""],
        ("P0000000005ZZ00ZBD", "PDC"): ["PT95", "PYW", "VVS-IJ", " INCH"],
        ("P💎000000005B100ZBD", "PDC"): ["PT95", "PYW", "VVS-IJ", "18 INCH"],
        ("p0000000005A600rbd", None): [None, "r", "UNKNOWN", ""],
        ("Q1", "RNG"): [None, None, "UNKNOWN", ""],
    }
    assert_rule_results(spark, decode, cases)


def test_stamps_leave_unknown_parts_blank(spark):
    cases = {
        ("8BC", "piece"): "18KT, D-DIA.WT,CS.WT",
        ("WHD", "set"): "GAWHI18KT, F-SET DIA.WT, SET CS.WT",
        ("Q1", "piece"): ", -DIA.WT,CS.WT",
    }
    assert_rule_results(
        spark, lambda item_id, kind: instructions.stamp(item_id, kind == "set"), cases
    )


def test_karat_falls_back_from_cell_to_metal_to_item_id(spark):
    cases = {
        ("18 k", "7"): ["18KT", "cell"],
        ("GA09", "7"): ["09KT", "cell"],
        ("pt950", "7"): ["PT95", "cell"],
        ("22k", "7"): ["22K", "cell"],
        (" ", "7"): ["", "cell"],
        (None, "Z"): ["9KT", "metal"],
        ("", "S"): ["SILVER", "metal"],
        (None, "2x14k"): ["14KT", "item"],
        (None, "2"): ["", "none"],
        (None, None): ["", "none"],
    }
    rows = with_karat(make_df(spark, "kt string, item_id string", cases)).collect()
    assert {
        (row.kt, row.item_id): [row.karat, row.karat_source] for row in rows
    } == cases


def test_is_set_requires_keyword_and_delimited_styles(spark):
    cases = {
        ("SET", None, "A+B"): True,
        (None, "Rosette", "é &\t_"): True,
        ("SET", None, "A"): False,
        ("SET", None, "A && B"): False,
        ("SET", None, None): False,
        ("RNG", None, "A+B"): False,
    }
    assert_rule_results(spark, sets.is_set, cases)


def test_sets_split_only_on_plus_sign(spark):
    cases = {
        "ADT+BDT": ["ADT", "B"],
        "A + B": ["A ", " B"],
        "A & B": ["A & B"],
        "+DT": ["", ""],
    }
    assert_rule_results(spark, sets.components, cases)


def test_with_standard_note_is_idempotent(spark):
    note = codes.STANDARD_NOTE
    cases = {
        "": note,
        " ": f"  {note}",
        "rush": f"rush {note}",
        note.lower(): note.lower(),
    }
    assert_rule_results(spark, instructions.with_standard_note, cases)
    assert_rule_results(
        spark, instructions.with_standard_note, {text: text for text in cases.values()}
    )


def test_contains_ignore_case_matches_literally_and_handles_long_text(spark):
    cases = {
        "word " * 4000 + "É. (3%)": True,
        "é. (3%)": True,
        "éx 3%": False,
        None: False,
    }
    assert_rule_results(
        spark, lambda text: contains_ignore_case(text, "é. (3%)"), cases
    )


def test_header_score_ignores_case_and_one_double_space(spark):
    cases = {"\u00a0ITEM  ID\n|qty|Qty": 3, "item   id|item\tid|quantity": 0}
    assert_rule_results(
        spark, lambda row: headers.header_score(F.split(row, r"\|")), cases
    )


def test_canonical_name_resolves_aliases_and_is_idempotent(spark):
    cases = {
        "ext-item-id": "Ext Item Id",
        "SKU Number": "SKUNo",
        " Min\n Wt ": "Min Wt",
    }
    assert_rule_results(
        spark,
        headers.canonical_name,
        cases | {name: name for name in headers.HEADER_ALIASES},
    )


def test_metadata_must_be_a_single_strict_json_object(spark):
    # The malformed inputs are synthetic.
    malformed = [
        None,
        "",
        "[]",
        "7",
        "{'a': 1}",
        '{"a": NaN}',
        '{"a": 1,}',
        "{} {}",
        '{}, "b": {}',
    ]
    valid = ["{}", ' {"a": [1, {"b": null}], "a": 2}\n']
    assert_rule_results(
        spark,
        metadata.is_json_object,
        {text: text in valid for text in malformed + valid},
    )


def test_metadata_field_returns_last_top_level_value_if_string(spark):
    cases = {
        '{"a": "x", "a": "\\u00e9"}': "é",
        '{"a": "x", "a": 1}': None,
        '{"a": "x", "a": null}': None,
        '{"b": {"a": "x"}, "A": "x"}': None,
    }
    assert_rule_results(
        spark, lambda text: metadata.get_json_string_field(text, "a"), cases
    )


def test_tab_names_are_valid_unique_and_within_length_limit(spark):
    prefix = "N" * 29
    cases = {
        "A|B|A|A": ["A", "B", "A~2", "A~3"],
        "A~2|A|A": ["A~2", "A", "A~3"],
        "18/20|18:20|'[x]?*\\'": ["18_20", "18_20~2", "__x_____"],
        "|".join([f"{prefix}aa", f"{prefix}bb"] * 2): [
            prefix + suffix for suffix in ("aa", "bb", "~2", "~3")
        ],
    }
    assert_rule_results(
        spark, lambda names: naming.sanitize_tab_names(F.split(names, r"\|")), cases
    )


def test_output_file_uses_explicit_name_or_derives_it_from_input(spark):
    assert_rule_results(
        spark,
        naming.output_file,
        {"a.b.XLSX": "a.b_processed.xlsx", "a": "a_processed.xlsx"},
    )
    for output_name in ("out", "out.xlsx"):
        assert_rule_results(
            spark,
            lambda name: naming.output_file(name, output_name),
            {"a.xlsx": "out.xlsx"},
        )
