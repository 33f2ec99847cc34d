"""Production instructions and remarks for the workshop."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from bezelbook import codes
from bezelbook.functions import item_code
from bezelbook.functions.numbers import format_weight
from bezelbook.functions.text import (
    decode,
    false_if_null,
    contains_ignore_case,
    null_if_empty,
    empty_if_null,
)


def certificate(item_id: Column) -> Column:
    """Build the certification and hallmarking instruction for a piece."""
    return F.concat(
        F.lit("IGI CERT-("),
        item_code.grade(item_id),
        F.lit("), HALLMARK (STAMPING ON BOTH PART)"),
    )


def pair_certificate_instruction(item_id: Column, category: Column) -> Column:
    """Return the certificate instruction suffix for a pair of bangles, otherwise ''."""
    is_pair = (item_code.variant(item_id) == codes.BANGLE_PAIR) & contains_ignore_case(
        category, "BANGLE"
    )
    return F.when(is_pair, " NEED CERTIFICATE OF PAIR").otherwise("")


def stamp(item_id: Column, whole_set: Column) -> Column:
    """Build the stamping instruction: purity, grade letter, and piece or whole-set weights."""
    return F.concat(
        item_code.purity(item_id),
        F.lit(", "),
        empty_if_null(item_code.grade_letter(item_id)),
        F.when(whole_set, "-SET DIA.WT, SET CS.WT").otherwise("-DIA.WT,CS.WT"),
    )


def weight_remark(dia_wt: Column, in_set: Column, tolerance_percent: str) -> Column:
    """Build the remark stating the target diamond weight and its tolerance."""
    return F.concat(
        F.when(in_set, "MAINTAIN SET DIA.WT- ").otherwise("MAINTAIN DIA.WT- "),
        format_weight(dia_wt),
        F.lit(f" CTS, DIA TOL (+ - {tolerance_percent}%)"),
    )


def fitting_remark(item_id: Column, article: Column) -> Column:
    """Return the fitting with a trailing space for earrings and nose pins, otherwise ''."""
    fitting = F.concat(empty_if_null(_fitting(item_id)), F.lit(" "))
    return F.when(article.isin(*codes.FITTED_ARTICLES), fitting).otherwise("")


def chain_remark(article: Column, sub_product: Column, category: Column) -> Column:
    """Repeat ' WITH CHAIN' for each chain rule the order matches, at least once for necklaces."""
    is_chain = false_if_null(article == "MSR")
    requires_chain = false_if_null(
        (article == "PDC") | sub_product.isin("PDC", "NECKLACE SET")
    )
    repeat_count = F.greatest(
        is_chain.cast("int") + requires_chain.cast("int"),
        contains_ignore_case(category, "NECKLACE").cast("int"),
    )
    return F.repeat(F.lit(" WITH CHAIN"), repeat_count)


def bangle_remark(item_id: Column, category: Column) -> Column:
    """Return a remark giving a bangle's quantity unit (singles or pairs), otherwise ''."""
    is_single_or_pair = item_code.variant(item_id).isin(
        codes.SINGLE_BANGLE, codes.BANGLE_PAIR
    )
    remark = F.concat(F.lit(" "), _fitting(item_id))
    return F.when(
        is_single_or_pair & contains_ignore_case(category, "BANGLE"), remark
    ).otherwise("")


def make_only_remark(article: Column, is_single_set_piece: Column) -> Column:
    """Return a 'MAKE ONLY' remark for a piece ordered without the rest of its set, otherwise ''."""
    remark = F.concat(F.lit(" MAKE ONLY "), decode(article, codes.ARTICLE_WORDS))
    return empty_if_null(F.when(is_single_set_piece, remark))


def coalesce_remarks(preferred: Column, fallback: Column) -> Column:
    """Return `preferred`, or `fallback` if it is null or empty. Never returns null."""
    return F.coalesce(null_if_empty(preferred), fallback, F.lit(""))


def with_standard_note(remark: Column) -> Column:
    """Append the standard diamond note unless the remark already contains it."""
    remark_with_note = F.concat_ws(
        " ", null_if_empty(remark), F.lit(codes.STANDARD_NOTE)
    )
    return F.when(contains_ignore_case(remark, codes.STANDARD_NOTE), remark).otherwise(
        remark_with_note
    )


def _fitting(item_id: Column) -> Column:
    return decode(item_code.variant(item_id), codes.FITTINGS)
