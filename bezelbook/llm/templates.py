"""Convert texts to templates by replacing numbers, names, units and pronouns with typed slots."""

from collections.abc import Collection
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A template is an integer array: these codes for slots, and a 64-bit hash for each literal word.
NUMBER, NAME, UNIT, PRONOUN = range(4)

# Matches a run of letters, a number with its separators, or a unit symbol next to a number.
_TOKEN = (
    r"[\p{L}\p{M}]++"
    r"|\p{N}++(?:[.,]\p{N}++)*+"
    r"|[%°\p{Sc}](?:(?= ?[0-9])|(?<=[0-9].)|(?<=[0-9] .))"
)

# Spelled-out English numbers.
_NUMBER_WORDS = """
    zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen
    sixteen seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety
    hundred thousand million billion dozen
""".split()

# Units of length, mass, volume, time, speed, money and proportion.
_UNITS = """
    mm cm m km millimeter millimeters centimeter centimeters meter meters metre metres kilometer
    kilometers kilometre kilometres inch inches ft foot feet yard yards mile miles
    mg g kg gram grams kilogram kilograms oz ounce ounces lb lbs pound pounds ton tons
    ml l liter liters litre litres cup cups pint pints gallon gallons
    second seconds minute minutes hour hours day days week weeks month months year years
    mph kph
    $ € £ ¥ ₹ cent cents dollar dollars euro euros yen rupee rupees
    % percent ° degree degrees
""".split()

# Pronouns that can change when a person's name is substituted.
_PRONOUNS = "he him his himself she her hers herself".split()

# Common sentence-initial words that are not treated as names when capitalised.
_SENTENCE_STARTERS = """
    the an this that these those there it they we you each every all some
    what which who when where why how if then after before in on at for of to with and but
    is are was were do does did can will find given let suppose calculate compute
""".split()


def explode_template_windows(
    texts: DataFrame, size: int, extended_lengths: Collection[int] | None = None
) -> DataFrame:
    """Explode `text` into one row per sliding window of `size` tokens.

    A shorter text yields one window, and a text with no tokens yields none. `text` is replaced by
    its token count (`tokens`) and the window's `position`, lowercase `words`, `template` and `key`.
    The key is a hash of the template. If slots outnumber literal words, the template is too generic
    to distinguish texts, so the words are hashed instead.

    Those windows are also extended, forwards and backwards separately, until they have enough
    literal words to be keyed by template. `extended_lengths` restricts the extended windows to the
    given lengths; by default all are included.
    """
    passthrough_cols = [name for name in texts.columns if name != "text"]
    num_tokens = F.size("words")
    # Regular windows are indexed by position. Extended windows use negative indices into `spans`.
    window_indices = F.when(
        num_tokens > 0,
        F.sequence(-F.size("spans"), F.greatest(num_tokens - size, F.lit(0))),
    )
    span = F.when(F.col("number") < 0, F.element_at("spans", F.col("number")))
    position = F.col("position")
    length = F.col("length")
    symbols = [F.get("template", position + offset) for offset in range(size)]
    num_slots = reduce(
        add, [F.when(is_slot(symbol), 1).otherwise(0) for symbol in symbols]
    )
    words, template = (
        F.slice(name, position + 1, length) for name in ("words", "template")
    )
    key = (
        F.when(length > size, F.xxhash64(template))
        .when(2 * num_slots <= size, F.xxhash64(*symbols))
        .otherwise(F.xxhash64(words))
    )
    return (
        texts.withColumn("written", F.regexp_extract_all("text", F.lit(_TOKEN), 0))
        .withColumn("words", F.transform("written", lambda word: F.lower(word)))
        .withColumn("template", F.zip_with("written", "words", _template_symbol))
        .transform(_with_extended_spans, size, extended_lengths)
        .select(
            *passthrough_cols,
            "words",
            "template",
            "spans",
            F.explode(window_indices).alias("number"),
        )
        .withColumn("position", F.coalesce(span["position"], "number"))
        .withColumn("length", F.coalesce(span["length"], F.lit(size)))
        .select(
            *passthrough_cols,
            key.alias("key"),
            num_tokens.alias("tokens"),
            "position",
            words.alias("words"),
            template.alias("template"),
        )
    )


def is_slot(symbol: Column) -> Column:
    """Return whether a template symbol is a slot rather than a literal word."""
    return symbol.between(NUMBER, PRONOUN)


def _with_extended_spans(
    texts: DataFrame, size: int, lengths: Collection[int] | None
) -> DataFrame:
    """Add `spans`, the `position` and `length` of each extended window of `template`.

    Each span has the minimum number of literal words, with optional leading or trailing slots.
    """
    if lengths is not None and not lengths:
        return texts.withColumn(
            "spans", F.array().cast("array<struct<position:int,length:int>>")
        )
    min_literals = size - size // 2
    literal_positions = F.col("fixed")
    num_tokens = F.size("template")

    def make_span(first: Column, last: Column) -> Column:
        return F.struct(first.alias("position"), (last - first + 1).alias("length"))

    def build_spans_from(first: Column, literal_index: Column) -> Column:
        last = F.get(literal_positions, literal_index + min_literals - 1)
        min_start = F.coalesce(
            F.get(literal_positions, literal_index - 1) + 1, F.lit(0)
        )
        max_end = (
            F.coalesce(
                F.get(literal_positions, literal_index + min_literals), num_tokens
            )
            - 1
        )
        forward_spans = F.transform(
            F.sequence(min_start, first), lambda start: make_span(start, last)
        )
        ends = F.array_remove(F.sequence(last, max_end), last)
        spans = F.concat(
            forward_spans, F.transform(ends, lambda end: make_span(first, end))
        )
        needs_extension = last.isNotNull() & (max_end - min_start >= size)
        return F.when(needs_extension, F.filter(spans, has_allowed_length))

    def has_allowed_length(span: Column) -> Column:
        return (
            span["length"] > size if lengths is None else span["length"].isin(*lengths)
        )

    masked_positions = F.transform(
        "template", lambda symbol, position: F.when(~is_slot(symbol), position)
    )
    return texts.withColumn("fixed", F.array_compact(masked_positions)).withColumn(
        "spans",
        F.flatten(F.array_compact(F.transform(literal_positions, build_spans_from))),
    )


def _template_symbol(written: Column, word: Column) -> Column:
    starts_with_digit = (word < ":") & (word >= "0")
    is_capitalised = (
        (written != word) & (F.length(word) > 1) & (written != F.upper(written))
    )
    return (
        F.when(starts_with_digit | word.isin(_NUMBER_WORDS), NUMBER)
        .when(word.isin(_UNITS), UNIT)
        .when(word.isin(_PRONOUNS), PRONOUN)
        .when(is_capitalised & ~word.isin(_SENTENCE_STARTERS), NAME)
        .otherwise(F.xxhash64(word))
    )
