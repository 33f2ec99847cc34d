"""Lookup tables for client codes and the fixed text that the workshop expects."""

# Alloy and purity stamp, keyed by the first character of an item code.
METALS = {
    "2": "GA22",
    "3": "GA23",
    "4": "GA24(99.9)",
    "6": "GA24(99.5)",
    "7": "GA14",
    "8": "GA18",
    "9": "GA09",
    "A": "S925",
    "P": "PT95",
    "S": "S999",
    "W": "GAWHI18KT",
    "Y": "GAWHI14KT",
    "Z": "GAWHI9KT",
}
PURITIES = {
    "2": "22KT",
    "3": "23KT",
    "4": "24KT",
    "6": "24KT",
    "7": "14KT",
    "8": "18KT",
    "9": "9KT",
    "A": "S925",
    "P": "PT95",
    "S": "S999",
    "W": "GAWHI18KT",
    "Y": "GAWHI14KT",
    "Z": "GAWHI9KT",
}

# Metal colours (pink, yellow, white) by tone letter. Unlisted letters map to themselves.
TONES = {"R": "P", "U": "PY", "V": "YW", "X": "PW", "Z": "PYW"}

# Diamond grade and its stamp letter, keyed by the last two characters of an item code.
GRADES = {
    "BB": "VVS-EF",
    "BC": "VVS-GH",
    "BD": "VVS-IJ",
    "EC": "VS-GH",
    "ED": "VS-IJ",
    "HC": "SI-GH",
    "HD": "SI-JK",
}
GRADE_LETTERS = {
    "BB": "C",
    "BC": "D",
    "BD": "Z",
    "EC": "E",
    "ED": "X",
    "HC": "G",
    "HD": "F",
}
UNKNOWN_GRADE = "UNKNOWN"

# Workshop sizes by size code. Values match the order-entry system, including the trailing space.
RING_SIZES = {
    "A1": "04",
    "A2": "06",
    "A3": "07",
    "A4": "09",
    "A5": "10",
    "A6": "12",
    "A7": "13",
    "A8": "15",
    "A9": "17",
    "B1": "18",
    "B2": "20",
    "B3": "21",
    "B4": "23",
    "B5": "24",
    "B6": "26",
    "B7": "28",
    "B8": "29",
    "B9": "31",
    "C1": "32",
}
BRACELET_SIZES = {
    "A5": "6 INCH",
    "A6": "6.5 INCH ",
    "A7": "7 INCH",
    "A8": "FS",
    "A9": "8 INCH",
    "B1": "8.5 INCH",
    "B2": "9 INCH",
    "B3": "9.5",
    "B6": "2.4 OPN",
    "B8": "2.6 AANI",
    "B9": "2.7 AANI",
    "C1": "2.8 AANI",
    "E2": "2.2 OPN",
    "E3": "2.3 OPN",
    "E4": "2.4 OPN",
    "E5": "2.6 OPN",
}
BANGLE_SIZES = {
    "A8": "FS",
    "B6": "2.4 OPN",
    "B8": "2.6 AANI",
    "B9": "2.7 AANI",
    "C1": "2.8 AANI",
}
CHAIN_SIZES = {"A8": "16", "B1": "18", "B3": "20", "B5": "22"}

# Size lookup table for each article that has sizes.
SIZES_BY_ARTICLE = {
    "BAG": BANGLE_SIZES,
    "BAN": BRACELET_SIZES,
    "BLT": BRACELET_SIZES,
    "BNG": BANGLE_SIZES,
    "BRC": BRACELET_SIZES,
    "MSR": CHAIN_SIZES,
    "PDC": CHAIN_SIZES,
    "RNG": RING_SIZES,
}

# Earring variants that are not exported as a size.
UNSIZED_EARRING_VARIANTS = ("71", "76")

# Workshop text for each item code variant, and the articles that use it as a remark prefix.
FITTINGS = {
    "70": "70 (USE TAR)",
    "72": "72 (USE SOUTH SCREW)",
    "75": "75 (FULL BALI)",
    "A1": "Prefix_A1",
    "A2": "Prefix_A2",
    "B1": "QUANTITY FOR SINGLE BANGLE (MAKE SINGLE PCS)",
    "B2": "[QUANTITY FOR PAIR BANGLE, MAKE PAIR]",
}
FITTED_ARTICLES = ("ERG", "NSO", "NSP")
SINGLE_BANGLE = "B1"
BANGLE_PAIR = "B2"

# Labels for set components that are ordered individually, keyed by article code.
ARTICLE_WORDS = {
    "BLT": "BRACELET",
    "BNG": "BANGLE",
    "ERG": "EARRING",
    "NKL": "NECKLACE",
    "NLS": "NECKLACE",
    "PDC": "PENDANT",
    "PDT": "PENDANT",
    "RNG": "RING",
}

# Sub-categories of set components, spelled exactly as in the style master.
SET_SUB_GROUPS = (
    "ENS BRACELETE",
    "ENS EARRING",
    "ENS NECKLACE",
    "ENS PENDANT",
    "ENS RING",
    "ENS TANMANIYA EARRING",
    "ENS TANMANYA",
    "NECKLET EARRING",
    "NECKLET SET",
    "NLS EARRING",
    "NLS NECKLACE",
    "PDS EARRING",
    "PDS PENDANT",
    "SET ENS BANGLE",
    "SET ENS BRACELET",
    "SET ENS LADIES RING",
    "SET ENS MANG TIKKA",
    "SET ENS NECKLACE",
    "SET ENS NECKLACE EARRING",
    "SET ENS NECKLET",
    "SET ENS NOSEPIN",
    "SET ENS OVEL BANGLE (BRC)",
    "SET ENS PENDANT",
    "SET ENS PENDANT EARRING",
    "SET ENS TANMANYA",
    "SET ENS TANMANYA EARRING",
)

# Diamond note included in every exported row.
STANDARD_NOTE = "MAINTAIN DIA.WT- 0.03 CTS,DIA TOL (+ - 3%),"
