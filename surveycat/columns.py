"""Column names shared by the catalog operators."""

# The text columns of a catalog row besides its name, in stored order.
BASE_TEXT_COLUMNS = [
    "question_text_en",
    "question_text_de",
    "responses_en",
    "responses_de",
    "constructed_vars",
    "ref_variables",
    "generic_label_de",
    "generic_label_en",
    "cycle",
    "soft_trend_explanation",
    "trend",
    "trend_var",
]
# Together with ``variable`` these are the base columns of a catalog row.
BASE_COLUMNS = ["variable"] + BASE_TEXT_COLUMNS

# A stored catalog also keeps ``none``, its availability flag ('YES' means the
# variable holds data).  Cell corrections may name any stored text column
# other than the name itself.
CATALOG_COLUMNS = BASE_COLUMNS + ["none"]
EDITABLE_COLUMNS = BASE_TEXT_COLUMNS + ["none"]

# Columns searched by a catalog search, each tested on its own.
SEARCH_COLUMNS = [
    "variable",
    "question_text_en",
    "question_text_de",
    "responses_en",
    "responses_de",
    "generic_label_en",
    "generic_label_de",
    "trend_var",
]

# Separator used when answer options or routing fragments are joined.
SEP = " | "

CYCLE_1 = "Cycle 1"
CYCLE_2 = "Cycle 2"
BOTH = "both"

PAGE_SIZE = 7
