"""Census record schema. String values retain the leading space from the source files."""

from __future__ import annotations

from pyspark.sql import Column

from modelmill.functions.categories import list_index
from modelmill.sources.csv_records import CsvSchema, Scalar

LABEL = "income_bracket"
# Census sampling weight, excluded from the features because it does not describe the individual.
UNUSED_COLUMN = "fnlwgt"

# Census column names and types, in file order.
CENSUS_COLUMNS = {
    "age": "long",
    "workclass": "string",
    "fnlwgt": "long",
    "education": "string",
    "education_num": "long",
    "marital_status": "string",
    "occupation": "string",
    "relationship": "string",
    "race": "string",
    "gender": "string",
    "capital_gain": "long",
    "capital_loss": "long",
    "hours_per_week": "long",
    "native_country": "string",
    "income_bracket": "string",
}
FEATURES = {
    name: dtype
    for name, dtype in CENSUS_COLUMNS.items()
    if name not in (LABEL, UNUSED_COLUMN)
}
NUMERIC_FEATURES = tuple(name for name, dtype in FEATURES.items() if dtype == "long")

CENSUS_CSV = CsvSchema(
    [
        Scalar(name, dtype, "" if dtype == "string" else 0)
        for name, dtype in CENSUS_COLUMNS.items()
    ]
)
# Numeric features may be fractional in JSON instances.
INSTANCE_TYPES = {
    name: "string" if dtype == "string" else "double"
    for name, dtype in FEATURES.items()
}

# Fixed vocabularies for the label and the indexed categorical features, in index order.
INCOME_BRACKETS = (" <=50K", " >50K")
VALUE_LISTS = {
    "gender": (" Female", " Male"),
    "race": (
        " Amer-Indian-Eskimo",
        " Asian-Pac-Islander",
        " Black",
        " Other",
        " White",
    ),
    "education": (
        " Bachelors",
        " HS-grad",
        " 11th",
        " Masters",
        " 9th",
        " Some-college",
        " Assoc-acdm",
        " Assoc-voc",
        " 7th-8th",
        " Doctorate",
        " Prof-school",
        " 5th-6th",
        " 10th",
        " 1st-4th",
        " Preschool",
        " 12th",
    ),
    "marital_status": (
        " Married-civ-spouse",
        " Divorced",
        " Married-spouse-absent",
        " Never-married",
        " Separated",
        " Married-AF-spouse",
        " Widowed",
    ),
    "relationship": (
        " Husband",
        " Not-in-family",
        " Wife",
        " Own-child",
        " Unmarried",
        " Other-relative",
    ),
    "workclass": (
        " Self-emp-not-inc",
        " Private",
        " State-gov",
        " Federal-gov",
        " Local-gov",
        " ?",
        " Self-emp-inc",
        " Without-pay",
        " Never-worked",
    ),
}
AGE_BOUNDARIES = (18, 25, 30, 35, 40, 45, 50, 55, 60, 65)


def label_index() -> Column:
    """Encode the income bracket as 0 or 1 by exact match, or -1 for any other value."""
    return list_index(LABEL, INCOME_BRACKETS)
