"""String normalization, and JSON serialization and parsing of raw fields."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    concat,
    from_json,
    get,
    json_array_length,
    lit,
    nullif,
    to_json,
    trim,
    upper,
    when,
)

_CORRUPT_RECORD_COLUMN = "_unreadable"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN,
}


def clean_text(text: Column) -> Column:
    """Trim leading and trailing spaces (but not tabs) and convert empty strings to null."""
    return nullif(trim(text), lit(""))


def clean_code(text: Column) -> Column:
    """Normalize a case-insensitive value by cleaning and uppercasing it."""
    return upper(clean_text(text))


def fields_to_json(fields: Column) -> Column:
    """Serialize a struct to compact JSON, preserving field order and omitting null fields."""
    return to_json(fields, {"ignoreNullFields": "true"})


def json_to_fields(json_text: Column, field_names: Iterable[str]) -> Column:
    """Parse the named fields of a JSON object into a struct of strings, or null if malformed."""
    schema = ", ".join(
        f"{name} string" for name in [*field_names, _CORRUPT_RECORD_COLUMN]
    )
    # from_json stops after the first value, so wrap the input in brackets to detect trailing text.
    is_single_value = json_array_length(concat(lit("["), json_text, lit("]"))) == 1
    # Filter a single-element array to validate the result without parsing the JSON again.
    valid_records = F.filter(
        array(from_json(json_text, schema, _STRICT_JSON_OPTIONS)),
        lambda record: record[_CORRUPT_RECORD_COLUMN].isNull(),
    )
    return when(is_single_value, get(valid_records, 0))
