"""Expressions for validating and normalising ids. Ids are always strings and are compared exactly."""

# Composite keys for application objects and CRM records. The id comes first because Spark sorts much faster
# when the leading column has high cardinality.
OBJECT_KEY = ["id", "model"]
RECORD_KEY = ["crm_id", "model"]

# Width of the identity table's id columns, in characters.
MAX_ID_LENGTH = 255

# An integer as reformatted by spreadsheets or type inference: space-padded, zero-padded or ending in ".0".
_NUMERIC_ID_PATTERN = r"\A *+(?:0(?=[0-9]))*+([0-9]++)(?:\.0)? *+\z"


def is_non_empty(column: str) -> str:
    """Check that the value is neither null nor empty. Whitespace and strings such as NA count as ordinary ids."""
    return f"({column} IS NOT NULL AND {column} != '')"


def is_too_long(column: str) -> str:
    return f"({column} IS NOT NULL AND length({column}) > {MAX_ID_LENGTH})"


def is_valid_id(column: str) -> str:
    """Check whether the value can be stored and matched as an application id."""
    return f"({is_non_empty(column)} AND length({column}) <= {MAX_ID_LENGTH})"


def enforce_max_length(column: str, max_length: int) -> str:
    """Enforce a VARCHAR length limit: longer values raise an error and are never truncated."""
    return f"if(length({column}) > {max_length}, raise_error('{column} exceeds VARCHAR({max_length})'), {column})"


def may_need_normalising(column: str) -> str:
    """Build a cheap pre-filter matching every numeric id that `normalise_numeric_id` would change."""
    return f"({column} LIKE ' %' OR {column} LIKE '% ' OR {column} LIKE '0%' OR {column} LIKE '%.0')"


def normalise_numeric_id(column: str) -> str:
    """Normalise integer ids of any length: `12.0`, ` 12` and `0012` become `12`. Other text becomes null."""
    return f"nullif(regexp_extract({column}, r'{_NUMERIC_ID_PATTERN}'), '')"
