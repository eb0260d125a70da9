"""Strict JSON parsing for string columns."""

from linkwright.functions.expressions import let

_JSON_OPTIONS = """map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false',
                  'columnNameOfCorruptRecord', 'damage')"""


def parse_json_strict(column: str, data_type: str) -> str:
    """Parse the column as `data_type`, giving null unless it is exactly one JSON value of that type.

    Plain `from_json` returns partial results for truncated input and ignores anything after the first value.
    To detect both, the input is wrapped as the first entry of a two-entry object. The keys include the input's
    own hash, so it cannot forge them, and it is rejected unless parsing yields exactly those two keys.
    """
    first_key = "'first' || mark"
    last_key = "'last' || mark"
    wrapped = f"""'{{"entries":{{"' || {first_key} || '":' || {column} || ',"' || {last_key} || '":null}}}}'"""
    parsed = f"from_json({wrapped}, 'entries map<string, {data_type}>, damage string', {_JSON_OPTIONS})"
    is_valid = f"wrapper.damage IS NULL AND map_keys(wrapper.entries) = array({first_key}, {last_key})"
    value = let(
        "wrapper", parsed, f"if({is_valid}, map_values(wrapper.entries)[0], NULL)"
    )
    return let("mark", f"string(xxhash64({column}))", value)
