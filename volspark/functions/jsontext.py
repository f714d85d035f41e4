"""Strict JSON parsing against a declared schema."""

NESTED_KEY_SEPARATOR = "__"

_STRICT_JSON_OPTIONS = (
    "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false',"
    " 'columnNameOfCorruptRecord', 'rejected')"
)


def parse_strict_json(text: str, data_type: str) -> str:
    """Parse ``text`` as ``data_type``. Return null unless all of it is valid JSON of that type.

    On its own, ``from_json`` returns partial results on error and ignores anything after the first
    value. Wrapping the input in an envelope makes truncation or trailing content invalidate the
    whole record. The envelope's two keys are derived from the input's digest, so the input cannot
    close the envelope and inject another.
    """
    envelope = (
        f"""concat('{{"parts":{{"', seal, '":[', {text}, '],"/', seal, '":[]}}}}')"""
    )
    schema = f"parts map<string, array<{data_type}>>, rejected string"
    is_valid = (
        "parsed.rejected IS NULL AND map_keys(parsed.parts) = array(seal, concat('/', seal))"
        " AND size(parsed.parts[seal]) = 1"
    )
    parsed_value = (
        f"transform(array(from_json({envelope}, '{schema}', {_STRICT_JSON_OPTIONS})),"
        f" parsed -> if({is_valid}, parsed.parts[seal][0], NULL))[0]"
    )
    return f"transform(array(md5({text})), seal -> {parsed_value})[0]"


def parse_parameter_map(text: str) -> str:
    """Parse a JSON object of parameters into a map, excluding nested estimator parameters.

    Invalid JSON yields an empty map. For duplicate keys, the last value is kept.
    """
    entries = (
        f"map_entries(coalesce({parse_strict_json(text, 'map<string,string>')}, map()))"
    )
    is_top_level = f"NOT contains(entry.key, '{NESTED_KEY_SEPARATOR}')"
    is_last = "NOT array_contains(slice(entries.key, at + 2, size(entries)), entry.key)"
    return (
        f"map_from_entries(transform(array({entries}),"
        f" entries -> filter(entries, (entry, at) -> {is_top_level} AND {is_last}))[0])"
    )
