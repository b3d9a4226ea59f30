"""Strict, typed access to JSON objects with an unknown schema.

By default, ``from_json`` doesn't distinguish ``"1"`` from ``1``, converts long numbers via a double
and ignores trailing content. To avoid this, values are type-tagged before parsing: strings get the
prefix ``s``, and numbers become strings with the prefix ``n``. ``parse_json_object`` returns a map
of these tagged values, and the accessors in this module decode them.
"""

from collections.abc import Sequence

from tradekeel.functions.literals import text, string_literals

_STRING_TAIL = r'(?:[^"\\]++|\\.)*+"?'
_NUMBER = r"-?(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][+-]?\d++)?+"
_ANY_STRING = text(rf'"({_STRING_TAIL})')
_NEXT_NUMBER_VALUE = text(rf'\G((?:"{_STRING_TAIL}|[^"\d-]++)*+)({_NUMBER})(?!\s*:)')
_STRICT_JSON_OPTIONS = (
    "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false')"
)
# The parser treats input that exceeds these limits as malformed.
_MAX_DEPTH, _MAX_KEY_LENGTH = 1000, 50_000


def parse_json_object(document: str) -> str:
    """Parse exactly one valid JSON object into a map of tagged values; null for other input."""
    tagged = f"""regexp_replace({document}, {_ANY_STRING}, '"s$1')"""
    tagged = f"""regexp_replace({tagged}, {_NEXT_NUMBER_VALUE}, '$1"n$2"')"""
    # The untagged sentinel is the second element only if the document is a single, complete value.
    values = f"""from_json(
        '[' || {tagged} || ',{{"end":""}}]', 'array<map<string,string>>', {_STRICT_JSON_OPTIONS}
    )"""
    return f"""transform(
        array({values}), pair -> if(get(pair, 1)['end'] = '', get(pair, 0), NULL)
    )[0]"""


def may_exceed_parser_limits(document: str) -> str:
    """Check whether a document could exceed Spark's JSON nesting depth or key length limits."""
    bracket_count = f"length({document}) - length(translate({document}, '[{{', ''))"
    return (
        f"({bracket_count} >= {_MAX_DEPTH} OR length({document}) >= {_MAX_KEY_LENGTH})"
    )


def _get_last_entry(members: str, key: str) -> str:
    matches = f"filter(map_entries({members}), entry -> entry.key = {text('s' + key)})"
    return f"try_element_at({matches}, -1)"


def has_member(members: str, key: str) -> str:
    """Check whether the object contains ``key``, even if its value is null."""
    return f"({_get_last_entry(members, key)} IS NOT NULL)"


def get_member(members: str, key: str) -> str:
    """Return the tagged value for ``key``, using the last occurrence of a duplicate key."""
    return f"{_get_last_entry(members, key)}.value"


def as_object(value: str) -> str:
    """Decode a tagged value as a map of its members, or null if it isn't an object."""
    return f"from_json({value}, 'map<string,string>')"


def as_string(value: str) -> str:
    """Decode a tagged value as a string, or null if it isn't a string."""
    return f"get(split({value}, '^s', 2), 1)"


def as_number(value: str) -> str:
    """Return a tagged number's original text, or null if the value isn't a number."""
    return f"get(split({value}, '^n', 2), 1)"


def equals_string_list(value: str, strings: Sequence[str]) -> str:
    """Check whether a tagged value equals the given list of strings."""
    expected = string_literals("s" + string for string in strings)
    return f"(from_json({value}, 'array<string>') <=> array({expected}))"


def to_json_object(members: dict[str, str]) -> str:
    """Serialize the named expressions as a JSON object, including null fields."""
    pairs = ", ".join(f"{text(name)}, {value}" for name, value in members.items())
    return f"to_json(named_struct({pairs}), map('ignoreNullFields', 'false'))"
