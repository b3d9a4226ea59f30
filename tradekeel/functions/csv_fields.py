"""CSV line parsing that, unlike ``from_csv``, distinguishes empty fields from missing ones.

A field that starts with a double quote is quoted up to its closing quote or the end of the line.
Within it, two consecutive quotes are an escaped quote. Any other quote is a literal character.
"""

from tradekeel.functions.literals import text

_QUOTED_PATTERN = r'"((?:[^"]++|"")*+)"?'
_FIELD_PATTERN = text(rf",((?:{_QUOTED_PATTERN})?[^,]*+)")
_QUOTED_PREFIX_PATTERN = text(rf"(?s){_QUOTED_PATTERN}(.*)")


def split_fields(line: str) -> str:
    """Split a line into fields, preserving quotes. Most lines have none and use a plain split."""
    return f"""if(
        contains({line}, '"'), regexp_extract_all(',' || {line}, {_FIELD_PATTERN}, 1), split({line}, ',')
    )"""


def unquote(field: str) -> str:
    """Unquote and unescape a field returned by ``split_fields``."""
    quoted, unquoted = (
        f"regexp_extract({field}, {_QUOTED_PREFIX_PATTERN}, {group})"
        for group in (1, 2)
    )
    return f"""if(startswith({field}, '"'), replace({quoted}, '""', '"') || {unquoted}, {field})"""


def parse_header(line: str) -> str:
    """Return the header's column names in order, or an empty array for an empty or null line."""
    return f"if({line} != '', transform({split_fields(line)}, name -> {unquote('name')}), array())"


def column_index(header: str, name: str) -> str:
    """Return the zero-based index of the last occurrence of ``name``, or null if it is missing."""
    position_from_end = f"array_position(reverse({header}), {text(name)})"
    return f"cast(size({header}) - nullif({position_from_end}, 0) AS int)"
