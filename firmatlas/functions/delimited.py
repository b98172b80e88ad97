"""Strict parsing of delimited text.

Spark's CSV parser repairs malformed input, such as text after a closing quote, and changes line
breaks inside quotes. Ingestion must be lossless and detect corrupt records, so records are parsed
with string functions. A field is either quoted, with inner quotes escaped by doubling, or unquoted
and read verbatim.
"""

from firmatlas.functions.expressions import literal, matches

QUOTED_CONTENT = '[^"]*+(?:""[^"]*+)*+'
QUOTED_FIELD = f'"{QUOTED_CONTENT}"'
PLAIN_FIELD = '"[^"]*+"'

UNIT_SEPARATOR = "\x1f"
# Sentinel characters that cannot occur in text decoded from ISO-8859-1.
QUOTED_FROM, FIELD_END = "\u0100", "\u0101"


def record_pattern(separator: str) -> str:
    """Build a regex matching any record, well-formed or not, up to the first line ending outside quotes."""
    field = rf'(?:{QUOTED_FIELD}|(?!"))(?:[^{separator}\r\n]++|\r(?!\n))*+'
    return f"{field}(?:{separator}{field})*+"


def split_records(text: str, separator: str) -> str:
    """Split text into records without line endings. An unterminated quote makes the remaining text one record."""
    plain_record = f"{PLAIN_FIELD}(?:{separator}{PLAIN_FIELD})*+"
    pattern = (
        rf"(?s)\G(?!\z)({plain_record}|{record_pattern(separator)}|.+)(?:\r?\n|\z)"
    )
    return f"regexp_extract_all({text}, {literal(pattern)}, 1)"


def split_fields(record: str, separator: str) -> str:
    """Split a record into fields, null where empty. Return null for an unclosed quote or text after a closing quote."""
    terminated = f"concat({record}, '{separator}')"
    field = _field_pattern(separator)
    raw_fields = (
        f"regexp_extract_all({terminated}, {literal(rf'\G({field}){separator}')}, 1)"
    )
    unquoted = """if(startswith(field, '"'), replace(substr(field, 2, length(field) - 2), '""', '"'), field)"""
    return f"CASE WHEN {_is_well_formed(terminated, separator)} THEN transform({raw_fields}, field -> nullif({unquoted}, '')) END"


def mark_field_boundaries(record: str, separator: str) -> str:
    """Replace the quotes and separator at each quoted field boundary with a single ``UNIT_SEPARATOR``."""
    return f"""replace(concat('"{separator}', {record}, '{separator}"'), '"{separator}"', '{UNIT_SEPARATOR}')"""


def split_padded_fields(record: str, marked_record: str, separator: str) -> str:
    """Split ISO-8859-1 text like ``split_fields``, but add a padding element at each end and leave empty fields empty.

    Nearly all records have no quotes left after ``mark_field_boundaries`` and are split on the markers. The rest are
    rewritten with regexes. Neither path uses a lambda, which would disable whole-stage codegen for the projection.
    """
    is_plain = f"""NOT contains({marked_record}, '"') AND NOT contains({record}, '{UNIT_SEPARATOR}')"""
    terminated = f"concat({record}, '{separator}')"
    field = rf'\G(?:"({QUOTED_CONTENT})"|([^{separator}]*+)){separator}'
    unquoted = f"regexp_replace({terminated}, {literal(field)}, '$2{QUOTED_FROM}$1{FIELD_END}')"
    # A match starts at quoted text or continues the previous match, so quotes in unquoted fields are not unescaped.
    escaped_quote = rf'((?:{QUOTED_FROM}|\G(?!\A))[^"{FIELD_END}]*+")"'
    unescaped = f"replace(regexp_replace({unquoted}, {literal(escaped_quote)}, '$1'), '{QUOTED_FROM}')"
    return (
        f"CASE WHEN {is_plain} THEN split({marked_record}, '{UNIT_SEPARATOR}') "
        f"WHEN {_is_well_formed(terminated, separator)} THEN split(concat('{FIELD_END}', {unescaped}), '{FIELD_END}') END"
    )


def _field_pattern(separator: str) -> str:
    return f'{QUOTED_FIELD}|(?!")[^{separator}]*+'


def _is_well_formed(terminated_record: str, separator: str) -> str:
    return matches(
        terminated_record, rf"^(?:(?:{_field_pattern(separator)}){separator})++\z"
    )
