"""Parse raw strings into clean text, codes, numbers and dates.

Malformed input becomes null and never fails a job. Every cast is guarded by a format check, because
Spark's casts are more permissive than the source formats and are slow when they fail. Common values
take a fast path of simple comparisons; the rest fall back to a regex, which costs several times more.
"""

from collections.abc import Iterable

from firmatlas.functions.expressions import matches, is_in

NO_BREAK_SPACE = "\u00a0"
SPACES = " " + NO_BREAK_SPACE
DIGITS = "0123456789"
INTEGER = "-?[0-9]+"
NUMBER = r"-?0*[0-9]{1,308}(?:\.[0-9]+)?"

# Matches exactly the valid yyyyMMdd dates, to avoid running a parser that may fail on each row.
_MULTIPLE_OF_4 = "(?:0[48]|[2468][048]|[13579][26])"
_NON_LEAP_MONTH_DAY = "(?:0[1-9]|1[0-2])(?:0[1-9]|1[0-9]|2[0-8])|(?:0[13-9]|1[0-2])(?:29|30)|(?:0[13578]|1[02])31"
VALID_DATE_PATTERN = f"(?!0000)(?:[0-9]{{4}}(?:{_NON_LEAP_MONTH_DAY})|(?:[0-9][0-9]{_MULTIPLE_OF_4}|{_MULTIPLE_OF_4}00)0229)"

# Sentinel values the registry uses for a missing date.
NULL_DATE_VALUES = ("0", "00000000")

# Symbols in published statistics: an exact zero, a suppressed value, and two kinds of missing value.
ZERO_SYMBOL = "-"
SUPPRESSED_SYMBOL = "X"
STATISTIC_SYMBOLS = (ZERO_SYMBOL, SUPPRESSED_SYMBOL, "..", "...")


def trimmed(raw: str) -> str:
    """Trim regular and no-break spaces. Trimming a character set is slow, so it only runs where needed."""
    return f"if(contains({raw}, '{NO_BREAK_SPACE}'), btrim({raw}, '{SPACES}'), trim({raw}))"


def clean(raw: str) -> str:
    """Trim the text, returning null if it is blank."""
    return f"nullif({trimmed(raw)}, '')"


def code(raw: str, width: int) -> str:
    """Trim a code and left-pad it with zeros. Overlong codes are not truncated, so quality checks can detect them."""
    text = trimmed(raw)
    unpadded = f"btrim({raw}, '{SPACES}')"
    return f"CASE WHEN length({text}) >= {width} THEN {text} WHEN {unpadded} <> '' THEN lpad({unpadded}, {width}, '0') END"


def parse_code_array(raw: str, width: int) -> str:
    """Parse comma-separated codes, dropping blanks but keeping order and duplicates. Normalized input is only split."""
    is_normalized = matches(raw, rf"^[0-9]{{{width}}}(?:,[0-9]{{{width}}})*+\z")
    cleaned = (
        f"array_compact(transform(split({raw}, ','), entry -> {code('entry', width)}))"
    )
    return f"CASE WHEN {raw} IS NULL THEN array() WHEN {is_normalized} THEN split({raw}, ',') ELSE {cleaned} END"


def integer(raw: str, sql_type: str = "int", usual: Iterable[str] = ()) -> str:
    """Parse digits with an optional minus sign. Values in ``usual`` are known to be valid and skip the regex."""
    return _when_matches_format(
        raw,
        INTEGER,
        f"try_cast({_normalize_for_cast(raw)} AS {sql_type})",
        is_in(raw, usual),
    )


def number(raw: str, sql_type: str = "double") -> str:
    return _when_matches_format(
        raw, NUMBER, f"try_cast({_normalize_for_cast(raw)} AS {sql_type})"
    )


def money(raw: str) -> str:
    """Parse an amount with a decimal comma or point. Thousands separators are not supported."""
    amount = f"try_cast(replace({_normalize_for_cast(raw)}, ',', '.') AS decimal(18,2))"
    return _when_matches_format(raw, INTEGER + "(?:[,.][0-9]+)?", amount)


def date(raw: str) -> str:
    """Parse a yyyyMMdd date. The cast alone validates eight-byte values that start with 19 or 20 and end in a digit."""
    is_fast_path = f"octet_length({raw}) = 8 AND {raw} >= '19' AND {raw} < '21' AND contains('{DIGITS}', substr({raw}, 8))"
    is_regex_match = f"{raw} <> '{NULL_DATE_VALUES[1]}' AND {_matches_format(raw, VALID_DATE_PATTERN)}"
    return parse_yyyymmdd(
        f"CASE WHEN {is_fast_path} THEN {raw} WHEN {is_regex_match} THEN btrim({raw}, '{SPACES}') END"
    )


def parse_yyyymmdd(digits: str) -> str:
    """Convert eight yyyyMMdd digits to a date, or null if the date is invalid."""
    return f"try_cast(overlay(overlay({digits}, '-', 7, 0), '-', 5, 0) AS date)"


def flag(raw: str) -> str:
    """Map exactly 'S' to true, exactly 'N' to false and anything else to null."""
    return f"CASE {raw} WHEN 'S' THEN true WHEN 'N' THEN false END"


def statistic(value: str, sql_type: str) -> str:
    """Parse an already cleaned published statistic as a number. A suppressed value becomes null, never zero."""
    parse = integer if sql_type in ("int", "bigint") else number
    return f"if({value} = '{ZERO_SYMBOL}', cast(0 AS {sql_type}), {parse(value, sql_type)})"


def _when_matches_format(
    raw: str, pattern: str, result: str, is_fast_path: str = "false"
) -> str:
    return (
        f"CASE WHEN {is_fast_path} OR {_matches_format(raw, pattern)} THEN {result} END"
    )


def _matches_format(raw: str, pattern: str) -> str:
    return matches(raw, rf"^[{SPACES}]*{pattern}[{SPACES}]*\z")


def _normalize_for_cast(raw: str) -> str:
    """Remove no-break spaces. Casts already ignore regular leading and trailing spaces."""
    return f"replace({raw}, '{NO_BREAK_SPACE}')"
