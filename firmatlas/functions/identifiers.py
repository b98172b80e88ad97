"""Validate establishment ids, and detect and mask personal tax ids."""

import re
from collections.abc import Callable

from firmatlas.functions.expressions import literal, matches

# Weights of the two mod-11 check digits of an establishment id and of a personal id.
SITE_ID_WEIGHTS = (
    (5, 4, 3, 2, 9, 8, 7, 6, 5, 4, 3, 2),
    (6, 5, 4, 3, 2, 9, 8, 7, 6, 5, 4, 3, 2),
)
PERSON_ID_WEIGHTS = ((10, 9, 8, 7, 6, 5, 4, 3, 2), (11, 10, 9, 8, 7, 6, 5, 4, 3, 2))

SITE_ID_FORMAT = r"^[0-9A-Z]{14}\z"
PERSON_ID_MASK = "***.***.***-**"
# Exactly 11 digits. The pattern starts with a digit rather than the lookbehind, so non-digits are skipped quickly.
PERSON_ID_PATTERN = "[0-9](?<![0-9]{2})[0-9]{10}(?![0-9])"

# Ids formatted with optional separators: eight or more digits, or 12 characters followed by two digits.
SEPARATED_DIGITS = r"[0-9](?:[./\s-]*+[0-9]){7}"
SEPARATED_SITE_ID = (
    r"(?<![0-9A-Z./-])[./-]*+(?:[0-9A-Z][./-]*+){12}(?:[0-9][./-]*+){2}(?![0-9A-Z])"
)

# Column name substrings that indicate contact data.
CONTACT_COLUMN_PATTERN = re.compile("email|e_mail|tel|ddd|fax|contato", re.IGNORECASE)


def pack_id_half(site_id: str, half: int) -> str:
    """Pack the first (0) or second (1) seven bytes of an id into a bigint, so individual bytes are cheap to extract."""
    return f"bigint(conv(hex(substr(binary({site_id}), {1 + 7 * half}, 7)), 16, 10))"


def site_id_error(site_id: str, packed_halves: tuple[str, str]) -> str:
    """Validate an id using its packed halves. Return 'format' or 'digits' if invalid, and null if valid or missing."""

    def char_code_at(index: int) -> str:
        return f"(shiftright({packed_halves[index // 7]}, {8 * (6 - index % 7)}) & 255)"

    return (
        f"CASE WHEN NOT {matches(site_id, SITE_ID_FORMAT)} THEN 'format' "
        f"WHEN NOT {_has_valid_check_digits(char_code_at, SITE_ID_WEIGHTS)} THEN 'digits' END"
    )


def has_person_id_candidate(text: str) -> str:
    return matches(text, PERSON_ID_PATTERN)


def extract_person_id_candidates(text: str) -> str:
    return f"regexp_extract_all({text}, {literal(PERSON_ID_PATTERN)}, 0)"


def count_valid_person_ids(text: str) -> str:
    """Count the 11-digit sequences in the text that have valid personal id check digits."""
    is_valid = _has_valid_check_digits(
        lambda index: f"ascii(substr(run, {index + 1}, 1))", PERSON_ID_WEIGHTS
    )
    return f"size(filter({extract_person_id_candidates(text)}, run -> {is_valid}))"


def masked(text: str) -> str:
    """Mask every 11-digit sequence, valid or not, because a mistyped id can still identify a person."""
    return f"regexp_replace({text}, {literal(PERSON_ID_PATTERN)}, '{PERSON_ID_MASK}')"


def looks_like_id(text: str) -> str:
    """Check whether the text could be a personal or company id. Short values skip regex matching."""
    return (
        f"(octet_length({text}) >= 8 AND {matches(text, SEPARATED_DIGITS)} "
        f"OR octet_length({text}) >= 14 AND {matches(f'upper({text})', SEPARATED_SITE_ID)})"
    )


def is_contact_column(name: str) -> bool:
    return CONTACT_COLUMN_PATTERN.search(name) is not None


def _has_valid_check_digits(
    char_code_at: Callable[[int], str], weight_sets: tuple[tuple[int, ...], ...]
) -> str:
    """Validate the check digit that follows each weighted prefix. A character's value is its ASCII code minus 48."""

    def check_digit_matches(weights: tuple[int, ...]) -> str:
        weighted_sum = " + ".join(
            f"{weight} * {char_code_at(index)}" for index, weight in enumerate(weights)
        )
        return f"({weighted_sum} - {48 * sum(weights)}) * 10 % 11 % 10 = {char_code_at(len(weights))} - 48"

    return f"({' AND '.join(map(check_digit_matches, weight_sets))})"
