"""Display labels for status and size keys."""

from firmatlas.codes import SIZE_LABELS, STATUS_LABELS, UNKNOWN_LABEL
from firmatlas.functions.expressions import map_lookup


def status_label(status: str) -> str:
    return map_lookup(status, STATUS_LABELS, UNKNOWN_LABEL)


def size_label(size: str) -> str:
    return map_lookup(size, SIZE_LABELS, UNKNOWN_LABEL)
