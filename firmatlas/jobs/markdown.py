"""Render small result sets as Markdown."""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame

MAX_DISPLAY_ROWS = 20


def table(headers: Sequence[str], rows: Iterable[Sequence]) -> str:
    def format_row(cells: Iterable) -> str:
        return "| " + " | ".join(map(_format_cell, cells)) + " |"

    return "\n".join(
        [
            format_row(headers),
            format_row("---" for _ in headers),
            *map(format_row, rows),
        ]
    )


def render_preview(sorted_df: DataFrame) -> str:
    """Render the first rows of a sorted DataFrame as a table, adding the total row count if truncated."""
    rows = sorted_df.take(MAX_DISPLAY_ROWS + 1)
    text = table(sorted_df.columns, rows[:MAX_DISPLAY_ROWS]) if rows else "None."
    return (
        text
        if len(rows) <= MAX_DISPLAY_ROWS
        else f"{text}\n\nThe first {MAX_DISPLAY_ROWS} of {sorted_df.count()} rows."
    )


def render_document(
    title: str, introduction: str, sections: Iterable[tuple[str, str]]
) -> str:
    return (
        "\n\n".join(
            [
                f"# {title}",
                introduction,
                *(f"## {heading}\n\n{body}" for heading, body in sections),
            ]
        )
        + "\n"
    )


def _format_cell(value: object) -> str:
    if value is None:
        return "–"
    text = f"{value:.6g}" if isinstance(value, float) else str(value)
    return (
        " ".join(text.split())
        .replace("\\", "\\\\")
        .replace("|", "\\|")
        .replace("<", "&lt;")
    )
