"""DuckDB reference SQL for testing query results against a second engine.

Each ``.sql`` file in this package is a single SELECT over the source tables. It may select from
another file by name, and may use the ``@`` macros below to parse raw text.
"""

import re
from functools import cache
from pathlib import Path

_CLEAN = "nullif(trim({0}, ' ' || chr(160)), '')"
SQL_MACROS = {
    "clean": _CLEAN,
    "code": f"(repeat('0', greatest({{1}} - length({_CLEAN}), 0)) || {_CLEAN})",
    "int": f"try_cast(regexp_extract({_CLEAN}, '^-?[0-9]+$') AS {{1}})",
    "number": rf"try_cast(regexp_extract({_CLEAN}, '^-?[0-9]+(\.[0-9]+)?$') AS {{1}})",
    "money": f"try_cast(replace(regexp_extract({_CLEAN}, '^-?[0-9]+([,.][0-9]+)?$'), ',', '.') AS DECIMAL(18,2))",
    "date": (
        f"CASE WHEN regexp_full_match({_CLEAN}, '[0-9]{{{{8}}}}') AND {_CLEAN} >= '0001' "
        f"THEN try_strptime({_CLEAN}, '%Y%m%d')::DATE END"
    ),
    "ratio": "(({0})::DOUBLE / nullif({1}, 0)::DOUBLE)",
    "rounded_ratio": (
        "(sign({0}) * sign({1}) * floor((2e{2} * abs({0}) + abs({1})) / nullif(2e0 * abs({1}), 0)) / 1e{2} + 0e0)"
    ),
    "masked": (
        "array_to_string(list_transform(regexp_extract_all({0}, '[0-9]+|[^0-9]+'), "
        "lambda piece: if(regexp_full_match(piece, '[0-9]{{11}}'), '***.***.***-**', piece)), '')"
    ),
    "count": "(count(*) FILTER (WHERE {0}))",
}

_MACRO_PATTERN = re.compile(r"@(\w+)\(((?:[^()]|\([^()]*\))*)\)")
_ARGUMENT_SEPARATOR = re.compile(r",\s*(?![^()]*\))")
_TABLE_REFERENCE_PATTERN = re.compile(r"\b(?:FROM|JOIN)\s+(\w+)")


@cache
def statement_files() -> dict[str, Path]:
    return {path.stem: path for path in sorted(Path(__file__).parent.rglob("*.sql"))}


def statement(name: str) -> str:
    """Render the named SQL file as a standalone statement, with macros expanded and dependencies inlined as CTEs."""
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        sql = statement_files()[cte_name].read_text(encoding="utf-8")
        for dependency in _TABLE_REFERENCE_PATTERN.findall(sql):
            if dependency in statement_files() and dependency not in ctes:
                add_cte(dependency)
        ctes[cte_name] = _MACRO_PATTERN.sub(
            lambda match: SQL_MACROS[match[1]].format(
                *_ARGUMENT_SEPARATOR.split(match[2])
            ),
            sql,
        )

    add_cte(name)
    return (
        "WITH "
        + ",\n".join(f"{cte_name} AS (\n{sql})" for cte_name, sql in ctes.items())
        + f"\nSELECT * FROM {name}"
    )
