"""Audit a month against the business rules and write a report containing only aggregates."""

from collections.abc import Callable, Iterable
from functools import partial
from itertools import groupby

from pyspark.sql import DataFrame

from firmatlas import codes
from firmatlas.errors import CheckFailed
from firmatlas.functions.expressions import named
from firmatlas.functions.identifiers import looks_like_id
from firmatlas.jobs import markdown
from firmatlas.operators.employment import join_cells_with_active_sites
from firmatlas.operators.exploration import root_profiles
from firmatlas.operators.facts import with_as_of
from firmatlas.operators.flat import STRATUM
from firmatlas.operators.frames import union_by_name, with_stage_break
from firmatlas.operators.joins import attach, lookup
from firmatlas.operators.rules import (
    RULES,
    RULE_DESCRIPTIONS,
    ViolationObserver,
    Rule,
    RuleScope,
    rule_code,
    build_scorecard,
    count_rows_and_keys,
    count_violations,
    with_placeholder_rows,
    get_worst_breakdowns,
)
from firmatlas.operators.source_quality import with_id_error
from firmatlas.operators.staging import stage_code_list
from firmatlas.registry import Registry
from firmatlas.session import run_concurrently
from firmatlas.sources.storage import Location, Scratch, materialize

ALL_RULES = range(1, 31)

# Site and company columns read by the remaining rules. Names and IDs are placeholders so the mart query plans resolve.
SITE_AUDIT_COLUMNS = """
    month as_of root site_type status status_key is_active start_date status_date age
    town_key state activity_key class_code form_capitals has_form size_key in_mei
""".split() + ["'' AS site_id"]
COMPANY_AUDIT_COLUMNS = (
    "month",
    "root",
    "form_code",
    "size_code",
    "capital",
    "public_body",
    "'' AS legal_name",
)


def evaluate_rules(
    registry: Registry, rule_numbers: Iterable[int] = ALL_RULES
) -> DataFrame:
    """Count evaluated cases and violations per breakdown for the given rules."""
    return union_by_name(
        _count_violations(registry, rules)
        for rules in _group_rules_by_subject(rule_numbers)
    )


def audit_rules(registry: Registry, report_path: str) -> DataFrame:
    """Evaluate all rules, write the report as a new Markdown file, and return one row per rule."""

    def materialize_counts(materialized: Registry, rules: list[Rule]) -> DataFrame:
        # Secondary code arrays are large and read only once, so they are not materialized.
        source = (
            registry if rules[0].subject is RuleScope.SECONDARY_CODE else materialized
        )
        return materialize(
            with_placeholder_rows(_count_violations(source, rules), rules)
        )

    with Scratch(registry.spark) as scratch:
        materialized, observers = _materialize_subjects(registry, scratch)
        remaining = [
            rules
            for rules in _group_rules_by_subject(ALL_RULES)
            if not any(rules[0] in obs.rules for obs in observers)
        ]
        counts = run_concurrently(
            registry.spark,
            (partial(materialize_counts, materialized, rules) for rules in remaining),
        )
    results = union_by_name(
        [
            *counts,
            *(
                with_placeholder_rows(obs.results(registry.spark), obs.rules)
                for obs in observers
            ),
        ]
    )
    totals = build_scorecard(results)
    worst = (
        get_worst_breakdowns(results, markdown.MAX_DISPLAY_ROWS)
        .orderBy("rule", "rank")
        .drop("rank")
    )
    _, total_rows, worst_rows = run_concurrently(
        registry.spark,
        [partial(verify_results, results), totals.collect, worst.collect],
    )
    overview = markdown.table(
        [*totals.columns, "statement"],
        ([*row, RULE_DESCRIPTIONS[row.rule]] for row in sorted(total_rows)),
    )
    details = (
        (
            f"{code}: {RULE_DESCRIPTIONS[code]}",
            markdown.table(worst.columns[1:], (row[1:] for row in rows)),
        )
        for code, rows in groupby(worst_rows, lambda row: row.rule)
    )
    introduction = f"Month {registry.month}, as of {registry.as_of}. Violations are findings about the source."
    report = markdown.render_document(
        "Business rules", introduction, [("Totals", overview), *details]
    )
    Location(registry.spark, report_path).create_text(report)
    return totals


def verify_results(results: DataFrame) -> None:
    """Raise on invalid counts, a missing rule, or a breakdown label that would leak an ID into the report."""
    checks = results.agg(
        *named(
            present="collect_set(rule)",
            impossible="collect_set(rule) FILTER (WHERE (violations BETWEEN 0 AND evaluated) IS NOT TRUE)",
            revealing=f"collect_set(rule) FILTER (WHERE {looks_like_id('breakdown')})",
        )
    ).first()
    if checks.impossible:
        raise CheckFailed(
            f"violations are not between 0 and the cases evaluated in {sorted(checks.impossible)}"
        )
    if checks.revealing:
        raise CheckFailed(
            f"a breakdown label looks like a personal or company id in {sorted(checks.revealing)}"
        )
    if missing := sorted(set(map(rule_code, ALL_RULES)).difference(checks.present)):
        raise CheckFailed(f"there is no result for {', '.join(missing)}")


def _materialize_subjects(
    registry: Registry, scratch: Scratch
) -> tuple[Registry, list[ViolationObserver]]:
    """Clean, column-prune and materialize each large input once, counting site and root violations in the same pass."""

    def add_observer(*scopes: RuleScope) -> ViolationObserver:
        observers.append(
            ViolationObserver([rule for rule in RULES if rule.subject in scopes])
        )
        return observers[-1]

    observers: list[ViolationObserver] = []
    regime, companies = run_concurrently(
        registry.spark,
        [
            partial(scratch.store, registry.regime),
            lambda: scratch.store(
                registry.companies.selectExpr(*COMPANY_AUDIT_COLUMNS)
            ),
        ],
    )
    materialized = registry.reading(companies=companies, regime=regime)
    if not materialized.is_joined:
        sites = with_id_error(
            with_stage_break(
                _with_listed_code_flags(
                    materialized.facts(regime=True, form=True), materialized
                )
            )
        )
        sites = scratch.store(
            add_observer(RuleScope.SITE, RuleScope.SITE_IDENTITY)
            .on(sites)
            .selectExpr(*SITE_AUDIT_COLUMNS)
        )
        materialized = materialized.over(sites).reading(sites=sites)
    return (
        materialized.reading(
            root_profiles=scratch.store(
                add_observer(RuleScope.ROOT).on(root_profiles(materialized.sites))
            )
        ),
        observers,
    )


def _group_rules_by_subject(rule_numbers: Iterable[int]) -> list[list[Rule]]:
    requested = set(map(rule_code, rule_numbers))
    if unknown := sorted(requested.difference(RULE_DESCRIPTIONS)):
        raise ValueError(f"there is no rule {', '.join(unknown)}")
    groups = (
        [rule for rule in RULES if rule.subject is scope and rule.code in requested]
        for scope in SUBJECT_BUILDERS
    )
    return [rules for rules in groups if rules]


def _count_violations(registry: Registry, rules: list[Rule]) -> DataFrame:
    return count_violations(SUBJECT_BUILDERS[rules[0].subject](registry), rules)


def _flag_listed_codes(
    df: DataFrame, registry: Registry, code_list: str, column: str, flag_column: str
) -> DataFrame:
    valid_codes = registry.code_list(code_list).selectExpr(
        f"code AS {column}", "month", f"true AS {flag_column}"
    )
    return lookup(df, valid_codes, [column, "month"])


def _prepare_sites(registry: Registry) -> DataFrame:
    return _with_listed_code_flags(
        with_as_of(registry.sites, registry.as_of_by_month), registry
    )


def _with_listed_code_flags(sites: DataFrame, registry: Registry) -> DataFrame:
    sites = _flag_listed_codes(
        sites, registry, "cnaes", "primary_code", "activity_listed"
    )
    return _flag_listed_codes(sites, registry, "municipios", "town_code", "town_listed")


def _prepare_secondary_codes(registry: Registry) -> DataFrame:
    exploded_codes = (
        registry.sites.selectExpr(
            "*",
            "array_distinct(secondary_codes) <> secondary_codes AS list_has_repeats",
        )
        .selectExpr("*", "posexplode_outer(secondary_codes) AS (position, code)")
        .where("code IS NOT NULL")
    )
    return _flag_listed_codes(exploded_codes, registry, "cnaes", "code", "listed")


def _prepare_regime_rows(registry: Registry) -> DataFrame:
    companies = registry.companies.selectExpr(
        "root", "month", "form_code", "size_code", "true AS has_company"
    )
    joined = attach(registry.regime, [registry.root_profiles, companies])
    return with_as_of(joined, registry.as_of_by_month)


def _prepare_branches(registry: Registry) -> DataFrame:
    inactive_head_roots = registry.root_profiles.where(
        f"branches > 0 AND (closed_head_offices > 0 OR head_status <> {codes.ACTIVE})"
    )
    return attach(
        registry.sites.where(f"site_type = {codes.BRANCH}"), [inactive_head_roots]
    )


def _prepare_sectors(registry: Registry) -> DataFrame:
    directories = registry.directories
    pairs = join_cells_with_active_sites(
        registry.facts(regime=True),
        directories.employment_cells,
        directories.towns,
        "reports_units",
    )
    return lookup(
        pairs, directories.activities.select("class_code"), "class_code", "left_semi"
    )


def _prepare_mart_grains(registry: Registry) -> DataFrame:
    marts = {
        "flat_aggregate": (registry.strata, STRATUM),
        "mart_dynamics": (registry.dynamics, ["year", "activity_key", "town_key"]),
        "mart_survival": (
            registry.survival,
            ["cohort", "activity_key", "size_key", "state"],
        ),
    }
    return count_rows_and_keys(
        {
            name: (registry.stored(name, compute), grain)
            for name, (compute, grain) in marts.items()
        }
    )


def _prepare_lookup_grains(registry: Registry) -> DataFrame:
    tables = registry.tables
    adjacency = registry.tables["vizinhanca_municipio"]
    memberships = tables["municipio"].selectExpr(
        "id_municipio", "inline(regioes_metropolitanas)"
    )
    code_lists = {
        name: stage_code_list(registry.raw("dominios"), name)
        for name in ("paises", "qualificacoes")
    }
    return count_rows_and_keys(
        {
            **{name: (df, ["raw_code"]) for name, df in code_lists.items()},
            "cnae_2": (tables["cnae_2"], ["subclasse"]),
            "regioes_metropolitanas": (memberships, ["id_municipio", "nome"]),
            "vizinhanca_municipio": (adjacency, adjacency.columns),
        }
    )


# Input builder for each rule scope, most expensive first to avoid stragglers at the end of a concurrent audit.
SUBJECT_BUILDERS: dict[RuleScope, Callable[[Registry], DataFrame]] = {
    RuleScope.MART_GRAIN: _prepare_mart_grains,
    RuleScope.REGIME_ROW: _prepare_regime_rows,
    RuleScope.SECTOR: _prepare_sectors,
    RuleScope.SITE: _prepare_sites,
    RuleScope.SECONDARY_CODE: _prepare_secondary_codes,
    RuleScope.BRANCH: _prepare_branches,
    RuleScope.DIRECTORY_GRAIN: _prepare_lookup_grains,
    RuleScope.COMPANY: lambda registry: registry.companies,
    RuleScope.SITE_IDENTITY: lambda registry: with_id_error(
        registry.facts(company=True)
    ),
    RuleScope.ROOT: lambda registry: registry.root_profiles,
    RuleScope.REGIME_GRAIN: lambda registry: count_rows_and_keys(
        {"simples": (registry.regime, ["root"])}
    ),
}
