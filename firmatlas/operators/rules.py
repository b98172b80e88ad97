"""Business rules for registry data and helpers for counting their violations.

Violations are reported as source data quality findings and never fail a job. Each rule declares a
scope, the kind of row it applies to; all rules with the same scope are evaluated in a single pass.
"""

import datetime as dt
from collections import Counter
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from enum import Enum

from pyspark.sql import DataFrame, SparkSession

from firmatlas import codes
from firmatlas.functions.arithmetic import ratio
from firmatlas.functions.expressions import aliased, array_of, literal, named, is_in
from firmatlas.functions.labels import size_label, status_label
from firmatlas.operators.counters import Counters
from firmatlas.operators.frames import constant_rows, explode_rows_expr, union_by_name

# Legal form codes for sole proprietors and partnerships, and the start dates of the two tax regimes.
SOLE_PROPRIETOR = "2135"
PARTNERSHIPS = (
    "2038 2046 2054 2062 2070 2089 2097 2127 2232 2240 2259 2267 2321".split()
)
SIMPLES_START = dt.date(2007, 7, 1)
MEI_START = dt.date(2009, 7, 1)

REGIMES = ("simples", "mei")
BY_STATUS = status_label("status_key")
RESULT_TYPES = {
    "rule": "string",
    "breakdown": "string",
    "evaluated": "bigint",
    "violations": "bigint",
}


class RuleScope(Enum):
    """The kinds of row that rules apply to."""

    SITE = "a site, knowing whether the registry lists its activity and town"
    SECONDARY_CODE = "one occurrence of a secondary code, knowing whether it is listed"
    SITE_IDENTITY = "a site, knowing the fault of its id and whether it has a company"
    BRANCH = "a branch, with the profile of its root"
    ROOT = "the profile of a root"
    COMPANY = "a company"
    REGIME_ROW = "a tax-regime row, with its company and the profile of its root"
    SECTOR = "a town and activity class, with its published units and active sites"
    REGIME_GRAIN = "the numbers of rows and keys of the tax-regime table"
    MART_GRAIN = "the numbers of rows and keys of a mart"
    DIRECTORY_GRAIN = "the numbers of rows and keys of a directory"


@dataclass(frozen=True)
class Clause:
    """A single check within a rule: SQL expressions for its row filter, grouping and per-row violation count.

    ``labels`` lists all possible breakdown values, if they are known in advance.
    """

    violations: str
    breakdown: str = BY_STATUS
    applies: str = "true"
    cases: str = "1"
    always_listed_as: str | None = None
    labels: tuple[str, ...] = ()

    @property
    def known_labels(self) -> tuple[str, ...]:
        return (
            (*codes.STATUS_LABELS.values(), codes.UNKNOWN_LABEL)
            if self.breakdown == BY_STATUS
            else self.labels
        )


@dataclass(frozen=True)
class Rule:
    code: str
    statement: str
    subject: RuleScope
    clauses: tuple[Clause, ...]


def rule_code(number: int) -> str:
    return f"RN-{number:02d}"


def _build_rule(
    number: int, description: str, scope: RuleScope, *clauses: Clause
) -> Rule:
    return Rule(rule_code(number), description, scope, clauses)


def _single_label_clause(
    violations_expr: str, filter_expr: str, label: str = "all"
) -> Clause:
    return Clause(violations_expr, literal(label), filter_expr, always_listed_as=label)


def _date_order_clause(earlier: str, later: str, label: str = "all") -> Clause:
    return _single_label_clause(
        f"{later} < {earlier}", f"{earlier} IS NOT NULL AND {later} IS NOT NULL", label
    )


def _future_date_clause(
    label: str, column: str, may_be_next_january: bool = False
) -> Clause:
    band_expr = (
        f"CASE WHEN {column} <= as_of THEN '{label}:past' WHEN {column} = date_add(as_of, 1) THEN '{label}:next_day' "
        f"WHEN {may_be_next_january} AND {column} <= make_date(year(as_of) + 1, 1, 1) THEN '{label}:next_january' "
        f"ELSE '{label}:beyond' END"
    )
    band_labels = tuple(
        f"{label}:{name}" for name in ("past", "next_day", "next_january", "beyond")
    )
    return Clause(
        f"{band_expr} = '{label}:beyond'",
        band_expr,
        f"{column} IS NOT NULL",
        labels=band_labels,
    )


_LEGAL_FORM_BREAKDOWN = "coalesce(form_code, 'none')"
_SIZE_BREAKDOWN = size_label("size_code")
_MEI_COMPANY = "in_mei AND has_company"
_DUPLICATE_ROWS_CLAUSE = Clause(
    "row_count - key_count", "table_name", cases="row_count"
)
_OPEN_SITES_BREAKDOWN = """
    CASE WHEN sites IS NULL THEN 'none' WHEN sites = 1 THEN 'one' WHEN open_sites > 1 THEN 'several_open'
         WHEN open_sites + sites_without_status > 1 THEN 'indeterminate' ELSE 'at_most_one_open' END"""
_UNITS_PER_ACTIVE_BREAKDOWN = """
    CASE WHEN actives_without_mei = 0 THEN 'no_active' WHEN (units > 0) IS NOT TRUE THEN 'no_unit'
         WHEN 2 * units < actives_without_mei THEN 'low' WHEN units <= 2 * actives_without_mei THEN 'even'
         ELSE 'high' END"""

RULES = (
    _build_rule(
        1,
        "The primary activity is a listed code.",
        RuleScope.SITE,
        Clause("activity_listed IS NULL"),
    ),
    _build_rule(
        2,
        "Secondary activities are listed codes.",
        RuleScope.SECONDARY_CODE,
        Clause("listed IS NULL"),
    ),
    _build_rule(
        3,
        "No secondary activity repeats the primary one.",
        RuleScope.SECONDARY_CODE,
        Clause("code = primary_code"),
    ),
    _build_rule(
        4,
        "No secondary activity is listed twice.",
        RuleScope.SECONDARY_CODE,
        Clause("list_has_repeats", applies="position = 0"),
    ),
    _build_rule(
        5,
        "A micro-entrepreneur has one open site.",
        RuleScope.REGIME_ROW,
        Clause("open_sites > 1", _OPEN_SITES_BREAKDOWN, "in_mei"),
    ),
    _build_rule(
        6,
        "A micro-entrepreneur is in the simplified regime.",
        RuleScope.REGIME_ROW,
        Clause("in_simples IS NOT TRUE", "'all'", "in_mei"),
    ),
    _build_rule(
        7,
        "A micro-entrepreneur is micro-sized.",
        RuleScope.REGIME_ROW,
        Clause(
            f"size_code IS DISTINCT FROM {codes.MICRO}", _SIZE_BREAKDOWN, _MEI_COMPANY
        ),
    ),
    _build_rule(
        8,
        "A micro-entrepreneur is a sole proprietor.",
        RuleScope.REGIME_ROW,
        Clause(
            f"form_code IS DISTINCT FROM '{SOLE_PROPRIETOR}'",
            _LEGAL_FORM_BREAKDOWN,
            _MEI_COMPANY,
        ),
    ),
    _build_rule(
        9,
        "Exclusion from a regime does not precede opting in.",
        RuleScope.REGIME_ROW,
        *(
            _date_order_clause(f"{regime}_opt_in", f"{regime}_exclusion", regime)
            for regime in REGIMES
        ),
    ),
    _build_rule(
        10,
        "Inactive sites give a reason, and active ones none.",
        RuleScope.SITE,
        Clause("is_active = (coalesce(reason_code, '00') <> '00')"),
    ),
    _build_rule(
        11,
        "An inactive site has a status date.",
        RuleScope.SITE,
        Clause("status_date IS NULL", applies="NOT is_active"),
    ),
    _build_rule(
        12,
        "The status date does not precede the start.",
        RuleScope.SITE,
        Clause(
            "status_date < start_date",
            applies="status_date IS NOT NULL AND start_date IS NOT NULL",
        ),
    ),
    _build_rule(
        13,
        "Dates do not lie beyond the extract.",
        RuleScope.SITE,
        *(
            _future_date_clause(field, f"{field}_date")
            for field in ("start", "status", "special")
        ),
    ),
    _build_rule(
        13,
        "Dates do not lie beyond the extract.",
        RuleScope.REGIME_ROW,
        *(
            _future_date_clause(regime, f"{regime}_opt_in", may_be_next_january=True)
            for regime in REGIMES
        ),
    ),
    _build_rule(
        14,
        "Branches of a closed head office are closed or void.",
        RuleScope.BRANCH,
        Clause(
            f"{is_in('status', (codes.VOID, codes.CLOSED))} IS NOT TRUE",
            applies="closed_head_offices > 0",
        ),
    ),
    _build_rule(
        15,
        "A special status and its date come together.",
        RuleScope.SITE,
        Clause("(special_status IS NULL) <> (special_date IS NULL)"),
    ),
    _build_rule(
        16,
        "A company has exactly one head office.",
        RuleScope.ROOT,
        Clause(
            "head_offices <> 1",
            "if(head_offices > 1, '2+', string(head_offices))",
            labels=("0", "1", "2+"),
        ),
    ),
    _build_rule(
        17,
        "A site's id has valid check digits.",
        RuleScope.SITE_IDENTITY,
        Clause("fault IS NOT NULL"),
    ),
    _build_rule(
        18,
        "A site belongs to a company.",
        RuleScope.SITE_IDENTITY,
        Clause("NOT has_company"),
    ),
    _build_rule(
        19,
        "A site's town is a listed code.",
        RuleScope.SITE,
        Clause("town_listed IS NULL"),
    ),
    _build_rule(
        20,
        "Public bodies, and only they, name the authority in charge.",
        RuleScope.COMPANY,
        Clause(
            "(startswith(form_code, '1') IS TRUE) <> (public_body IS NOT NULL)",
            _LEGAL_FORM_BREAKDOWN,
        ),
    ),
    _build_rule(
        21,
        "Capital is not negative.",
        RuleScope.COMPANY,
        Clause("capital < 0", _SIZE_BREAKDOWN, "capital IS NOT NULL"),
    ),
    _build_rule(
        22,
        "The tax-regime table has one row per company.",
        RuleScope.REGIME_GRAIN,
        _DUPLICATE_ROWS_CLAUSE,
    ),
    _build_rule(
        23,
        "Marts have one row per declared key.",
        RuleScope.MART_GRAIN,
        _DUPLICATE_ROWS_CLAUSE,
    ),
    _build_rule(
        24,
        "Directories have one row per declared key.",
        RuleScope.DIRECTORY_GRAIN,
        _DUPLICATE_ROWS_CLAUSE,
    ),
    _build_rule(
        25,
        "Nobody joined the simplified regime before it began.",
        RuleScope.REGIME_ROW,
        _date_order_clause(literal(SIMPLES_START), "simples_opt_in"),
    ),
    _build_rule(
        26,
        "Nobody joined the micro-entrepreneur regime before it began.",
        RuleScope.REGIME_ROW,
        _date_order_clause(literal(MEI_START), "mei_opt_in"),
    ),
    _build_rule(
        27,
        "No branch starts after its head office ended.",
        RuleScope.BRANCH,
        Clause(
            "start_date > head_status_date",
            status_label("head_status"),
            f"{is_in('head_status', (codes.VOID, codes.UNFIT, codes.CLOSED))}"
            " AND head_status_date IS NOT NULL AND start_date IS NOT NULL",
        ),
    ),
    _build_rule(
        28,
        "A company does not join a regime before it starts.",
        RuleScope.REGIME_ROW,
        *(
            _date_order_clause("head_start_date", f"{regime}_opt_in", regime)
            for regime in REGIMES
        ),
    ),
    _build_rule(
        29,
        "A micro-entrepreneur is no partnership.",
        RuleScope.REGIME_ROW,
        Clause(is_in("form_code", PARTNERSHIPS), _LEGAL_FORM_BREAKDOWN, _MEI_COMPANY),
    ),
    _build_rule(
        30,
        "Where statistics count three or more units, the registry has an active site.",
        RuleScope.SECTOR,
        Clause(
            "units >= 3 AND actives_without_mei = 0",
            f"concat(state, ':', {_UNITS_PER_ACTIVE_BREAKDOWN})",
        ),
    ),
)

RULE_DESCRIPTIONS = {rule.code: rule.statement for rule in RULES}


def count_violations(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Count ``evaluated`` cases and ``violations`` per ``rule`` and ``breakdown``, for rules sharing an input.

    The input is aggregated once by all breakdowns together; only that small result is exploded by rule.
    """
    clauses = [(rule.code, clause) for rule in rules for clause in rule.clauses]
    group_cols = {
        expr: f"group_{i}"
        for i, expr in enumerate(
            dict.fromkeys(clause.breakdown for _, clause in clauses)
        )
    }
    agg_exprs, clause_rows = {}, []
    for index, (code, clause) in enumerate(clauses):
        cases = f"cases_{index}"
        violations = f"violations_{index}"
        agg_exprs[cases] = f"sum(if({clause.applies}, {clause.cases}, NULL))"
        agg_exprs[violations] = (
            f"coalesce(sum(if({clause.applies}, bigint({clause.violations}), 0)), 0)"
        )
        clause_rows.append(
            {
                "rule": literal(code),
                "breakdown": group_cols[clause.breakdown],
                "cases": cases,
                "found": violations,
            }
        )
    counts = (
        df.groupBy(*named(**{name: expr for expr, name in group_cols.items()}))
        .agg(*named(**agg_exprs))
        .selectExpr(explode_rows_expr(clause_rows))
        .where("cases IS NOT NULL")
    )
    placeholder_rows = [
        (code, clause.always_listed_as, 0, 0)
        for code, clause in clauses
        if clause.always_listed_as
    ]
    return (
        counts.unionByName(
            constant_rows(df.sparkSession, placeholder_rows, **dict(counts.dtypes))
        )
        .groupBy("rule", "breakdown")
        .agg(*named(evaluated="sum(cases)", violations="sum(found)"))
    )


class ViolationObserver:
    """Compute ``count_violations`` results from metrics observed during a write, for rules with known labels.

    Each clause encodes a row's label and violation flag as a small integer. One frequency table per clause counts
    these outcomes, which is much cheaper than one counter per outcome. Spark only provides this as a sketch
    (``approx_top_k``), but the counts are exact here because its capacity exceeds the number of possible outcomes.
    """

    def __init__(self, rules: Sequence[Rule]):
        self.rules = rules
        clauses = ((rule.code, clause) for rule in rules for clause in rule.clauses)
        self._clauses = {
            f"outcome_{number}": entry for number, entry in enumerate(clauses)
        }
        capacities = {
            name: 4 * len(clause.known_labels)
            for name, (_, clause) in self._clauses.items()
        }
        if not all(capacities.values()):
            raise ValueError(
                "a rule whose labels come from the data needs a tally of its own"
            )
        self._counters = Counters(
            **{
                name: f"approx_top_k({name}, {k}, {k})"
                for name, k in capacities.items()
            }
        )

    def on(self, df: DataFrame) -> DataFrame:
        labels = {
            clause.breakdown: array_of(clause.known_labels)
            for _, clause in self._clauses.values()
        }
        index_cols = {
            breakdown: f"label_{number}" for number, breakdown in enumerate(labels)
        }
        indices = (
            f"int(array_position({labels[expr]}, {expr})) - 1 AS {name}"
            for expr, name in index_cols.items()
        )
        outcomes = {
            name: f"if({clause.applies}, 2 * {index_cols[clause.breakdown]} + if({clause.violations}, 1, 0), -1)"
            for name, (_, clause) in self._clauses.items()
        }
        with_outcomes = df.selectExpr("*", *indices).selectExpr(
            "*", *aliased(**outcomes)
        )
        return self._counters.on(with_outcomes).drop(*index_cols.values(), *outcomes)

    def results(self, spark: SparkSession) -> DataFrame:
        """Return the counts per rule and breakdown. Call only after the observed DataFrame has been written."""
        evaluated, violations = Counter(), Counter()
        for name, (code, clause) in self._clauses.items():
            for outcome, count in self._counters.values[name]:
                if outcome >= 0:
                    evaluated[code, clause.known_labels[outcome // 2]] += count
                    violations[code, clause.known_labels[outcome // 2]] += count * (
                        outcome % 2
                    )
        return constant_rows(
            spark,
            [(*key, evaluated[key], violations[key]) for key in evaluated],
            **RESULT_TYPES,
        )


def count_rows_and_keys(
    tables: Mapping[str, tuple[DataFrame, Sequence[str]]],
) -> DataFrame:
    """Return each table's ``row_count`` and distinct ``key_count``, treating null as a key value."""
    return union_by_name(
        df.groupBy(*keys)
        .count()
        .selectExpr(
            f"{literal(name)} AS table_name",
            "coalesce(sum(count), 0) AS row_count",
            "count(*) AS key_count",
        )
        for name, (df, keys) in tables.items()
    )


def with_placeholder_rows(results: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Add a zero-count row per rule to distinguish rules with no applicable rows from rules that never ran."""
    placeholder_rows = [(rule.code, None, 0, 0) for rule in rules]
    return results.unionByName(
        constant_rows(results.sparkSession, placeholder_rows, **RESULT_TYPES)
    )


def build_scorecard(results: DataFrame) -> DataFrame:
    """Return one row per rule with its totals, violation rate and the breakdown with the most violations."""
    return results.groupBy("rule").agg(
        *named(
            evaluated="sum(evaluated)",
            violations="sum(violations)",
            rate=ratio("sum(violations)", "sum(evaluated)"),
            worst_breakdown="min_by(breakdown, struct(-violations, breakdown)) FILTER (WHERE violations > 0)",
        )
    )


def get_worst_breakdowns(results: DataFrame, top_n: int) -> DataFrame:
    """Return the ``top_n`` breakdowns with the most violations for each rule."""
    rank_expr = (
        "row_number() OVER (PARTITION BY rule ORDER BY violations DESC, breakdown)"
    )
    return (
        results.where("violations > 0")
        .selectExpr("*", f"{rank_expr} AS rank")
        .where(f"rank <= {top_n}")
    )
