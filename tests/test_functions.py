"""Compare row-level expressions with plain Python reference results. All IDs are synthetic."""

import datetime as dt
import random
from decimal import ROUND_HALF_UP, Decimal

import pytest

from firmatlas.functions import cleaning
from firmatlas.functions.arithmetic import ratio, round_half_up
from firmatlas.functions.expressions import fingerprint, literal
from firmatlas.functions.file_names import parse_archive_entity, extract_date
from firmatlas.functions.identifiers import (
    PERSON_ID_MASK,
    looks_like_id,
    masked,
    count_valid_person_ids,
)
from firmatlas.operators.source_quality import with_id_error
from tests.small_market import compute_check_digits
from tests.support import make_df


def evaluate(spark, expression: str, inputs) -> dict:
    return dict(
        make_df(spark, "x string", [(text,) for text in inputs])
        .selectExpr("x", expression)
        .collect()
    )


PARSING_CASES = {
    "text": (
        cleaning.clean("x"),
        {
            " a b\xa0 ": "a b",
            "\ta\n": "\ta\n",
            "\xa0 ": None,
            "": None,
            None: None,
            "à": "à",
        },
    ),
    "code": (
        cleaning.code("x", 4),
        {
            "7": "0007",
            " 12 ": "0012",
            "12345": "12345",
            "é": "000é",
            " ": None,
            None: None,
        },
    ),
    "integer": (
        cleaning.integer("x"),
        {
            "007": 7,
            "-3\xa0": -3,
            "+3": None,
            "3.0": None,
            "3\n": None,
            "2147483648": None,
            "٣": None,
            "-": None,
        },
    ),
    "number": (
        cleaning.number("x"),
        {
            "1.50": 1.5,
            "-2": -2.0,
            "1e3": None,
            ".5": None,
            "5.": None,
            "NaN": None,
            "1d": None,
            "9" * 400: None,
        },
    ),
    "money": (
        cleaning.money("x"),
        {
            "1000,5": Decimal("1000.50"),
            "-0.005": Decimal("-0.01"),
            "1.000,00": None,
            "1" + "0" * 16: None,
            "N/D": None,
        },
    ),
    "date": (
        cleaning.date("x"),
        {
            " 20240229\xa0": dt.date(2024, 2, 29),
            "15821010": dt.date(1582, 10, 10),
            "2020011": None,
            "2020-01-01": None,
        },
    ),
    "flag": (cleaning.flag("x"), {"S": True, "N": False, "s": None, "S ": None}),
    "statistic": (
        cleaning.statistic("x", "bigint"),
        {"-": 0, "X": None, "..": None, "12": 12, "1.5": None},
    ),
    "entity": (
        parse_archive_entity("x"),
        {
            "Empresas12.zip": "empresas",
            "Empresas.zip": None,
            "Paises.zip": "paises",
            "paises.zip": None,
        },
    ),
    "extract date": (
        extract_date("x", "'2026-03'"),
        {
            "A.D60314.B": dt.date(2026, 3, 14),
            "D70105": dt.date(2017, 1, 5),
            "A.D60230.D60301": None,
            "AD60314.B": None,
            "A.D603140.D51230": dt.date(2025, 12, 30),
        },
    ),
    "mask": (
        masked("x"),
        {
            "52998224725": PERSON_ID_MASK,
            "a11111111112b 52998224725": f"a{PERSON_ID_MASK}b {PERSON_ID_MASK}",
            "1234567890 123456789012": "1234567890 123456789012",
            PERSON_ID_MASK: PERSON_ID_MASK,
        },
    ),
    "valid personal ids": (
        count_valid_person_ids("x"),
        {"x52998224725 52998224724 52998224735": 1, "529982247250": 0},
    ),
    "id-like": (
        looks_like_id("x"),
        {
            "12.345-67 8": True,
            "1234567": False,
            "1234,5678": False,
            "12.abc.345/01de-35": True,
            "X12ABC34501DE35": False,
        },
    ),
}


@pytest.mark.parametrize("kind", PARSING_CASES)
def test_parsing_expressions(spark, kind):
    expression, expected = PARSING_CASES[kind]
    assert evaluate(spark, expression, expected) == expected


def test_date_parsing_accepts_exactly_the_valid_calendar_dates(spark):
    def date_or_none(year, month, day):
        try:
            return dt.date(year, month, day)
        except ValueError:
            return None

    candidates = [
        (year, month, day)
        for year in (0, 1, 2023, 2024, 9999)
        for month in range(14)
        for day in range(33)
    ]
    expected = {
        "%04d%02d%02d" % ymd: date_or_none(*ymd)
        for ymd in candidates + [(year, 2, 29) for year in range(10000)]
    }
    assert evaluate(spark, cleaning.date("x"), expected) == expected


def test_round_half_up_rounds_ties_away_from_zero(spark):
    divisors = ("1000", "200", "1.6", "0.8", "16000", "7", "-40")
    pairs = [
        (numerator, divisor) for numerator in range(-1200, 1200) for divisor in divisors
    ]
    quotients_df = make_df(spark, "n int, d string", pairs).selectExpr(
        "n", "d", round_half_up(ratio("n", "d"), 2)
    )
    for numerator, divisor, actual in quotients_df.collect():
        expected = (numerator / Decimal(divisor)).quantize(
            Decimal("0.01"), ROUND_HALF_UP
        )
        assert repr(actual) == repr(float(expected) + 0.0)


def test_check_digits_of_numeric_and_alphanumeric_ids(spark):
    rng = random.Random(3)
    expected = {
        "11222333000181": None,
        "12ABC34501DE35": None,
        "11222333000182": "digits",
        "12ABC34501DE3A": "digits",
    }
    expected |= {
        "12abc34501de35": "format",
        "1234": "format",
        "ççççççççççç135": "format",
        "": "format",
        None: None,
    }
    for _ in range(500):
        base_id = "".join(rng.choices("0123456789ABCXYZ", k=12))
        check_digits = rng.choice(
            [compute_check_digits(base_id), f"{rng.randrange(100):02d}"]
        )
        expected[base_id + check_digits] = (
            None if check_digits == compute_check_digits(base_id) else "digits"
        )
    validated_df = with_id_error(
        make_df(spark, "site_id string", [(site_id,) for site_id in expected])
    )
    assert dict(validated_df.select("site_id", "fault").collect()) == expected


def test_sql_literals_round_trip_special_characters(spark):
    values = [
        "it's",
        "back\\slash\\",
        "${spark.app.name}",
        "'; DROP TABLE x; --",
        "line\nbreak",
        "100\\%_",
        "São",
    ]
    assert list(spark.range(1).selectExpr(*map(literal, values)).first()) == values


def test_fingerprint_distinguishes_null_positions(spark):
    df = make_df(
        spark,
        "a string, b string",
        [("x", None), (None, "x"), ("x", ""), ("", "x"), (None, None)],
    )
    assert df.selectExpr(fingerprint(["a", "b"])).distinct().count() == 5
