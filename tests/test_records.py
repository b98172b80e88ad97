"""Test the record-splitting patterns against a character-by-character reference parser, using synthetic inputs."""

import io
import itertools
import random
import re

from hypothesis import given, settings
from hypothesis import strategies as st

from firmatlas.functions.delimited import (
    split_padded_fields,
    split_fields,
    split_records,
    mark_field_boundaries,
)
from firmatlas.operators.records import parse_entity, parse_records, plain_column_name
from firmatlas.sources.deliveries import read_stored_records
from firmatlas.sources.file_tasks import SplitOptions, RecordScanner, split_into_blocks
from firmatlas.sources.schemas import ENTITY_FIELDS, SOURCE_SCHEMAS
from tests.slow_parser import read_fields, read_records
from tests.support import make_df, physical_plan, record


def generate_all_strings(alphabet: str, max_length: int) -> list[str]:
    return [
        "".join(chars)
        for length in range(max_length + 1)
        for chars in itertools.product(alphabet, repeat=length)
    ]


def cut(text: bytes, block_size: int, **options: int) -> tuple[list[dict], dict]:
    """Split the text into blocks and return the block rows and the final verdict row."""

    def generate_rows():
        yield (
            yield from split_into_blocks(
                io.BytesIO(text), SplitOptions(b";", block_size, **options)
            )
        )

    *blocks, verdict = generate_rows()
    return blocks, verdict


def test_split_fields_matches_reference_parser(spark):
    texts = generate_all_strings('a";', 9)
    split_df = make_df(spark, "record string", zip(texts)).selectExpr(
        "record", split_fields("record", ";")
    )
    assert dict(split_df.collect()) == {text: read_fields(text) for text in texts}


def test_split_padded_fields_matches_reference_parser(spark):
    texts = generate_all_strings('a";', 9) + generate_all_strings('\x1f$\\";', 6)
    fields_expr = split_padded_fields(
        "record", mark_field_boundaries("record", ";"), ";"
    )
    rows = (
        make_df(spark, "record string", zip(texts))
        .selectExpr("record", fields_expr)
        .collect()
    )
    actual = {
        text: padded and [field or None for field in padded[1:-1]]
        for text, padded in rows
    }
    assert actual == {text: read_fields(text) for text in texts}


def test_parses_all_entities_in_single_scan_with_whole_stage_codegen(market):
    plan = physical_plan(parse_records(read_stored_records(market["registros_csv"])))
    assert plan.count("FileScan") == 1 and not re.search(
        r"(?<!\*\(1\) )Project|from_csv|lambda", plan
    )
    field_positions = {
        (name, position)
        for names in ENTITY_FIELDS.values()
        for position, name in enumerate(names)
    }
    assert len(field_positions) == len(dict(field_positions))


def test_split_records_matches_reference_parser(spark):
    texts = generate_all_strings('a";\r\n', 7)
    split_df = make_df(spark, "text string", [(text,) for text in texts]).selectExpr(
        "text", split_records("text", ";")
    )
    assert dict(split_df.collect()) == {text: read_records(text) for text in texts}


@settings(max_examples=500, database=None, deadline=None)
@given(
    st.lists(
        st.sampled_from(["a", '"', ";", "\n", "\r", '"a";', '"a\n"', '""']), max_size=60
    ).map("".join),
    st.integers(1, 30),
)
def test_blocks_preserve_data_and_record_boundaries(text, block_size):
    rows, verdict = cut(text.encode(), block_size)
    blocks = [
        list(pieces) for _, pieces in itertools.groupby(rows, lambda row: row["block"])
    ]
    texts = [b"".join(piece["data"] for piece in pieces).decode() for pieces in blocks]
    assert [
        record_text for block in texts for record_text in read_records(block)
    ] == read_records(text)
    assert all(
        [piece["piece"] for piece in pieces]
        in ([0], [*range(1, max(len(pieces), 2) + 1)])
        for pieces in blocks
    )
    assert all(len(row["data"]) < 3 * block_size for row in rows)
    assert verdict["has_pieces"] == any(row["piece"] for row in rows)


def test_scanner_resumes_at_every_byte_offset():
    for text in generate_all_strings('a";\n', 7):
        scanner, complete_records = RecordScanner(b";"), read_records(text + "a")[:-1]
        end_offsets = [
            offset
            for offset, byte in enumerate(text.encode(), 1)
            if scanner.last_record_end(bytes([byte]))
        ]
        assert end_offsets == list(
            itertools.accumulate(
                len(record_text) + 1 for record_text in complete_records
            )
        )


def test_unclosed_quote_keeps_row_size_bounded():
    text = b"a;b\n" * 10 + b'"' + b"c;d\n" * 1000
    rows, verdict = cut(text, 16, longest_record=100)
    assert (
        b"".join(row["data"] for row in rows) == text
        and max(len(row["data"]) for row in rows) < 48
    )
    assert (
        b"".join(row["data"] for row in rows if row["block"] != verdict["open_block"])
        == b"a;b\n" * 10
    )
    assert verdict["verdict"] == "sound"


def test_rejects_file_with_oversized_record():
    for suffix in (b"", b"\na;b\n"):
        assert (
            cut(b'a;"' + b"x\n" * 100 + b'"' + suffix, 16, longest_record=100)[1][
                "verdict"
            ]
            == "record_too_long"
        )


def test_round_trip_preserves_all_byte_values(spark):
    rng = random.Random(1)
    alphabet = [chr(code) for code in range(256)] + list('";\\\r\n') * 30
    pairs = [
        tuple("".join(rng.choices(alphabet, k=rng.randint(0, 9))) or None for _ in "ab")
        for _ in range(2000)
    ]
    pairs += [
        (character, f"{character}a{character}") for character in alphabet[:256]
    ] + [("null", "\\N"), ("1", "x" * 10**6)]
    pairs.append(("1", '"' * 100_000 + "x;" * 100_000))
    rows = [
        (record_id, "2026-01", "Cnaes.zip", "m", record(pair))
        for record_id, pair in enumerate(pairs)
    ]
    parsed_df = parse_entity(
        read_stored_records(make_df(spark, SOURCE_SCHEMAS["registros_csv"], rows)),
        "cnaes",
    )
    assert [
        (row.codigo, row.descricao) for row in parsed_df.orderBy("record_id").collect()
    ] == pairs


def test_normalizes_headers_to_column_names():
    headers = [" Região de influência - 1", "Nº do arranjo", "%", "NOME__MUN", "a\xa0b"]
    assert list(map(plain_column_name, headers)) == [
        "regiao_de_influencia_1",
        "no_do_arranjo",
        "",
        "nome_mun",
        "a_b",
    ]
