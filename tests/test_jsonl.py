"""Tests for the JSON Lines readers. All records are synthetic, and many are intentionally malformed."""

import gzip
import json
import math
import random

import pytest

from raincheck.errors import MalformedInput, MissingInput
from raincheck.jobs.ingest import read_review_jsonl
from raincheck.session import overridden
from raincheck.sources.jsonl import (
    BUSINESS_FIELDS,
    REVIEW_FIELDS,
    parse_export,
    read_delivery,
    read_export,
)
from raincheck.sources.lines import read_lines
from raincheck.sources.stored import quarantine_table
from tests.support import assert_same_rows, make_delivery_df, collect_rows
from tests.tiny_city import REVIEWS, make_business_line


def reference_parse_line(line):
    """Parse a review line with Python's JSON parser and return ``(malformed, *fields)``."""

    def reject_constant(constant):
        raise ValueError(constant)

    malformed_row = (True, *[None] * len(REVIEW_FIELDS))
    try:
        record = json.loads(line, parse_constant=reject_constant, parse_int=float)
    except ValueError:
        return malformed_row
    if not isinstance(record, dict):
        return malformed_row
    values = {name: record.get(name) for name in REVIEW_FIELDS}
    has_valid_types = all(
        isinstance(value, (float if name == "stars" else str) | None)
        for name, value in values.items()
    )
    return (False, *values.values()) if has_valid_types else malformed_row


def test_parsing_fuzzed_lines_matches_python_json_parser(spark):
    rng = random.Random(0)
    valid_line = '{"review_id":"r\\n1","x":[1,{"y":"]}"}],"user_id":null,"stars":-4.5e0,"date":"é","date":"d","z":true}'
    fragments = [
        *"{}[]\",:\\' \t0.e-/",
        "null",
        "NaN",
        "{}",
        '"stars":',
        "]}",
        ',{"_seal":1}',
        "\x00",
        "\xa0",
    ]
    lines = [
        valid_line,
        valid_line * 2,
        f"{valid_line},{valid_line}",
        f"[{valid_line}]",
        f" {valid_line}\r",
        "7",
        '"a"',
        "null",
        '{"_seal":"a"}',
    ]
    for _ in range(5000):
        line = valid_line
        for _ in range(rng.randint(1, 2)):
            position = rng.randint(0, len(line))
            line = (
                line[:position]
                + rng.choice(["", *fragments])
                + line[position + rng.choice([0, 0, 1, 3]) :]
            )
        lines.append(line)
    expected = [
        (line_no, *reference_parse_line(line)) for line_no, line in enumerate(lines, 1)
    ]
    assert_same_rows(
        collect_rows(
            make_delivery_df(spark, lines, REVIEW_FIELDS),
            "line_no",
            "malformed",
            *REVIEW_FIELDS,
        ),
        expected,
    )


def test_validates_business_field_types(spark):
    cases = [
        (
            make_business_line("b", ["a", "b"], review_count=2**63 - 1),
            (False, "a, b", 2**63 - 1),
        ),
        (make_business_line("b", '["a"]'), (False, '["a"]', None)),
        (make_business_line("b", []), (False, None, None)),
        *(
            (make_business_line("b", invalid), (True, None, None))
            for invalid in (["a", None], [1], [["a"]], {}, 3)
        ),
        *(
            (make_business_line("b", review_count=invalid), (True, None, None))
            for invalid in (2**63, 1.0, "1", True)
        ),
        (make_business_line("b", postal_code=89501), (True, None, None)),
    ]
    parsed_df = make_delivery_df(spark, [line for line, _ in cases], BUSINESS_FIELDS)
    actual = collect_rows(
        parsed_df, "line_no", "malformed", "categories", "review_count"
    )
    assert [row[1:] for row in actual] == [expected for _, expected in cases]


def test_lines_are_numbered_across_files_and_splits(spark, tmp_path):
    lines = [f"line {line_no}" for line_no in range(1, 901)]
    (tmp_path / "later").mkdir()
    (tmp_path / "a.txt").write_text("\n".join(lines[:100]))
    (tmp_path / "b.txt").write_text("\r\n".join(lines[100:800]))
    (tmp_path / "later" / "c.txt.gz").write_bytes(
        gzip.compress("\n".join(lines[800:]).encode())
    )
    with overridden(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": "1000",
            "spark.sql.files.openCostInBytes": "0",
        },
    ):
        assert collect_rows(read_lines(spark, tmp_path), "line_no", "line") == list(
            enumerate(lines, 1)
        )


@pytest.mark.parametrize("read", [read_delivery, read_export])
def test_missing_input_error_includes_path(spark, tmp_path, read):
    with pytest.raises(MissingInput, match="absent.jsonl"):
        read(spark, tmp_path / "absent.jsonl", REVIEW_FIELDS)


def test_malformed_line_fails_export_but_is_quarantined_in_delivery(spark, tmp_path):
    input_dir = tmp_path / "files"
    input_dir.mkdir()
    (input_dir / "a.jsonl").write_text(f"{REVIEWS[0]}\n\n")
    (input_dir / "b.jsonl").write_text(f"{REVIEWS[1][:20]}\n{REVIEWS[2]}\n")
    with pytest.raises(MalformedInput, match="b.jsonl"):
        read_export(spark, input_dir, REVIEW_FIELDS)

    parsed_df = read_review_jsonl(spark, "unused", output=tmp_path, files=input_dir)
    expected = [(1, False, "r01"), (3, True, None), (4, False, "r03")]
    assert collect_rows(parsed_df, "line_no", "malformed", "review_id") == expected
    (quarantined_row,) = (
        quarantine_table(spark, tmp_path, "malformed_review_lines").read().collect()
    )
    assert (
        quarantined_row.file_name.endswith("b.jsonl")
        and quarantined_row.line == REVIEWS[1][:20]
    )


@pytest.mark.parametrize(
    "line",
    [
        REVIEWS[0] * 2,
        f"[{REVIEWS[0]}]",
        '{"stars": "4"}',
        '{"stars": {"a": 1}}',
        "null",
    ],
)
def test_read_export_does_not_silently_drop_records(spark, tmp_path, line):
    (tmp_path / "reviews.jsonl").write_text(f"{REVIEWS[1]}\n{line}\n")
    with pytest.raises(MalformedInput, match="1 bad lines"):
        read_export(spark, tmp_path, REVIEW_FIELDS)


@pytest.mark.parametrize(
    "value", ['{"a": 1}', "[]", '["r"]', "7", "-1.5e3", "true", "NaN"]
)
def test_read_export_rejects_non_string_ids_but_accepts_json_like_strings(
    spark, tmp_path, value
):
    (tmp_path / "sound.jsonl").write_text(json.dumps({"review_id": value}))
    (tmp_path / "wrong.jsonl").write_text(f'{{"review_id": {value}}}')
    with pytest.raises(MalformedInput, match=r"wrong.jsonl \(1 bad lines"):
        read_export(spark, tmp_path, REVIEW_FIELDS)


def test_parse_export_stops_reading_at_line_limit(spark, tmp_path):
    (tmp_path / "a.jsonl").write_text(f"{REVIEWS[0]}\n\n{REVIEWS[1]}\n")
    (tmp_path / "b.jsonl").write_text("\n".join([*REVIEWS[2:9], "{cut off"]))
    (tmp_path / "c.jsonl.gz").write_text("not even compressed")
    with overridden(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": "200",
            "spark.sql.files.openCostInBytes": "0",
        },
    ):
        limited_df = parse_export(
            spark, tmp_path, REVIEW_FIELDS, numbered=False, limit=7
        ).rows
    assert collect_rows(limited_df, "line_no", "review_id") == [
        (1, "r01"),
        *((n + 1, f"r0{n}") for n in range(2, 7)),
    ]


def test_read_export_keeps_arrays_as_strings_and_preserves_non_finite_numbers(
    spark, tmp_path
):
    lines = [
        make_business_line("a", ["Café"], postal_code="89501", stars=math.inf),
        "",
        make_business_line("b", None, stars="-Infinity"),
    ]
    (tmp_path / "businesses.jsonl").write_text("\n".join(lines))
    actual = collect_rows(
        read_export(spark, tmp_path, BUSINESS_FIELDS),
        "line_no",
        "categories",
        "postal_code",
        "stars",
    )
    assert actual == [(1, '["Café"]', "89501", math.inf), (3, None, None, -math.inf)]
