"""Tests for column expressions, using small inputs with known expected values."""

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from reelwright.functions import job_ids, lists, parsing, text
from tests.support import settings

GENRE_TEXT = "[{'id': scifi, 'name': Science Fiction}, {'id': drama, 'name': Drama}]"

CASES = {
    "footer": (
        text.cut_footer,
        {
            " Plot.\n\nSUBSCRIBE: x": "Plot.",
            "Plot.\nSUBSCRIBE": "Plot.\nSUBSCRIBE",
            "a\xa0\r\n\r\nAbout Quorvane\n\nSUBSCRIBE": "a",
            "a\n\nsubscribe\u3000": "a\n\nsubscribe",
            "\n\nWatch on Quorvane": "",
            None: None,
        },
    ),
    "show name": (
        text.show_name,
        {
            "Night Shift | Trailer | HD": "Night Shift",
            "A|B": "A|B",
            " | x": "",
            None: None,
        },
    ),
    "terms": (
        text.terms,
        {
            "O'Neil's R2_D2, a ÉTÉ-1984 cafe\u0301s": [
                "neil",
                "r2_d2",
                "été",
                "1984",
                "cafe",
            ],
            "": [],
        },
    ),
    "match key": (
        text.match_key,
        {" The  Café: PART_2! ": "the café part 2", "?!": ""},
    ),
    "list values": (
        lists.flatten_list_text,
        {
            GENRE_TEXT: "scifi Science Fiction} drama Drama}",
            "[['Ann Lee',, \"Bo [Wu]\"\xa0]]": "Ann Lee  Bo [Wu]",
            "[]": "",
            None: "",
        },
    ),
    "list items": (
        lambda column: lists.flatten_list_text(column, keep_keys=True),
        {GENRE_TEXT: "{'id': scifi name': Science Fiction} {'id': drama name': Drama}"},
    ),
    "genre names": (
        lambda column: lists.format_display_list(
            lists.extract_genre_fields(column, "name")
        ),
        {
            GENRE_TEXT: "Science Fiction, Drama",
            "[NULL, {'id': a, 'name': NULL}]": "",
            None: None,
        },
    ),
    "duration": (
        lambda column: parsing.parse_duration(column)["overall_time"],
        {
            "PT1H2M3S": "01:02:03",
            "PT90M": "00:90:00",
            "P1DT2H": "26:00:00",
            "P999999999D": "23999999976:00:00",
        }
        | dict.fromkeys(["P0D", "PT", "P"], "00:00:00")
        | dict.fromkeys(
            ["3:20", "pt1s", "PT1S1M", "PT1S\n", "PT1234567890S", "PT١S", "", None]
        ),
    ),
    "whole number": (
        parsing.whole_number,
        {"12": 12, "-007": -7, "12.0": 12, "5000000000": 5_000_000_000}
        | dict.fromkeys(["12.5", " 12", "12\n", "#1", "1e3", "9" * 20, "", None]),
    ),
    "number": (
        parsing.number,
        {" 8 ": 8.0, "-1.5e2": -150.0, ".5": 0.5, "+3.": 3.0}
        | dict.fromkeys(
            ["about 8", "", "NaN", "Infinity", "1e999", "1d", "0x10", "\t1", None]
        ),
    ),
    "plain decimal": (
        parsing.plain_decimal,
        {"1.25": 1.25} | dict.fromkeys(["1e2", " 1", "1,5", "9" * 400]),
    ),
    "boolean": (
        parsing.boolean,
        {"TRUE": True, "false": False} | dict.fromkeys(["yes", "1", " true"]),
    ),
    "day": (
        parsing.day,
        {"2024-02-29": date(2024, 2, 29)}
        | dict.fromkeys(["2023-02-29", "2024-1-5", "2024", "06/10/2024"]),
    ),
    "snapshot day": (
        job_ids.snapshot_tuesday,
        {
            "202410060500-a": date(2024, 10, 1),
            "202410070500-a": date(2024, 10, 8),
            "20241008": date(2024, 10, 8),
        }
        | dict.fromkeys(["manual-copy", "202413010500-a", "202410"]),
    ),
    "valid job": (
        job_ids.is_valid_job,
        dict.fromkeys(
            ["202410010500-a", "20241001050000--", job_ids.new_job_id()], True
        )
        | dict.fromkeys(
            ["2024100105000-a", "202410010500-A", "202410010500-", "202410010500-a\n"],
            False,
        ),
    ),
}


def apply_column_function(spark, function, values):
    df = spark.range(1).select(F.explode(F.lit(list(values))).alias("value"))
    return dict(df.select("value", function("value")).collect())


@pytest.mark.parametrize("name", CASES)
def test_column_function_returns_expected_values(spark, name):
    function, expected = CASES[name]
    assert apply_column_function(spark, function, expected) == expected


def test_timestamps_parse_to_utc_regardless_of_session_time_zone(spark):
    expected = {
        "2024-03-10T02:30:00Z": datetime(2024, 3, 10, 2, 30),
        "2024-03-10T02:30:00.25+05:30": datetime(2024, 3, 9, 21, 0, 0, 250000),
        "2024-03-10T02:30:00": datetime(2024, 3, 10, 2, 30),
    } | dict.fromkeys(
        ["2024-13-01T00:00:00Z", "2024-03-10T02:30:00+25:00", "yesterday", None]
    )
    with settings(spark, {"spark.sql.session.timeZone": "America/New_York"}):
        assert apply_column_function(spark, parsing.utc_time, expected) == expected


def test_job_ids_sort_by_padded_timestamp_then_suffix(spark):
    oldest_first = [
        "202410010500-aa",
        "20241001050000-aa",
        "202410010500-ff",
        "20241001050001-00",
        "202410020500-0",
    ]
    sort_keys = apply_column_function(spark, job_ids.job_order, oldest_first)
    assert sorted(reversed(oldest_first), key=sort_keys.get) == oldest_first
