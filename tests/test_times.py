"""Tests for parsing timestamps with an explicit format. The malformed values are synthetic."""

import re
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from earshot.functions import times
from tests.support import create_dataframe, collect_rows

FIXED_WIDTH_FORMATS = {
    "yyyy-MM-dd'T'HH:mm:ss'Z'": "{0}-{1}-{2}T{3}:{4}:{5}Z",
    "dd.MM.yyyy, HH'h'mm'mm'ss": "{2}.{1}.{0}, {3}h{4}mm{5}",
    "yyyyMMddHHmmss": "{0}{1}{2}{3}{4}{5}",
    "MMddyyyyHHmmss": "{1}{2}{0}{3}{4}{5}",
    "HH:mm:ss dd-MM-yyyy": "{3}:{4}:{5} {2}-{1}-{0}",
}
OTHER_FORMATS = {
    "yyyy-MM-dd'T'HH:mm:ssXXX": "{0}-{1}-{2}T{3}:{4}:{5}+02:00",
    "dd MMMM yyyy HH:mm:ss": "{2} March {0} {3}:{4}:{5}",
    "yyyy/MM/dd HH:mm[:ss]": "{0}/{1}/{2} {3}:{4}",
}
DATES = [
    "2024 03 10",
    "2024 02 29",
    "2023 02 29",
    "2024 13 01",
    "2024 01 00",
    "0000 01 01",
    "0001 01 01",
    "1582 10 10",
]
TIMES_OF_DAY = ["02 30 00", "23 59 59", "24 00 00", "00 60 00", "23 59 60"]


def generate_timestamp_strings(template):
    samples = [
        template.format(*day.split(), *time_of_day.split())
        for day in DATES
        for time_of_day in TIMES_OF_DAY
    ]
    samples += [
        template.format(year, "03", "10", "02", "30", "00")
        for year in ("+2024", "+02024", "-2024", "+12024")
    ]
    valid_sample = samples[0]
    for index in range(len(valid_sample) + 1):
        for char in (
            "",
            " ",
            "\n",
            "+",
            "-",
            ".",
            "0",
            "T",
            "Z",
            "\N{ARABIC-INDIC DIGIT ONE}",
        ):
            samples += [
                valid_sample[:index] + char + valid_sample[index:],
                valid_sample[:index] + char + valid_sample[index + 1 :],
            ]
    return [*samples, valid_sample.lower(), "", None]


@pytest.mark.parametrize(
    ("fmt", "template"), (FIXED_WIDTH_FORMATS | OTHER_FORMATS).items()
)
def test_parse_time_matches_spark_pattern_parser(spark, fmt, template):
    matches_format = F.try_to_timestamp("text", F.lit(fmt)).isNotNull()
    for literal in re.findall("'([^']+)'", fmt):
        matches_format &= F.col("text").contains(literal)
    parsed_ts = F.when(matches_format, F.to_timestamp_ntz("text", F.lit(fmt)))
    input_df = create_dataframe(
        spark, [(text,) for text in generate_timestamp_strings(template)], "text string"
    ).repartition(1)
    expected = F.when(F.year(parsed_ts).between(1, 9999), parsed_ts)
    rows = collect_rows(
        input_df.select("text", times.parse_time("text", fmt), expected)
    )
    assert [row for row in rows if row[1] != row[2]] == []
    assert datetime(2024, 3, 10, 2, 30) in [row[1] for row in rows]


@pytest.mark.parametrize(("fmt", "template"), FIXED_WIDTH_FORMATS.items())
def test_fixed_width_formats_bypass_pattern_parser(spark, monkeypatch, fmt, template):
    monkeypatch.setattr(
        F, "try_to_timestamp", lambda *_: F.raise_error("the pattern parser ran")
    )
    input_df = create_dataframe(
        spark, [(generate_timestamp_strings(template)[0],)], "text string"
    ).repartition(1)
    assert collect_rows(input_df.select(times.parse_time("text", fmt))) == [
        (datetime(2024, 3, 10, 2, 30),)
    ]
