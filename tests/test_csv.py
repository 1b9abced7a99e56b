"""Test reading and writing CSV files and folders. The malformed and mismatched files are synthetic."""

import pytest

from earshot import schemas
from earshot.jobs.deliveries import load_csv_by_name
from earshot.queries.deliveries import read_log_folders
from earshot.sources.csv_folders import read_csv, save_csv, write_results
from earshot.sources.text_lines import read_lines
from tests import awkward
from tests.support import (
    assert_rows_equal,
    read_csv_lines,
    create_dataframe,
    write_file,
    write_tables,
)

HEADER = "user_id,song_id,timestamp,duration_sec"
EDGE_CASE_STRINGS = [
    *awkward.EDGE_CASE_TEXTS,
    "\r",
    "\n",
    '"',
    '""',
    '\\"',
    "#",
    "\0",
    "\ufeffa",
    "null",
    "\\N",
    "x" * 100_000,
]


def test_edge_case_strings_round_trip(spark, tmp_path):
    rows = [(text, index, text) for index, text in enumerate(EDGE_CASE_STRINGS)]
    df = create_dataframe(spark, rows, "a string, n int, b string")
    assert_rows_equal(save_csv(df, str(tmp_path / "t")), rows)
    assert_rows_equal(
        read_csv(spark, str(tmp_path / "t"), df.schema),
        [(a or None, n, b or None) for a, n, b in rows],
    )


def test_empty_result_overwrites_existing_output_and_keeps_header(
    spark, tmp_path, songs
):
    write_results({"result": songs}, str(tmp_path))
    write_results({"result": songs.filter("false")}, str(tmp_path))
    assert read_csv_lines(tmp_path / "result") == ["song_id,title,artist,genre,mood"]
    assert read_csv(spark, str(tmp_path / "result")).columns == songs.columns


def test_columns_are_resolved_by_name(spark, tmp_path):
    lines = [
        "duration_sec,device,timestamp,User_ID,song_id\r",
        "7,tv,,u1,s1\r",
        "3:25,tv,,u2,s2\r",
    ]
    plays_df = read_csv(spark, write_file(tmp_path / "log.csv", *lines), schemas.PLAYS)
    assert_rows_equal(plays_df, [("u1", "s1", None, 7), ("u2", "s2", None, None)])


@pytest.mark.parametrize("first_line", ["u1,s1,,7", "user_id,song_id,duration_sec"])
def test_file_with_missing_columns_is_rejected(spark, tmp_path, first_line):
    with pytest.raises(ValueError, match="lacks the columns.*timestamp"):
        read_csv(spark, write_file(tmp_path / "log.csv", first_line), schemas.PLAYS)


def test_type_inference_is_opt_in(spark, tmp_path):
    path = write_file(tmp_path / "t.csv", "a,b", "1,x")
    assert read_csv(spark, path).dtypes == [("a", "string"), ("b", "string")]
    assert read_csv(spark, path, infer_types=True).dtypes == [
        ("a", "int"),
        ("b", "string"),
    ]


def test_nested_part_files_are_read_only_when_no_top_level_csv_exists(spark, tmp_path):
    write_file(tmp_path / "x" / "y" / "part-0.csv", "a", "nested")
    write_file(tmp_path / "x" / "draft.csv", "a", "draft")
    write_file(tmp_path / "notes.txt", "a", "notes")
    assert_rows_equal(read_csv(spark, str(tmp_path)), [("nested",)])
    write_file(tmp_path / "own.csv", "a", "own")
    assert_rows_equal(read_csv(spark, str(tmp_path)), [("own",)])


def test_missing_input_raises_file_not_found(spark, tmp_path):
    for path in (tmp_path / "absent.csv", tmp_path):
        with pytest.raises(FileNotFoundError):
            read_csv(spark, str(path))


def test_part_files_with_mismatched_headers_fail_unless_read_by_name(
    spark, tmp_path, caplog
):
    write_file(tmp_path / "part-0.csv", HEADER, "u1,s1,,1")
    write_file(
        tmp_path / "part-1.csv", "song_id,user_id,timestamp,duration_sec", "s2,u2,,2"
    )
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        read_csv(spark, str(tmp_path), schemas.PLAYS).collect()

    write_file(tmp_path / "part-2.csv", HEADER, "u3,s3,,3", '"u4,s4')
    assert_rows_equal(
        load_csv_by_name(spark, str(tmp_path), schemas.PLAYS),
        [("u1", "s1", None, 1), ("u2", "s2", None, 2)],
    )
    assert "part-2.csv: skipped, bad line 3" in caplog.text


def test_load_csv_by_name_reads_single_file_with_any_extension(spark, tmp_path):
    path = write_file(tmp_path / "export.txt", "song_id,user_id,app.version", "s1,u1,7")
    assert_rows_equal(
        load_csv_by_name(spark, path, schemas.PLAYS), [("u1", "s1", None, None)]
    )


def test_columns_are_merged_in_first_seen_order_without_schema(spark, tmp_path):
    write_file(tmp_path / "1.csv", "b,a.1", "1,2")
    write_file(tmp_path / "2.csv", "c,b", "3,4")
    df = load_csv_by_name(spark, str(tmp_path))
    assert df.columns == ["b", "a.1", "c"]
    assert_rows_equal(df, [("1", "2", None), ("4", None, "3")])


def test_folder_without_readable_csv_logs_and_raises(spark, tmp_path, caplog):
    write_file(tmp_path / "drop" / "part-0.csv", HEADER, "1,2,3,4,5")
    with pytest.raises(FileNotFoundError, match="no readable CSV"):
        load_csv_by_name(spark, str(tmp_path / "drop"))
    assert "drop: no readable CSV file" in caplog.text


@pytest.mark.parametrize("count", [3, 1001])
def test_all_notices_are_logged_and_saved_regardless_of_count(
    spark, caplog, tmp_path, count
):
    paths = [f"drop/{i}.csv" for i in range(count)]
    read_log_folders(
        spark,
        write_tables(tmp_path, {"log_lines": [(path, 1, '"') for path in paths]}),
        str(tmp_path),
    )
    assert sorted(message.partition(":")[0] for message in caplog.messages) == sorted(
        ["drop", *paths]
    )
    notices_df = read_csv(spark, f"{tmp_path}/log_folder_notices")
    assert_rows_equal(notices_df.select("path"), [(path,) for path in ["drop", *paths]])


def test_merged_schema_supports_over_1000_columns(spark, tmp_path):
    columns = [f"c{i}" for i in range(1002)]
    for part, header in {"a": columns[:501], "b": columns[501:]}.items():
        (tmp_path / f"{part}.csv").write_text(
            f"{','.join(header)}\n{','.join(part * len(header))}\n"
        )
    loaded_df = load_csv_by_name(spark, str(tmp_path))
    assert loaded_df.columns == columns
    assert_rows_equal(loaded_df.select("c0", "c1001"), [("a", None), (None, "b")])


def test_load_csv_by_name_reads_multiline_values_across_input_splits(
    spark, tmp_path, configured
):
    texts = [*EDGE_CASE_STRINGS, "\n\n", 'a"\n"b', "ends\r", "many\r\nlines\n" * 900]
    df = create_dataframe(
        spark,
        [(text, index, text) for index, text in enumerate(texts)],
        "a string, n int, b string",
    )
    save_csv(df.coalesce(1), str(tmp_path / "t"))
    with configured({"spark.sql.files.maxPartitionBytes": "9000"}):
        loaded_df = load_csv_by_name(spark, str(tmp_path / "t"), df.schema)
    assert_rows_equal(
        loaded_df,
        [(text or None, index, text or None) for index, text in enumerate(texts)],
    )


def test_only_files_with_malformed_quoting_are_skipped(spark, tmp_path, caplog):
    write_file(tmp_path / "windows.csv", "a,b\r", '"x\r', 'y",1\r', "z,2\r")
    write_file(
        tmp_path / "stray.csv", "a,b", '"sound', 'value",1', '5" disk,2', '3" disk,3'
    )
    write_file(tmp_path / "cut.csv", "a,b", '"sound', 'value",1', '"never', "closed,2")
    assert_rows_equal(
        load_csv_by_name(spark, str(tmp_path)), [("x\r\ny", "1"), ("z", "2")]
    )
    assert (
        "stray.csv: skipped, bad line 4" in caplog.text
        and "cut.csv: skipped, bad line 4" in caplog.text
    )


def test_line_numbers_are_consecutive_across_input_splits(spark, tmp_path, configured):
    lines = [
        "" if line_number % 7 == 0 else f"line {line_number}"
        for line_number in range(1, 2001)
    ]
    paths = ["a b+c%20.csv", "deep/é/d.csv"]
    for path in paths:
        write_file(tmp_path / path, *lines)
    with configured({"spark.sql.files.maxPartitionBytes": "2000"}):
        lines_df = read_lines(spark, str(tmp_path), keep_own_name=False)
    assert_rows_equal(
        lines_df,
        [
            (path, line_number, line)
            for path in paths
            for line_number, line in enumerate(lines, 1)
        ],
    )
