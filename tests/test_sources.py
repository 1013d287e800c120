"""Tests for source readers, job outputs and the CLI."""

import json

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.types import StructType

from fitloom import __main__ as command_line
from fitloom.runtime.bounded import create_local_df
from fitloom.sources import lines
from fitloom.sources.outputs import JobOutput
from fitloom.sources.tables import read_csv, read_table
from tests.support import assert_same_table, collect, read_frame, read_report


def make_line_table(spark, *files):
    rows = [
        (file_id, line_no, line)
        for file_id, text in enumerate(files)
        for line_no, line in enumerate(text, 1)
    ]
    return create_local_df(
        spark, rows[::-1], "file_id bigint, line_no int, line string"
    )


@pytest.mark.parametrize(
    "name", ["passengers", "creatures", "curve_points", "power_readings"]
)
def test_read_table_ignores_csv_column_order(spark, small_dir, tmp_path, name):
    df = read_table(spark, small_dir, name)
    options = {
        "header": True,
        "escape": '"',
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
    }
    df.select(df.columns[::-1]).repartition(2).write.options(**options).csv(
        f"{tmp_path}/{name}.csv"
    )

    expected_df = df.replace("", None)
    assert_same_table(
        read_table(spark, str(tmp_path), name).toArrow(),
        expected_df.toArrow(),
        tolerance=0,
    )


@pytest.mark.parametrize("kind", ["csv", "parquet"])
def test_read_table_raises_on_missing_column(spark, small_dir, tmp_path, kind):
    points_pdf = read_frame(small_dir, "curve_points").drop(columns="y_test")
    getattr(points_pdf, f"to_{kind}")(tmp_path / f"curve_points.{kind}", index=False)

    with pytest.raises(ValueError, match="Missing columns: y_test"):
        read_table(spark, str(tmp_path), "curve_points")


def test_read_table_treats_naive_timestamps_as_utc(spark, small_dir, tmp_path):
    log_pdf = read_frame(small_dir, "training_log").head(5)
    log_pdf.assign(logged_at=log_pdf.logged_at.dt.tz_localize(None)).to_parquet(
        tmp_path / "training_log.parquet"
    )

    assert (
        collect(read_table(spark, str(tmp_path), "training_log")).logged_at.tolist()
        == log_pdf.logged_at.tolist()
    )


def test_read_csv_infers_schema_with_special_characters_in_column_names(
    spark, tmp_path
):
    (tmp_path / "t.csv").write_text("Serial No.;Share(%) \n1;0.5\n")

    assert read_csv(spark, str(tmp_path / "t.csv"), sep=";").dtypes == [
        ("Serial No.", "int"),
        ("Share(%) ", "double"),
    ]


def test_read_lines_preserves_line_numbers_across_file_splits(spark, tmp_path):
    for filename, num_lines in (("a", 3000), ("b", 2)):
        (tmp_path / filename).write_text(
            "".join(f"{line_no}\n" for line_no in range(1, num_lines + 1))
        )
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", 2000)

    lines_pdf = collect(lines.read_lines(session, str(tmp_path)))
    assert len(lines_pdf) == 3002
    assert (lines_pdf.line.astype(int) == lines_pdf.line_no).all()


def test_parse_numeric_csv_returns_valid_records_and_reject_reasons(spark):
    # The malformed lines are synthetic test data.
    text = [
        "1,1",
        " 7 ,\t2.5\r",
        " \r",
        "1",
        "1,2,3",
        "1234567890,1",
        "1,.5",
        "1,NaN",
        "-1,1",
        "١,1",
        "7,2.5",
    ]
    parsed = lines.parse_numeric_csv(
        make_line_table(spark, text), StructType.fromDDL("`No.` int, `A b ` double")
    )

    assert collect(parsed.records, "line_no")[
        ["line_no", "no", "a_b"]
    ].values.tolist() == [[2, 7, 2.5], [11, 7, 2.5]]
    expected_reasons = ["wrong_field_count"] * 2 + [
        "bad_no",
        "bad_a_b",
        "bad_a_b",
        "bad_no",
        "bad_no",
    ]
    assert collect(parsed.rejects, "line_no").reason.tolist() == expected_reasons


def test_parse_wrapped_records_groups_lines_across_blocks_without_realigning(
    spark, monkeypatch
):
    monkeypatch.setattr(lines, "LINES_PER_BLOCK", 3)
    # The malformed lines are synthetic test data.
    first_file = [
        "9 9",
        "1\t 2",
        "",
        " -3.5\r",
        "1",
        "2",
        "1 NA",
        "3",
        "4 5",
        "6",
        "7 8",
    ]
    parsed = lines.parse_wrapped_records(
        make_line_table(spark, first_file, ["title", "7 8", "9"]), 1, (2, 1)
    )

    assert sorted(map(tuple, parsed.records.collect())) == [
        (0, 1, [1, 2, -3.5]),
        (0, 4, [4, 5, 6]),
        (1, 1, [7, 8, 9]),
    ]
    expected_reasons = (
        ["wrong_token_count"] * 2 + ["not_a_number"] * 2 + ["incomplete_record"]
    )
    assert collect(parsed.rejects, "line_no").reason.tolist() == expected_reasons


def test_job_output_does_not_overwrite_existing_table(spark, out):
    output = JobOutput(spark, out)
    original_df = output.table("ids", spark.range(3))

    with pytest.raises(AnalysisException, match="already exists"):
        output.table("ids", spark.range(5))
    assert original_df.count() == 3


def test_report_preserves_null_fields(spark, out):
    JobOutput(spark, out).report(
        summary=create_local_df(spark, [(1, None)], "a int, b double")
    )

    assert json.loads(spark.read.text(f"{out}/summary").first().value) == {
        "a": 1,
        "b": None,
    }


def test_cli_writes_result_and_reports(spark, small_dir, out, monkeypatch):
    monkeypatch.setattr(command_line, "build_session", lambda: spark)
    command_line.main(["polynomial_features", small_dir, out])

    assert spark.read.parquet(f"{out}/result").count() == len(
        read_frame(small_dir, "creatures")
    )
    assert read_report(out, "term_names").feature[5] == "height_m*weight_kg"
