"""Tests for CSV with multiline quoted fields. All files are synthetic, and some are intentionally malformed."""

import random
from datetime import UTC, datetime

import pytest
from pyspark.sql.types import StructType

from fitloom.plans import text_folders
from fitloom.sources.quoted_csv import read_quoted_csv


@pytest.fixture(scope="module")
def tiny_splits(spark):
    """Return a session with 300-byte input splits and Arrow batches of three lines."""
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "300")
    session.conf.set("spark.sql.files.maxPartitionNum", "4")
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "3")
    return session


def collect_sorted_rows(df):
    rows = [tuple(row.values()) for row in df.toArrow().to_pylist()]
    return sorted((path.rsplit("/", 1)[1], *values) for path, *values in rows)


def write(directory, **files):
    directory.mkdir(exist_ok=True)
    for name, content in files.items():
        (directory / name).write_bytes(content.encode())
    return str(directory)


def test_arbitrary_text_round_trips_across_split_boundaries(tiny_splits, tmp_path):
    rng, files, expected = random.Random(0), {}, []
    tokens = [
        '"',
        '""',
        ",",
        "\n",
        "\r\n",
        "\r",
        "\n\n",
        "\\",
        '\\"',
        " ",
        "é",
        "🙂",
        "word",
        '",\n1,"',
        "\u2028",
        "\0",
    ]
    for name, line_ending in (("unix", "\n"), ("windows", "\r\n")):
        files[name] = f'id,"te,xt",note{line_ending}'
        for row_id in range(60):
            texts = [
                rng.choice(
                    [None, "", "".join(rng.choices(tokens, k=rng.choice([3, 200])))]
                )
                for _ in "ab"
            ]
            expected.append((name, files[name].count("\n") + 1, row_id, *texts))
            quoted = [
                "" if text is None else '"' + text.replace('"', '""') + '"'
                for text in texts
            ]
            files[name] += ",".join([str(row_id), *quoted]) + line_ending
    parsed = read_quoted_csv(tiny_splits, write(tmp_path, **files))

    assert parsed.records.dtypes[2:] == [
        ("id", "bigint"),
        ("te,xt", "string"),
        ("note", "string"),
    ]
    assert collect_sorted_rows(parsed.records) == expected
    assert parsed.rejects.count() == 0


def test_malformed_records_are_reported_with_file_and_line_number(
    tiny_splits, tmp_path
):
    malformed_csv = (
        'n|text\n1|"a|b"\n\nx|b\n2\n3|a"b"c\n4|"' + "long\n" * 200 + '"\n5|last'
    )
    input_dir = write(
        tmp_path,
        faults=malformed_csv,
        open='n|text\n6|"fine"\n7|"never\n' + "closed\n" * 99,
        empty="",
    )
    parsed = read_quoted_csv(
        tiny_splits,
        input_dir,
        StructType.fromDDL("text string, n int"),
        "|",
        max_record_bytes=500,
    )

    assert collect_sorted_rows(parsed.records) == [
        ("faults", 2, "a|b", 1),
        ("faults", 208, "last", 5),
        ("open", 2, "fine", 6),
    ]
    assert collect_sorted_rows(parsed.rejects) == [
        ("faults", 4, "x|b", "bad_n"),
        ("faults", 5, "2", "wrong_field_count"),
        ("faults", 6, '3|a"b"c', "stray_quote"),
        ("faults", 7, None, "too_long"),
        ("open", 3, None, "unclosed_quote"),
    ]


def test_supports_inferred_and_explicit_schemas(spark, tmp_path):
    input_dir = write(
        tmp_path,
        a='\ufeffn,x,flag,code,none,at\n1,2,True,"007",,2023-01-02 03:04:05\n-3,.5,false,"8",,\n',
    )
    explicit_schema_df = read_quoted_csv(
        spark, input_dir, StructType.fromDDL("code int, at timestamp")
    ).records

    assert collect_sorted_rows(read_quoted_csv(spark, input_dir).records)[1] == (
        "a",
        3,
        -3,
        0.5,
        False,
        "8",
        None,
        None,
    )
    assert collect_sorted_rows(explicit_schema_df)[0] == (
        "a",
        2,
        7,
        datetime(2023, 1, 2, 3, 4, 5, tzinfo=UTC),
    )


@pytest.mark.parametrize(
    ("files", "message"),
    [
        ({"a": "x\n", "b": "y\n"}, "different headers"),
        ({"a": "x,X\n"}, "must differ"),
        ({"a": "y\n"}, "no column x"),
    ],
)
def test_rejects_invalid_headers(spark, tmp_path, files, message):
    with pytest.raises(ValueError, match=message):
        read_quoted_csv(spark, write(tmp_path, **files), StructType.fromDDL("x int"))


@pytest.mark.parametrize("documents", [0, 1])
def test_ingest_job_handles_large_record_and_empty_input(
    spark, tmp_path, out, documents
):
    text = 'a "quoted", line\n' * 200_000
    content = f'doc_id,text,lang,source,n_chars\n7,"{text.replace('"', '""')}","",,3\n'
    write(tmp_path / "documents", **dict([("a.csv", content)] * documents))
    ingested_df = text_folders.multiline_csv_ingest(spark, str(tmp_path), out)

    assert (
        collect_sorted_rows(ingested_df)
        == [("a.csv", 2, 7, text, "", None, 3)] * documents
    )
    assert [
        spark.read.parquet(f"{out}/{name}").count() for name in ("documents", "rejects")
    ] == [documents, 0]
