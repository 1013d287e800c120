"""Tests for selecting and reshaping columns whose names contain dots and spaces."""

import pytest

from fitloom.operators import projection
from fitloom.runtime.bounded import create_local_df


@pytest.fixture
def table(spark):
    rows = [(1, 0, 2.0, float("nan")), (2, 1, None, 4.0), (3, 1, 5.0, 6.0)]
    return create_local_df(
        spark, rows, "`No.` int, label int, `LOR ` double, lor_2 double"
    )


def test_selection_by_name_position_range_and_pattern(table):
    assert projection.select_columns(table, -1, "No.").columns == ["lor_2", "No."]
    assert projection.select_columns(table, slice("label", "LOR ")).columns == [
        "label",
        "LOR ",
    ]
    assert projection.select_columns(table, slice(None, -2)).columns == ["No.", "label"]
    assert projection.select_matching(table, "or").columns == ["lor_2"]


def test_drop_columns_raises_on_unknown_column(table):
    assert projection.drop_columns(table, 0, "LOR ").columns == ["label", "lor_2"]
    with pytest.raises(ValueError, match="Missing columns: LOR"):
        projection.drop_columns(table, "LOR")


def test_nan_and_null_are_treated_as_missing(table):
    assert [
        row.missing
        for row in projection.filter_incomplete_rows(table, table.columns).collect()
    ] == [["lor_2"], ["LOR "]]


def test_recode_applies_replacements_simultaneously(table):
    assert [
        row.label for row in projection.recode(table, "label", {0: 1, 1: 0}).collect()
    ] == [1, 0, 0]
    assert [
        row.label for row in projection.recode(table, "label", {0: None}).collect()
    ] == [None, 1, 1]


def test_join_on_row_key_keeps_unmatched_rows(spark, table):
    notes_df = create_local_df(spark, [(3, "c"), (4, "d")], "`No.` int, note string")

    assert projection.join_on_row_key(table, notes_df, "No.").count() == 4
    with pytest.raises(ValueError, match="label"):
        projection.join_on_row_key(table, table, "No.")


def test_assemble_and_unpack_features_round_trip(table):
    assembled_df = projection.assemble_features(table, ["No.", "LOR "])

    unpacked_df = projection.unpack_features(assembled_df, ["a.1", "b"]).select(
        "`a.1`", "b"
    )
    assert unpacked_df.collect() == [(1.0, 2.0), (2.0, None), (3.0, 5.0)]
