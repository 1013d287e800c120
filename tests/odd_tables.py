"""Edge-case copies of the input tables with extra nulls, duplicate rows, a hot key and shuffled row order."""

from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq

NON_NULL_COLUMNS = {
    "power_readings": "area_id country latitude longitude utc_timestamp",
    "passengers": "passenger_id",
    "creatures": "creature_id",
    "curve_points": "row_id",
    "biopsies": "biopsy_id",
    "plane_points": "point_id dataset",
    "admission_lines": "file_id line_no line",
    "housing_lines": "file_id line_no line",
    "images": "image_id dataset split height width channels",
    "model_scores": "image_id model",
    "training_log": "run_id search_id params epoch phase step batch_rows logged_at",
    "network_weights": "tensor shape weights",
}
TABLES_ALLOWING_DUPLICATE_KEYS = ("power_readings", "model_scores", "training_log")
TABLES_ALLOWING_DUPLICATE_VALUES = (
    "passengers",
    "creatures",
    "curve_points",
    "biopsies",
    "plane_points",
    "images",
)


def write_edge_case_tables(source_dir: str, target_dir: Path) -> None:
    rng = np.random.default_rng(7)
    for name, non_null_columns in NON_NULL_COLUMNS.items():
        table = pq.read_table(f"{source_dir}/{name}.parquet")
        num_rows = table.num_rows
        for index, field in enumerate(table.schema):
            if field.name not in non_null_columns.split():
                table = table.set_column(
                    index,
                    field,
                    pc.if_else(rng.random(num_rows) < 0.004, None, table[index]),
                )
        hot_rows = table.drop_null().take(np.zeros(num_rows // 2, int))
        if name in TABLES_ALLOWING_DUPLICATE_KEYS:
            table = pa.concat_tables(
                [
                    table,
                    hot_rows,
                    table.take(rng.integers(num_rows, size=num_rows // 100)),
                ]
            )
        if name in TABLES_ALLOWING_DUPLICATE_VALUES:
            large_ids = pa.array(2**60 + np.arange(hot_rows.num_rows))
            table = pa.concat_tables(
                [table, hot_rows.set_column(0, table.field(0), large_ids)]
            )
        pq.write_table(
            table.take(rng.permutation(table.num_rows)), target_dir / f"{name}.parquet"
        )
