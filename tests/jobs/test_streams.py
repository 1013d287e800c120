"""Check that streaming jobs match the batch results regardless of micro-batch boundaries and restarts."""

from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from fitloom.plans.sql import load_statement
from fitloom.sources.outputs import JobOutput
from fitloom.sources.tables import stream_table
from fitloom.streaming import epochs, feeds, sinks
from tests.support import assert_same_table, collect, connect


def run_stream_with_restarts(spark, job, source_dir, table, tmp_path):
    """Stream the table as three files, restarting the job after each and forcing a replay of the second batch."""
    rows = pq.read_table(f"{source_dir}/{table}.parquet")
    input_dir = tmp_path / "in" / f"{table}.parquet"
    input_dir.mkdir(parents=True)
    (input_dir.parent / "network_weights.parquet").write_bytes(
        Path(source_dir, "network_weights.parquet").read_bytes()
    )
    assert job(spark, str(input_dir.parent), str(tmp_path / "out")).isEmpty()
    for batch_id, row_indices in enumerate(np.array_split(np.arange(rows.num_rows), 3)):
        pq.write_table(rows.take(row_indices), input_dir / f"{batch_id}.parquet")
        result = job(spark, str(input_dir.parent), str(tmp_path / "out"))
        if batch_id == 1:
            # Delete the commit marker to simulate a crash between writing the batch and committing it.
            commit_markers = list(tmp_path.glob("out/*_progress/commits/*1*"))
            assert commit_markers
            for marker in commit_markers:
                marker.unlink()
    return result


@pytest.mark.parametrize(
    ("job", "table"),
    [
        (feeds.stream_daily_sequences, "power_readings"),
        (feeds.stream_epoch_metrics, "training_log"),
    ],
)
def test_upserted_table_matches_batch_sql(
    spark, odd_dir, tmp_path, monkeypatch, job, table
):
    monkeypatch.setattr(sinks, "FEWEST_CHANGES", 2)
    result = run_stream_with_restarts(spark, job, odd_dir, table, tmp_path)

    assert_same_table(
        result.toArrow(),
        connect(odd_dir).sql(load_statement(job.__name__)).to_arrow_table(),
    )
    assert list(tmp_path.glob("out/*/snapshot-*"))
    assert "RocksDB" in next(tmp_path.glob("out/*_progress/offsets/0")).read_text()
    assert "RocksDB" not in spark.conf.get(
        "spark.sql.streaming.stateStore.providerClass"
    )


def test_long_epoch_keeps_one_state_row_per_step_block(spark, odd_dir, out):
    totals = epochs.block_totals(
        stream_table(spark, odd_dir, "training_log"), steps_per_block=2
    )
    blocks = sinks.upsert_stream(
        totals, epochs.BLOCK_KEY, JobOutput(spark, out), "epochs"
    )
    expected = (
        connect(odd_dir).sql(load_statement("stream_epoch_metrics")).to_arrow_table()
    )

    assert expected.num_rows < blocks.count() < sum(expected["n_steps"].to_pylist())
    assert_same_table(epochs.epoch_metrics_from_blocks(blocks).toArrow(), expected)


def test_compacts_old_versions_and_ignores_incomplete_snapshots(spark, out):
    def make_batch(version):
        return spark.range(version, version + 2).selectExpr(
            "nullif(id, 0) AS key", f"{version} AS value"
        )

    table = sinks.UpsertedTable(spark, out, make_batch(0).schema, ["key"])
    for version in range(5):
        table.upsert(make_batch(version), version)
    Path(out, "snapshot-9-unfinished").mkdir()

    assert dict(table.read().collect()) == {None: 0, 1: 1, 2: 2, 3: 3, 4: 4, 5: 4}
    assert {path.name.rsplit("-", 1)[0] for path in Path(out).iterdir()} == {
        "changes-4",
        "snapshot-3",
        "snapshot-9",
    }
