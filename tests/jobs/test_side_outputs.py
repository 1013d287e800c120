"""Check that each job's side outputs (reports and tables) are consistent with its main result."""

import numpy as np
import pytest
from numpy.testing import assert_allclose

from fitloom.plans import admissions, creatures, training_logs
from tests.support import collect, read_frame, read_report


def test_winning_settings_match_best_run_params(spark, small_dir, out):
    runs = collect(training_logs.early_stopping_selection(spark, small_dir, out))

    params = read_frame(small_dir, "training_log").groupby("run_id").params.first()
    best_params = (
        collect(spark.read.parquet(f"{out}/winning_settings"))
        .set_index("run_id")
        .params
    )
    assert best_params.to_dict() == params[runs.run_id[runs.is_best]].to_dict() != {}


@pytest.mark.parametrize(
    ("job", "label"),
    [
        (creatures.creature_prepare, "is_legendary"),
        (creatures.stratified_split, "is_legendary"),
    ],
)
def test_class_balance_and_feature_names(spark, small_dir, out, job, label):
    rows = collect(job(spark, small_dir, out))

    positive_rates = read_report(out, "class_balance").set_index("split").positive_share
    assert positive_rates.to_dict() == pytest.approx(
        {**rows.groupby("split")[label].mean(), "all": rows[label].mean()}
    )
    if "features" in rows:
        assert read_report(out, "feature_names").feature.nunique() == len(
            rows.features[0]
        )


def test_reported_mse_matches_network_and_linear_predictions(spark, small_dir, out):
    result = collect(admissions.admissions_network_vs_linear(spark, small_dir, out))

    errors = read_report(out, "test_errors").set_index("model").mse
    assert_allclose(
        errors, [((result[name] - result.actual) ** 2).mean() for name in errors.index]
    )
    assert (len(errors), len(read_report(out, "training_curves"))) == (2, 20)
