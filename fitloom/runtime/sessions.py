"""Per-action Spark config overrides that do not affect other jobs in the session."""

import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame


def with_settings(df: DataFrame, settings: Mapping[str, str]) -> DataFrame:
    """Rebind a batch or streaming DataFrame to a new session with the same config, overridden by `settings`."""
    spark = df.sparkSession
    isolated_session = spark.newSession()
    inherited_conf = isolated_session.conf.getAll
    session_overrides = {
        key: value
        for key, value in spark.conf.getAll.items()
        if inherited_conf.get(key) != value
    }
    for key, value in {**session_overrides, **settings}.items():
        isolated_session.conf.set(key, value)
    view_name = f"moved_{uuid.uuid4().hex}"
    df.createGlobalTempView(view_name)
    try:
        return isolated_session.table(
            f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        spark.catalog.dropGlobalTempView(view_name)
