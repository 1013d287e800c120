"""Base classes for dataclass-based `pyspark.ml` stages that can be used in and saved with a `Pipeline`."""

import json
from dataclasses import fields

from pyspark.ml import Estimator, Model
from pyspark.ml.param import Params
from pyspark.ml.util import (
    DefaultParamsReader,
    MLReadable,
    MLReader,
    MLWritable,
    MLWriter,
)
from pyspark.sql import DataFrame

from fitloom.runtime.bounded import create_local_df


class _Stage(MLWritable, MLReadable):
    """Persistence mixin that saves DataFrame fields as Parquet and all other fields as JSON."""

    def __post_init__(self) -> None:
        Params.__init__(self)

    def saved_state(self) -> dict:
        """Return the state to save, which defaults to the dataclass fields."""
        return {field.name: getattr(self, field.name) for field in fields(self)}

    @classmethod
    def from_saved_state(cls, **state) -> "_Stage":
        """Restore a stage from the output of `saved_state`."""
        return cls(**state)

    def write(self) -> MLWriter:
        return _StageWriter(self)

    @classmethod
    def read(cls) -> MLReader:
        return _StageReader(cls)


class Learner(Estimator, _Stage):
    """An estimator whose dataclass fields hold its parameters."""


class Fitted(Model, _Stage):
    """A transformer whose dataclass fields hold all of its fitted state."""


class _StageWriter(MLWriter):
    def __init__(self, stage: _Stage):
        super().__init__()
        self._stage = stage

    def saveImpl(self, path: str) -> None:
        values = self._stage.saved_state()
        tables = [
            name for name, value in values.items() if isinstance(value, DataFrame)
        ]
        for name in tables:
            values.pop(name).write.parquet(f"{path}/{name}")
        cls = type(self._stage)
        # The pipeline reader uses the "class" key to resolve the class that loads each stage.
        metadata = json.dumps(
            {
                "class": f"{cls.__module__}.{cls.__name__}",
                "values": values,
                "tables": tables,
            }
        )
        create_local_df(self.sparkSession, [(metadata,)], "value string").write.text(
            f"{path}/metadata"
        )


class _StageReader(MLReader):
    def __init__(self, stage_class: type):
        super().__init__()
        self._stage_class = stage_class

    def load(self, path: str) -> _Stage:
        metadata = DefaultParamsReader.loadMetadata(path, self.sparkSession)
        tables = {
            name: self.sparkSession.read.parquet(f"{path}/{name}")
            for name in metadata["tables"]
        }
        return self._stage_class.from_saved_state(**metadata["values"], **tables)
