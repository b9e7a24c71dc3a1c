"""Base class and persistence helpers for the library's custom ``pyspark.ml`` pipeline stages."""

from collections.abc import Callable
from typing import Any, ClassVar, Self

from pyspark.ml.param import Param, Params
from pyspark.ml.util import (
    DefaultParamsReadable,
    DefaultParamsReader,
    DefaultParamsWritable,
    DefaultParamsWriter,
    MLReader,
    MLWriter,
)
from pyspark.sql import SparkSession

from formguide.sources import folders


def param(
    name: str, doc: str, type_converter: Callable[[Any], Any] | None = None
) -> Param:
    """Create a ``Param`` to declare as a class attribute of a stage."""
    return Param(Params._dummy(), name, doc, type_converter)


class Stage(Params, DefaultParamsReadable, DefaultParamsWritable):
    """Base pipeline stage that takes keyword parameters and persists them along with any data files."""

    defaults: ClassVar[dict[str, Any]] = {}

    def __init__(self, **params: Any):
        super().__init__()
        self._setDefault(**self.defaults)
        self._set(**params)

    def write(self) -> MLWriter:
        """Return the writer used by ``save``."""
        return _Writer(self)

    @classmethod
    def read(cls) -> MLReader[Self]:
        """Return the reader used by ``load``."""
        return _Reader(cls)

    def save_files(self, spark: SparkSession, path: str) -> None:
        """Write data that is too large for a parameter to the stage's directory."""

    def open_files(self, spark: SparkSession, path: str) -> None:
        """Attach the data written by ``save_files`` to a newly loaded stage."""


class _Writer(DefaultParamsWriter):
    def saveImpl(self, path: str) -> None:
        """Write the data files before the metadata, so a partially written stage cannot be loaded."""
        self.instance.save_files(self.sparkSession, path)
        # The base class would start a Python worker for each core to write this single line of metadata.
        metadata = self._get_metadata_to_save(self.instance, self.sparkSession)
        folders.write_text(self.sparkSession, f"{path}/metadata/part-00000", metadata)


class _Reader(DefaultParamsReader):
    def load(self, path: str) -> Stage:
        stage = super().load(path)
        stage.open_files(self.sparkSession, path)
        return stage
