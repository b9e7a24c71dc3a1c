"""File formats for stored tables and exports."""

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType


@dataclass(frozen=True)
class FileFormat:
    """A Spark data source with the read and write options needed for a lossless round trip."""

    source: str
    write_options: dict = field(default_factory=dict)
    read_options: dict = field(default_factory=dict)

    def read(self, spark: SparkSession, path: str, schema: StructType) -> DataFrame:
        """Read the files at ``path`` with the given schema."""
        return (
            spark.read.format(self.source)
            .options(**self.read_options)
            .schema(schema)
            .load(path)
        )

    def writer(self, df: DataFrame) -> DataFrameWriter:
        """Return a writer for ``df`` configured with this format."""
        return df.write.format(self.source).options(**self.write_options)


def _csv_format(header: bool) -> FileFormat:
    dialect = {
        "header": header,
        "escape": '"',
        "lineSep": "\n",
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
    }
    # Nulls are written as empty fields and empty strings as "". The reader parses both as null unless
    # nullValue is set to something else, so use a sentinel made of Unicode noncharacters.
    return FileFormat(
        "csv", dialect, {**dialect, "multiLine": True, "nullValue": "\ufdd0\ufdd1"}
    )


PARQUET = FileFormat("parquet")
CSV_WITH_HEADER = _csv_format(header=True)
CSV_WITHOUT_HEADER = _csv_format(header=False)
