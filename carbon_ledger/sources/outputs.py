"""Read and write published outputs: CSV tables and JSON records, each stored as a directory of part files."""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import BooleanType, StringType, StructField, StructType

from carbon_ledger.errors import MissingOutputsError
from carbon_ledger.functions.text import truthy
from carbon_ledger.plans.concurrency import run_concurrently
from carbon_ledger.sources.filesystem import exists, is_file

# Escape quotes by doubling them, as in standard CSV. Spark's defaults escape with a backslash and trim every value.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "multiLine": True,
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# An explicit line separator lets carriage returns inside values round-trip unchanged.
_FORMAT_OPTIONS = {
    "csv": {**_CSV_OPTIONS, "lineSep": "\n"},
    "json": {"ignoreNullFields": False},
}


@dataclass(frozen=True)
class OutputFolder:
    """A directory of outputs whose extensions set their format, e.g. `growth_targets.csv` or `source_audit.json`."""

    spark: SparkSession
    path: str

    def write(
        self, outputs: Mapping[str, DataFrame], partition_by: Sequence[str] = ()
    ) -> None:
        """Write `outputs` concurrently, preserving row order. Only outputs with the same names are overwritten."""
        run_concurrently(
            self.spark,
            *(
                partial(self._write, name, df, partition_by)
                for name, df in outputs.items()
            ),
        )

    def read(self, name: str, schema: StructType | str) -> DataFrame:
        """Read an output. CSV cannot distinguish '' from null, so null strings are returned as ''.

        An output may also be a single file written by an external tool. In that case JSON may be pretty-printed, and
        CSV columns are matched by position rather than by header name.
        """
        schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        path = f"{self.path}/{name}"
        read_fn = self._read_json if file_format(name) == "json" else self._read_csv
        return read_fn(path, schema, is_external=is_file(self.spark, path))

    def require(self, names: Iterable[str]) -> None:
        """Check that all named outputs exist, raising a single `MissingOutputsError` that lists any missing ones."""
        if missing := [
            name for name in names if not exists(self.spark, f"{self.path}/{name}")
        ]:
            raise MissingOutputsError(
                f"{self.path} lacks the outputs {', '.join(missing)}."
            )

    def _read_csv(self, path: str, schema: StructType, is_external: bool) -> DataFrame:
        boolean_cols = [
            field.name for field in schema if isinstance(field.dataType, BooleanType)
        ]
        csv_fields = [
            (
                StructField(field.name, StringType())
                if field.name in boolean_cols
                else field
            )
            for field in schema
        ]
        options = _CSV_OPTIONS if is_external else _FORMAT_OPTIONS["csv"]
        df = self.spark.read.csv(
            path,
            StructType(csv_fields),
            mode="FAILFAST",
            enforceSchema=is_external,
            **options,
        )
        return df.fillna("").withColumns(
            {column: truthy(col(column)) for column in boolean_cols}
        )

    def _read_json(self, path: str, schema: StructType, is_external: bool) -> DataFrame:
        if not is_external:
            return self.spark.read.json(path, schema, mode="FAILFAST")
        # External tools may write a count as 4.0, which an integer schema rejects, so infer the schema and then cast.
        df = self.spark.read.json(path, mode="FAILFAST", multiLine=True)
        return df.select(*(col(field.name).cast(field.dataType) for field in schema))

    def _write(self, name: str, df: DataFrame, partition_by: Sequence[str]) -> None:
        fmt = file_format(name)
        writer = df.write.option("partitionOverwriteMode", "static")
        writer.save(
            f"{self.path}/{name}",
            fmt,
            "overwrite",
            list(partition_by) or None,
            **_FORMAT_OPTIONS[fmt],
        )


def file_format(name: str) -> str:
    """Infer an output's file format from its extension."""
    extension = name.rpartition(".")[2]
    if extension not in _FORMAT_OPTIONS:
        raise ValueError(f"The output {name} must end in .csv or .json.")
    return extension
