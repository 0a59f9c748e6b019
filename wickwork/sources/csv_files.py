"""Read and write CSV files with lossless round trips.

Nulls are written as empty fields and empty strings as ``""``. Quotes are escaped by doubling,
whitespace and line breaks are preserved, and timestamps are timezone-naive with microsecond
precision.
"""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

_CSV_OPTIONS = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss[.SSSSSS]",
}
_CORRUPT_RECORD_COLUMN = "_damaged_record"


class MalformedCsvError(ValueError):
    """Raised when CSV records don't match the declared schema."""


def write_csv(df: DataFrame, path: str, *, header: bool = False) -> None:
    """Write ``df`` as a directory of CSV part files, overwriting any existing output."""
    df.write.mode("overwrite").options(**_CSV_OPTIONS, header=header, lineSep="\n").csv(
        path
    )


def read_csv_fields(spark: SparkSession, path: str) -> DataFrame:
    """Read headerless CSV as strings, inferring the column count from the first record."""
    return spark.read.options(**_CSV_OPTIONS, multiLine=True, lineSep="\n").csv(path)


def read_csv(
    spark: SparkSession, path: str, schema: StructType, *, header: bool = False
) -> DataFrame:
    """Read CSV, validating every record against ``schema``."""
    reader = spark.read.options(
        **_CSV_OPTIONS,
        header=header,
        enforceSchema=not header,
        multiLine=True,
        # Use a unique null sentinel, otherwise Spark also reads "" as null.
        nullValue=uuid.uuid4().hex,
        columnNameOfCorruptRecord=_CORRUPT_RECORD_COLUMN,
    )
    if not header:
        reader = reader.option("lineSep", "\n")
    df = reader.schema(
        StructType(list(schema)).add(_CORRUPT_RECORD_COLUMN, "string")
    ).csv(path)
    # Spark parses only the columns a query uses, so reference them all to prevent column pruning.
    num_corrupt, sample, *_ = df.agg(
        F.count(_CORRUPT_RECORD_COLUMN),
        F.first(_CORRUPT_RECORD_COLUMN, ignorenulls=True),
        *map(F.count, schema.names),
    ).first()
    if num_corrupt:
        raise MalformedCsvError(
            f"{num_corrupt} records in {path} don't fit {schema.simpleString()}, such as {sample!r}"
        )
    return df.drop(_CORRUPT_RECORD_COLUMN)
