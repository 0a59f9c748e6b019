"""Read and write relational database tables over JDBC."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wickwork.operators.rows import create_empty_df

_PARTITION_OPTIONS = ("partitionColumn", "lowerBound", "upperBound")


@dataclass(frozen=True)
class JdbcTable:
    """A database table with a declared schema.

    ``options`` are passed to Spark's JDBC source: credentials, ``batchsize`` and, for parallel
    reads, ``partitionColumn``, ``lowerBound``, ``upperBound`` and ``numPartitions``.
    """

    spark: SparkSession
    url: str = field(repr=False)
    name: str
    schema: StructType
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def create(self) -> Self:
        """Create the table if it doesn't exist. Fails fast if the database is unreachable."""
        return self.append(create_empty_df(self.spark, self.schema))

    def append(self, df: DataFrame, *, laid_out: bool = False) -> Self:
        """Append rows. Each task opens a connection, so rebalance unless ``laid_out`` is set."""
        df = self._declared(df if laid_out else df.hint("rebalance"))
        df.write.save(
            format="jdbc", mode="append", dbtable=self.name, **self._options()
        )
        return self

    def read(self) -> DataFrame:
        """Read the table with predicate pushdown and column pruning."""
        reader = self.spark.read.format("jdbc").options(
            **self._options(), dbtable=self.name
        )
        return self._declared(reader.load())

    def read_where(self, predicates: Sequence[str]) -> DataFrame:
        """Read one partition per predicate. They must be disjoint and in the database's dialect."""
        options = self._unsplit_options()
        df = self.spark.read.jdbc(
            self.url, self.name, predicates=predicates, properties=options
        )
        return self._declared(df)

    def query(self, sql: str) -> DataFrame:
        """Run a query in the database. Intended for small result sets."""
        return self.spark.read.load(format="jdbc", query=sql, **self._unsplit_options())

    def _unsplit_options(self) -> dict[str, str]:
        return {
            key: value
            for key, value in self._options().items()
            if key not in _PARTITION_OPTIONS
        }

    def _options(self) -> dict[str, str]:
        return {"url": self.url, "preferTimestampNTZ": "true", **self.options}

    def _declared(self, df: DataFrame) -> DataFrame:
        return df.select(
            [F.col(c.name).cast(c.dataType).alias(c.name) for c in self.schema]
        )
