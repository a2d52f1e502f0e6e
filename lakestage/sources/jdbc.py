"""JDBC extracts and pushed-down queries.

``JdbcSource`` carries the connection settings. ``extract`` reads a whole table
and can split the read over several connections by a numeric column or by a
list of predicates; bounds only split rows, they never filter them. ``query``
has the database evaluate SQL in its own dialect so that only the result rows
travel. Staging keys are computed in Spark (see ``operators.keys``) so they
work the same on every source and keep Spark's pushdown of later filters.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession


@dataclass(frozen=True)
class JdbcSource:
    url: str
    user: str | None = None
    password: str | None = None
    driver: str | None = None
    schema: str | None = None
    fetch_size: int = 10_000
    options: Mapping[str, str] = field(default_factory=dict)

    def _reader(self, spark: SparkSession):
        reader = spark.read.format("jdbc").option("url", self.url).option("fetchsize", str(self.fetch_size))
        for key, value in (("user", self.user), ("password", self.password), ("driver", self.driver)):
            if value is not None:
                reader = reader.option(key, value)
        for key, value in self.options.items():
            reader = reader.option(key, value)
        return reader

    def quote(self, spark: SparkSession, identifier: str) -> str:
        """Quote an identifier the way the database's Spark JDBC dialect does."""
        dialect = spark.sparkContext._jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(self.url)
        return str(dialect.quoteIdentifier(identifier))

    def qualified(self, table: str) -> str:
        """The table name with the source's schema, if any."""
        return f"{self.schema}.{table}" if self.schema else table

    def extract(
        self,
        spark: SparkSession,
        table: str,
        partition_column: str | None = None,
        lower_bound: int | None = None,
        upper_bound: int | None = None,
        num_partitions: int | None = None,
        predicates: Sequence[str] | None = None,
    ) -> DataFrame:
        """Read a whole table, in parallel when a split is given."""
        reader = self._reader(spark).option("dbtable", self.qualified(table))
        if predicates:
            props = {k: v for k, v in (("user", self.user), ("password", self.password), ("driver", self.driver)) if v}
            props.update(self.options)
            props["fetchsize"] = str(self.fetch_size)
            return spark.read.jdbc(self.url, self.qualified(table), predicates=list(predicates), properties=props)
        if partition_column is not None:
            if lower_bound is None or upper_bound is None or not num_partitions:
                raise ValueError("a partitioned extract needs lower_bound, upper_bound and num_partitions")
            reader = (
                reader.option("partitionColumn", partition_column)
                .option("lowerBound", str(lower_bound))
                .option("upperBound", str(upper_bound))
                .option("numPartitions", str(num_partitions))
            )
        return reader.load()

    def query(self, spark: SparkSession, sql: str) -> DataFrame:
        """Have the database run ``sql`` and return only its result."""
        return self._reader(spark).option("query", sql).load()

    def extract_parallel(self, spark: SparkSession, table: str, column: str, num_partitions: int) -> DataFrame:
        """Read a whole table over ``num_partitions`` connections split on a numeric ``column``.

        The bounds come from the database itself (``min``/``max`` pushed down as
        one small query); rows outside them, and rows with a null ``column``,
        still land in the first or last partition, so nothing is filtered.
        """
        col = self.quote(spark, column)
        name = ".".join(self.quote(spark, part) for part in self.qualified(table).split("."))
        bounds = self.query(spark, f"select min({col}) as lo, max({col}) as hi from {name}").first()
        if bounds is None or bounds[0] is None:
            return self.extract(spark, table)
        lo, hi = int(bounds[0]), int(bounds[1])
        if hi <= lo or num_partitions <= 1:
            return self.extract(spark, table)
        return self.extract(spark, table, partition_column=column, lower_bound=lo, upper_bound=hi,
                            num_partitions=num_partitions)
