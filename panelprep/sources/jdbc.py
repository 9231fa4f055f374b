"""JDBC access to relational databases."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession


def sql_name(name: str) -> str:
    """Quote ``name`` as a standard SQL identifier, preserving its case."""
    return '"' + name.replace('"', '""') + '"'


@dataclass(frozen=True)
class Database:
    """Connection settings for a database. ``properties`` are JDBC options such as ``user``."""

    url: str = field(repr=False)
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    max_connections: int = 8

    def read(
        self, spark: SparkSession, table: str, split_by: str | None = None
    ) -> DataFrame:
        """Read a full table, in parallel range partitions if ``split_by`` names an indexed numeric or date column.

        The first and last ranges are unbounded and the first includes nulls, so every row is read exactly once.
        """

        def load(**options: object) -> DataFrame:
            return (
                spark.read.format("jdbc")
                .options(url=self.url, **self.properties)
                .options(**options)
                .load()
            )

        options = {
            "dbtable": table,
            "fetchsize": self.properties.get("fetchsize", 10_000),
        }
        if split_by:
            quoted_col = sql_name(split_by)
            low, high = load(
                query=f"SELECT MIN({quoted_col}) AS low, MAX({quoted_col}) AS high FROM {table}"
            ).first()
            if low is not None:
                options.update(
                    partitionColumn=split_by,
                    lowerBound=low,
                    upperBound=high,
                    numPartitions=self.max_connections,
                )
        return load(**options)

    @contextmanager
    def transaction(self, spark: SparkSession) -> Iterator:
        """Yield a ``java.sql.Connection``, committing on success and rolling back on error."""
        properties = spark._jvm.java.util.Properties()
        for name, value in self.properties.items():
            properties.setProperty(name, str(value))
        connection = spark._jvm.java.sql.DriverManager.getConnection(
            self.url, properties
        )
        try:
            connection.setAutoCommit(False)
            yield connection
            connection.commit()
        except BaseException:
            connection.rollback()
            raise
        finally:
            connection.close()

    def execute(self, spark: SparkSession, *statements: str) -> None:
        """Execute statements that return no rows in a single atomic transaction."""
        with self.transaction(spark) as connection:
            for statement in statements:
                connection.createStatement().execute(statement)

    def table_names(self, spark: SparkSession) -> list[str]:
        """Return the sorted, lowercase names of the tables in the connection's schema."""
        with self.transaction(spark) as connection:
            tables = connection.getMetaData().getTables(
                None, connection.getSchema(), "%", None
            )
            names = []
            while tables.next():
                if tables.getString("TABLE_TYPE") == "TABLE":
                    names.append(tables.getString("TABLE_NAME").lower())
        return sorted(names)
