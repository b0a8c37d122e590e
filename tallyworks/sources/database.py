"""Read from and write to a relational database over JDBC."""

import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import closing, contextmanager
from dataclasses import dataclass, field
from datetime import date

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DecimalType, StructType

from tallyworks.functions.expressions import with_columns, literal
from tallyworks.sources.folders import checkpoint, is_local_mode

_DROPPED_SQL_STATE = "08006"
_DISABLE_LOCK_TIMEOUT_SQL = (
    "CALL SYSCS_UTIL.SYSCS_SET_DATABASE_PROPERTY('derby.locks.waitTimeout', '-1')"
)


@dataclass(frozen=True)
class Database:
    """JDBC connection settings and database limits.

    `properties` holds connection settings such as the user and password. `connections` caps the number of tasks that
    access the database concurrently. `decimal_digits` caps the decimal precision of tables created here; a value
    that overflows it fails the load.
    """

    spark: SparkSession
    url: str = field(repr=False)
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8
    decimal_digits: int = 38

    def read(self, table: str, schema: StructType, split_by: str) -> DataFrame:
        """Read a table in parallel, range-partitioned on the numeric or date column `split_by`.

        The first and last ranges are unbounded and the first includes nulls, so every row is read once. Filters on
        the result are pushed down to the database.
        """
        with self._connection() as connection:
            column = _quote_identifier(connection, split_by)
            lower_bound, upper_bound = _fetch_first_row(
                connection, f"SELECT MIN({column}), MAX({column}) FROM {table}"
            )
        custom_schema = ", ".join(
            f"`{column.name}` {column.dataType.simpleString()}" for column in schema
        )
        reader = self.spark.read.format("jdbc").options(
            **self._options(table), customSchema=custom_schema, fetchsize=10_000
        )
        if lower_bound is not None:
            reader = reader.options(
                partitionColumn=split_by, lowerBound=lower_bound, upperBound=upper_bound
            )
        return reader.load().select(*schema.names)

    def append(self, table: str, df: DataFrame) -> None:
        """Insert rows by column name, creating the table if needed. A retried task may insert duplicates."""
        writer = df.write.format("jdbc").options(
            **self._options(table), batchsize=10_000
        )
        if column_types := self._column_types(df.schema):
            writer = writer.option("createTableColumnTypes", column_types)
        writer.mode("append").save()

    def replace_date(self, table: str, snapshot_date: date, df: DataFrame) -> int:
        """Overwrite the rows for `snapshot_date` with `df` and return the number inserted. Rows must be distinct.

        Tasks write to a staging table. A single transaction then deletes the date's rows and inserts the staged ones,
        so readers see either the old snapshot or the new one, never a partial load.
        """
        snapshot_df = checkpoint(with_columns(df, date=literal(snapshot_date)))
        staging_table = f"{table}_load_{uuid.uuid4().hex[:8]}"
        for name in (table, staging_table):
            self.append(name, snapshot_df.limit(0))
        try:
            self.append(staging_table, snapshot_df)
            return self._swap_in(
                staging_table,
                table,
                snapshot_date,
                snapshot_df.columns,
                snapshot_df.count(),
            )
        finally:
            with self._connection() as connection:
                connection.createStatement().executeUpdate(
                    f"DROP TABLE {staging_table}"
                )

    def _swap_in(
        self,
        staging_table: str,
        table: str,
        snapshot_date: date,
        column_names: Sequence[str],
        expected_count: int,
    ) -> int:
        """Replace the rows for `snapshot_date` with the staged rows in one transaction.

        A staged count above `expected_count` means a task was retried after committing, so the rows are deduplicated.
        """
        with self._connection() as connection:
            (staged_count,) = _fetch_first_row(
                connection, f"SELECT COUNT(*) FROM {staging_table}"
            )
            delete_statement = connection.prepareStatement(
                f"DELETE FROM {table} WHERE {_quote_identifier(connection, 'date')} = ?"
            )
            delete_statement.setDate(1, snapshot_date)
            delete_statement.executeUpdate()
            columns = ", ".join(
                _quote_identifier(connection, name) for name in column_names
            )
            select_sql = f"SELECT {'DISTINCT' if int(staged_count) > expected_count else 'ALL'} {columns} FROM {staging_table}"
            return connection.createStatement().executeLargeUpdate(
                f"INSERT INTO {table} ({columns}) {select_sql}"
            )

    def _options(self, table: str) -> dict[str, str | int]:
        return {
            **self.properties,
            "url": self.url,
            "dbtable": table,
            "numPartitions": self.connections,
        }

    def _column_types(self, schema: StructType) -> str:
        """Return type overrides that cap decimal precision but preserve scale, which Spark would otherwise reduce."""
        return ", ".join(
            f"`{column.name}` DECIMAL({self.decimal_digits}, {column.dataType.scale})"
            for column in schema
            if isinstance(column.dataType, DecimalType)
            and column.dataType.precision > self.decimal_digits
        )

    @contextmanager
    def _connection(self) -> Iterator:
        """Yield a connection in a transaction that commits on success and rolls back on error."""
        with closing(_connect(self.spark, self.url, self.properties)) as connection:
            connection.setAutoCommit(False)
            try:
                yield connection
                connection.commit()
            except BaseException:
                connection.rollback()
                raise


@contextmanager
def embedded_database(spark: SparkSession) -> Iterator[Database]:
    """Yield an empty in-memory Derby database for testing a load, and drop it on exit.

    It runs inside Spark's JVM and opens no port, so it is only usable in local mode.
    """
    if not is_local_mode(spark):
        raise ValueError(
            "executors cannot see an embedded database; pass a Database that they can reach"
        )
    url = f"jdbc:derby:memory:tallyworks_{uuid.uuid4().hex}"
    # Prevent Derby from writing a log file to the working directory.
    spark._jvm.System.setProperty(
        "derby.stream.error.method", "java.io.OutputStream.nullOutputStream"
    )
    with closing(_connect(spark, url, {"create": "true"})) as connection:
        # A large insert locks the whole table, so let other tasks wait indefinitely instead of timing out.
        connection.createStatement().execute(_DISABLE_LOCK_TIMEOUT_SQL)
    try:
        yield Database(spark, url, connections=4, decimal_digits=31)
    finally:
        try:
            _connect(spark, url, {"drop": "true"})
        except Py4JJavaError as error:
            # Derby reports a successful drop as an exception.
            if error.java_exception.getSQLState() != _DROPPED_SQL_STATE:
                raise


def _connect(spark: SparkSession, url: str, properties: Mapping[str, str]):
    java_properties = spark._jvm.java.util.Properties()
    for key, value in properties.items():
        java_properties.setProperty(key, value)
    if "driver" in properties:
        # Make a JDBC driver loaded with --jars visible outside Spark's own class loader.
        spark._jvm.org.apache.spark.sql.execution.datasources.jdbc.DriverRegistry.register(
            properties["driver"]
        )
    return spark._jvm.java.sql.DriverManager.getConnection(url, java_properties)


def _fetch_first_row(connection, query: str) -> list[str | None]:
    with closing(connection.createStatement().executeQuery(query)) as result:
        result.next()
        return [
            result.getString(index + 1)
            for index in range(result.getMetaData().getColumnCount())
        ]


def _quote_identifier(connection, name: str) -> str:
    quote = connection.getMetaData().getIdentifierQuoteString()
    return quote + name.replace(quote, quote * 2) + quote
