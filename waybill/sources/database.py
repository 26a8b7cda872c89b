"""Direct JDBC access for statements that Spark's reader and writer cannot execute."""

from collections.abc import Iterable, Sequence
from contextlib import closing
from dataclasses import dataclass

from pyspark.sql import SparkSession

Statement = tuple[str, Sequence[str]]


def quote_identifier(name: str) -> str:
    """Quote and escape a name as a delimited SQL identifier."""
    return '"' + name.replace('"', '""') + '"'


@dataclass(frozen=True)
class Database:
    """A client for the database at a JDBC URL. The JDBC driver must be on the application's classpath."""

    spark: SparkSession
    url: str
    properties: dict[str, str]

    def transact(self, statements: Iterable[Statement]) -> None:
        """Execute parameterized statements in a single transaction, rolling back on failure."""
        with closing(self._connect()) as connection:
            connection.setAutoCommit(False)
            try:
                for sql, parameters in statements:
                    _prepare_statement(connection, sql, parameters).executeUpdate()
                connection.commit()
            except BaseException:
                connection.rollback()
                raise

    def select(self, sql: str, *parameters: str) -> list[list[str | None]]:
        """Run a small metadata query and return all rows, with values as strings."""
        with closing(self._connect()) as connection:
            result_set = _prepare_statement(connection, sql, parameters).executeQuery()
            rows = []
            column_indexes = range(1, result_set.getMetaData().getColumnCount() + 1)
            while result_set.next():
                rows.append([result_set.getString(index) for index in column_indexes])
            return rows

    def columns(self, table: str) -> dict[str, str]:
        """Return a mapping of column names to database types, empty if the table does not exist."""
        with closing(self._connect()) as connection:
            result_set = connection.getMetaData().getColumns(
                None, connection.getSchema(), table, None
            )
            columns = {}
            while result_set.next():
                type_name, size, scale = map(
                    result_set.getString, ("TYPE_NAME", "COLUMN_SIZE", "DECIMAL_DIGITS")
                )
                type_suffixes = {
                    "DECIMAL": f"({size}, {scale})",
                    "NUMERIC": f"({size}, {scale})",
                    "VARCHAR": f"({size})",
                }
                # getColumns treats the table name as a LIKE pattern, where an underscore matches any character.
                if result_set.getString("TABLE_NAME") == table:
                    columns[result_set.getString("COLUMN_NAME")] = (
                        type_name + type_suffixes.get(type_name.upper(), "")
                    )
            return columns

    def _connect(self):
        java = self.spark._jvm.java
        properties = java.util.Properties()
        for key, value in self.properties.items():
            properties.setProperty(key, value)
        return java.sql.DriverManager.getConnection(self.url, properties)


def _prepare_statement(connection, sql: str, parameters: Sequence[str]):
    statement = connection.prepareStatement(sql)
    for index, parameter in enumerate(parameters, 1):
        statement.setString(index, parameter)
    return statement
