"""Input tables registered in the Spark catalog."""

import json
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tallyworks.functions.expressions import with_columns, literal, summarize
from tallyworks.functions.relations import Relation
from tallyworks.sources.paths import literal_path, qualify_path
from tallyworks.sources.schemas import TABLES, conform_to_schema

# In place of a data folder, `catalog:lending` selects a schema; `catalog:lending,loans=crm.book` overrides one table.
CATALOG_PREFIX = "catalog:"

# Tables joined on `loan_id`, and the sort columns within their buckets.
LOAN_SORT_COLUMNS = {
    "loans": ("loan_id",),
    "bank_transactions": ("loan_id", "trans_date"),
    "adjustments": ("loan_id", "trans_date"),
}

# Table property listing skewed loans, which are too large for a bucket's single task. Each adds a scan filter.
_CROWDED_PROPERTY = "tallyworks.crowded_loans"
_MAX_CROWDED_LOANS = 200


@dataclass(frozen=True)
class Warehouse:
    """Catalog tables. Table `t` is `<schema>.t` unless overridden in `names`; it may be a view or have extra columns."""

    spark: SparkSession
    schema: str
    names: Mapping[str, str] = field(default_factory=dict)

    @classmethod
    def at(cls, spark: SparkSession, source: str) -> "Warehouse":
        """The warehouse that a source such as `catalog:lending,loans=crm.book` stands for."""
        schema, _, overrides = source.removeprefix(CATALOG_PREFIX).partition(",")
        return cls(spark, schema, table_names(overrides))

    def name(self, table: str) -> str:
        """Return the table's catalog name."""
        return self.names.get(table, f"{self.schema}.{table}")

    def relation(self, table: str, schema: StructType | None = None) -> Relation:
        """Return a relation selecting the table's declared columns, or those of `schema`, for use in a view."""
        return Relation(
            self.spark,
            f"SELECT {', '.join(_cast_expressions(schema or TABLES[table]))} FROM {self.name(table)}",
        )

    def read(self, table: str, schema: StructType | None = None) -> DataFrame:
        """Read the table's current rows, including other sessions' writes, with the same columns as `relation`.

        A table with skewed loans (see `crowded_loans`) is read in evenly sized splits instead of by bucket.
        """
        return (
            self._in_splits(table, schema)
            if self.crowded_loans(table)
            else self._as_laid_out(table, schema)
        )

    def read_by_loan(self, *tables: str) -> list[list[DataFrame]]:
        """Read tables in groups with disjoint loan ids, for operations that need all of a loan's rows.

        The first group is read by bucket and uses Parquet statistics to skip skewed loans (see `crowded_loans`).
        Skewed loans, if any, form a second group that is read in evenly sized splits.
        """
        table_dfs = list(map(self._as_laid_out, tables))
        skewed_ids = list(map(self.crowded_loans, tables))
        is_skewed = " OR ".join(
            sorted(
                {
                    f"loan_id <=> {literal(loan_id)}"
                    for ids in skewed_ids
                    for loan_id in ids
                }
            )
        )
        if not is_skewed:
            return [table_dfs]
        split_dfs = [
            self._in_splits(table) if ids else df
            for table, ids, df in zip(tables, skewed_ids, table_dfs)
        ]
        return [
            [df.where(f"NOT ({is_skewed})") for df in table_dfs],
            [df.where(is_skewed) for df in split_dfs],
        ]

    def bucketed_by_loan(self, *tables: str) -> bool:
        """Return whether all tables are bucketed by `loan_id` with the same bucket count."""
        details = list(map(self._details, tables))
        all_bucketed = all(
            table.get("Bucket Columns") == "[`loan_id`]" for table in details
        )
        return all_bucketed and len({table["Num Buckets"] for table in details}) == 1

    def crowded_loans(self, table: str) -> list[int | None]:
        """Return the skewed loan ids last recorded by `note_crowded_loans`. A stale list affects only performance."""
        return json.loads(self._properties(table).get(_CROWDED_PROPERTY, "[]"))

    def note_crowded_loans(self, table: str) -> list[int | None]:
        """Record and return the loan ids with more rows than the average bucket, largest first. Null counts as an id.

        Applies only to tables bucketed by `create`; other tables are neither scanned nor modified.
        """
        if _CROWDED_PROPERTY not in self._properties(table):
            return []
        df = self._in_splits(table)
        buckets = self._details(table)["Num Buckets"]
        skewed_df = summarize(df, ["loan_id"], size="count(*)").where(
            f"size * {buckets} > {df.count()}"
        )
        largest_df = skewed_df.orderBy(skewed_df["size"].desc(), "loan_id").limit(
            _MAX_CROWDED_LOANS
        )
        loan_ids = [row.loan_id for row in largest_df.collect()]
        self.spark.sql(
            f"ALTER TABLE {self.name(table)} SET {_skewed_loans_clause(loan_ids)}"
        )
        return loan_ids

    def create(self, table: str, df: DataFrame, buckets: int = 0) -> None:
        """Create a Parquet table from `df`.

        If `buckets` is set, tables in `LOAN_SORT_COLUMNS` are bucketed and sorted by loan. Per-loan aggregations,
        statements and joins then need no shuffle, and a single-loan query reads one bucket. Each bucket is read by a
        single task, so skewed loans are recorded and read separately.
        """
        # Without this option, Spark would treat brackets in the table location as a glob pattern.
        clauses = "OPTIONS (__globPaths__ = false) "
        if buckets and table in LOAN_SORT_COLUMNS:
            clauses += f"CLUSTERED BY (loan_id) SORTED BY ({', '.join(LOAN_SORT_COLUMNS[table])}) INTO {buckets} BUCKETS "
            clauses += _skewed_loans_clause([])
        self.spark.sql(
            f"CREATE TABLE {self.name(table)} ({df.schema.toNullable().toDDL()}) USING parquet {clauses}"
        )
        self.append(table, df)
        self.note_crowded_loans(table)

    def append(self, table: str, df: DataFrame) -> None:
        """Append rows, matching columns by name. Each bucket gets one new file, or several if it receives many rows."""
        name = self.name(table)
        details = self._details(table)
        df = conform_to_schema(df, self.spark.table(name).schema)
        if buckets := details.get("Num Buckets"):
            bucket_expr = (
                f"pmod(hash({details['Bucket Columns'].strip('[]')}), {buckets})"
            )
            df = (
                with_columns(df, _bucket=bucket_expr)
                .hint("rebalance", "_bucket")
                .drop("_bucket")
            )
        df.write.insertInto(name)

    def _as_laid_out(self, table: str, schema: StructType | None = None) -> DataFrame:
        self.spark.catalog.refreshTable(self.name(table))
        return self.spark.sql(self.relation(table, schema).query)

    def _in_splits(self, table: str, schema: StructType | None = None) -> DataFrame:
        """Read directly from the table location, because Spark does not split buckets when reading a table by name."""
        reader = self.spark.read.schema(self.spark.table(self.name(table)).schema)
        df = reader.parquet(literal_path(self._details(table)["Location"]))
        return df.selectExpr(*_cast_expressions(schema or TABLES[table]))

    def _details(self, table: str) -> dict[str, str]:
        details_df = self.spark.sql(f"DESCRIBE EXTENDED {self.name(table)}")
        return {row.col_name: row.data_type for row in details_df.collect()}

    def _properties(self, table: str) -> dict[str, str]:
        return dict(self.spark.sql(f"SHOW TBLPROPERTIES {self.name(table)}").collect())


def table_names(text: str) -> dict[str, str]:
    """Names written `loans=crm.book,offers=crm.quotes`."""
    return dict(pair.strip().split("=", 1) for pair in text.split(",") if pair)


def create_schema(
    spark: SparkSession, schema: str, location: str | None = None
) -> None:
    """Create a catalog schema if it does not exist. `location` defaults to Spark's warehouse directory."""
    location_clause = (
        f"LOCATION {literal(qualify_path(spark, location))}" if location else ""
    )
    spark.sql(f"CREATE SCHEMA IF NOT EXISTS {schema} {location_clause}")


def define_view(name: str, relation: Relation, comment: str = "") -> DataFrame:
    """Create or replace a catalog view and return it as a DataFrame.

    The view is not materialized. It is visible to all sessions sharing the catalog, and persists if a metastore is used.
    """
    relation.sparkSession.sql(
        f"CREATE OR REPLACE VIEW {name} COMMENT {literal(comment)} AS {relation.query}"
    )
    return relation.sparkSession.table(name)


def _cast_expressions(schema: StructType) -> list[str]:
    return [
        f"CAST({column.name} AS {column.dataType.simpleString()}) AS {column.name}"
        for column in schema
    ]


def _skewed_loans_clause(loan_ids: list[int | None]) -> str:
    return f"TBLPROPERTIES ({literal(_CROWDED_PROPERTY)} = {literal(json.dumps(loan_ids))})"
