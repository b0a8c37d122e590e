"""A plain Parquet table, partitioned by date, that stores one snapshot per date."""

import json
import time
import uuid
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.types import StructType

from tallyworks.functions.expressions import is_in, literal, aliased_columns
from tallyworks.sources import paths
from tallyworks.sources.schemas import conform_to_schema

_LOCATION_PROPERTY = "tallyworks.snapshots"

# Grace period before recovery starts, so that an active writer can finish moving its partitions.
_GRACE_SECONDS = 2


@dataclass(frozen=True)
class SnapshotTable:
    """A single-writer table partitioned by `date`. Columns are matched to `schema` by name.

    The table folder contains only current data, so any tool can read it. Snapshots are staged in `<path>_history`
    and moved into place once complete; replaced snapshots are archived there. The writer records an intent file
    before the first move. If it fails before that, the table is unchanged; if it fails afterwards, the next reader
    or writer completes the moves, and no partition has to be recomputed.
    """

    spark: SparkSession
    path: str
    schema: StructType

    def read(self, days: Sequence[date] | None = None) -> DataFrame:
        """Read the snapshots for the given dates, or all snapshots by default."""
        partition_paths = [
            f"{self.path}/date={day}"
            for day in self.dates()
            if days is None or day in days
        ]
        if not partition_paths:
            return self.spark.createDataFrame([], self.schema)
        reader = self.spark.read.schema(self.schema).option("basePath", self.path)
        return reader.parquet(*map(paths.literal_path, partition_paths)).to(self.schema)

    def dates(self) -> list[date]:
        """List the dates that have been written, including empty snapshots."""
        self.recover()
        names = paths.names_in(self.spark, self.path)
        return [
            date.fromisoformat(name.removeprefix("date="))
            for name in names
            if name.startswith("date=")
        ]

    def replace(self, days: Sequence[date], df: DataFrame) -> int:
        """Overwrite only the given date partitions with `df` and return the number of rows written."""
        return self._write(days, df, kept=None)

    def append(self, days: Sequence[date], df: DataFrame) -> int:
        """Append `df` to the given date partitions and return the number of rows added."""
        return self._write(days, df, kept=self.read(days))

    def publish(self, name: str) -> DataFrame:
        """Register or refresh the table in the session catalog without reading or copying data.

        A name published from another location is repointed here. Raises ValueError if any other table has the name.
        """
        self.recover()
        location = paths.qualify_path(self.spark, self.path)
        sql = self.spark.sql
        if self.spark.catalog.tableExists(name):
            published_location = dict(sql(f"SHOW TBLPROPERTIES {name}").collect()).get(
                _LOCATION_PROPERTY
            )
            if not published_location:
                raise ValueError(f"{name} exists and is not a published snapshot table")
            if published_location != location:
                # The table is external, so this drops the catalog entry and keeps the files.
                sql(f"DROP TABLE {name}")
        paths.make_folder(self.spark, self.path)
        sql(
            f"CREATE TABLE IF NOT EXISTS {name} ({self.schema.toDDL()}) USING parquet PARTITIONED BY (date) "
            f"LOCATION {literal(location)} TBLPROPERTIES ({literal(_LOCATION_PROPERTY)} = {literal(location)})"
        )
        self.spark.catalog.recoverPartitions(name)
        return self.spark.table(name)

    def recover(self) -> None:
        """Complete a write that was interrupted while moving partitions. All other public methods call this first."""
        if paths.exists(self.spark, self._intent):
            time.sleep(_GRACE_SECONDS)
            self._carry_out_intent()

    def obsolete_folders(self) -> list[str]:
        """List the folders of replaced snapshots, one per past write. The table no longer needs them."""
        self.recover()
        return [
            f"{self.path}_history/{name}"
            for name in paths.names_in(self.spark, f"{self.path}_history")
        ]

    def _write(
        self, days: Sequence[date], df: DataFrame, kept: DataFrame | None
    ) -> int:
        self.recover()
        error_expr = "raise_error('a row is dated ' || coalesce(string(date), 'null') || ', which is not being written')"
        validated_df = conform_to_schema(df, self.schema).where(
            f"IF({is_in('date', days)}, true, {error_expr})"
        )
        observation = Observation()
        write_id = uuid.uuid4().hex
        observed_df = validated_df.observe(
            observation, *aliased_columns(row_count="count(*)")
        )
        staging_path = f"{self.path}_history/{write_id}/new"
        (observed_df if kept is None else observed_df.union(kept)).write.partitionBy(
            "date"
        ).parquet(staging_path)
        partitions = sorted({f"date={day}" for day in days})
        for partition in partitions:
            paths.make_folder(self.spark, f"{staging_path}/{partition}")
        paths.write_text(
            self.spark,
            self._intent,
            json.dumps({"folder": write_id, "partitions": partitions}),
        )
        self._carry_out_intent()
        return observation.get["row_count"]

    @property
    def _intent(self) -> str:
        return f"{self.path}_history/intent.json"

    def _carry_out_intent(self) -> None:
        """Commit the pending write. Only partitions still in staging are moved, so this can resume after any step."""
        if not paths.exists(self.spark, self._intent):
            return
        intent = json.loads(paths.read_text(self.spark, self._intent))
        write_path = f"{self.path}_history/{intent['folder']}"
        for partition in intent["partitions"]:
            if paths.exists(self.spark, f"{write_path}/new/{partition}"):
                if paths.exists(self.spark, f"{self.path}/{partition}"):
                    paths.move(
                        self.spark,
                        f"{self.path}/{partition}",
                        f"{write_path}/replaced/{partition}",
                    )
                paths.move(
                    self.spark,
                    f"{write_path}/new/{partition}",
                    f"{self.path}/{partition}",
                )
        paths.move(self.spark, self._intent, f"{write_path}/completed.json")
