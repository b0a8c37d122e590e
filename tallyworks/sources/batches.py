"""Parquet tables that apply numbered batches exactly once. Concurrent writers are not supported.

A batch's data and ID are committed atomically in a manifest (see `manifests`), so an interrupted batch is invisible
and a replayed one is skipped. Parts are compacted as they accumulate, so the cost per batch does not grow over time.

Replaced parts are retained, so the data files alone do not define the table's contents. They are stored in `_parts`,
which a direct read of the table's folder ignores. Read the table through its class, or `publish` it and query by name.
"""

import uuid
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.types import StructType

from tallyworks.functions.expressions import (
    with_columns,
    is_in,
    literal,
    aliased_columns,
)
from tallyworks.functions.relations import Relation, Rows
from tallyworks.sources import manifests, paths
from tallyworks.sources.manifests import Manifest, Part
from tallyworks.sources.schemas import conform_to_schema
from tallyworks.sources.warehouse import define_view

TARGET_FILE_BYTES = 256 << 20
KEY_BUCKETS = 4096

# This file is not Parquet, so a direct read fails with its name in the error instead of returning an empty table.
_NOTICE_FILENAME = "read-this-table-by-its-published-name.txt"
_VIEW_COMMENT = "The current rows of the batch table at "


@dataclass(frozen=True)
class _BatchTable:
    spark: SparkSession
    path: str
    schema: StructType

    def read(self) -> DataFrame:
        """Return a snapshot of the table, unaffected by later batches and compactions."""
        parts = self._manifest().parts
        return self._current(self._rows(parts, self.schema), parts)

    def publish(self, view_name: str) -> DataFrame:
        """Expose the table as a SQL view without copying data. Every later batch or compaction refreshes the view.

        The view covers the current parts and is replaced atomically, so readers never see both a compacted part and
        the parts it replaces. Raises ValueError if `view_name` belongs to anything other than a batch table.
        """
        catalog = self.spark.catalog
        manifest = self._manifest()
        if catalog.tableExists(view_name) and not (
            catalog.getTable(view_name).description or ""
        ).startswith(_VIEW_COMMENT):
            raise ValueError(f"{view_name} exists and is not a published batch table")
        view = self._define_view(view_name, manifest)
        if view_name not in manifest.names:
            manifests.commit(
                self.spark,
                self.path,
                replace(manifest, names=(*manifest.names, view_name)),
            )
        return view

    def applied_batches(self) -> list[int]:
        """Return the IDs of all applied batches in ascending order."""
        return [
            batch_id
            for first, last in self._manifest().batches
            for batch_id in range(first, last + 1)
        ]

    def obsolete_folders(self) -> list[str]:
        """List the folders left by replaced parts and interrupted writes, which the table no longer references."""
        manifest = self._published(self._manifest())
        active_names = {part.name for part in manifest.parts}
        pending_prefix = _next_part_prefix(manifest)
        folders = (
            name
            for name in paths.names_in(self.spark, self._parts)
            if name < pending_prefix
        )
        return [f"{self._parts}/{name}" for name in folders if name not in active_names]

    @property
    def _parts(self) -> str:
        return f"{self.path}/_parts"

    def _manifest(self) -> Manifest:
        return manifests.latest(self.spark, self.path)

    def _current(self, df: Rows, parts: Sequence[Part]) -> Rows:
        """Return the table's current rows, given the result of `_rows` for all its parts."""
        return df.drop("part")

    def _rows(self, parts: Sequence[Part], schema: StructType) -> DataFrame:
        """Read the given parts with a `part` column identifying each row's source. Newer parts sort higher."""
        read_schema = StructType(list(schema)).add("part", "string")
        if not parts:
            return self.spark.createDataFrame([], read_schema)
        reader = self.spark.read.schema(read_schema).option("basePath", self._parts)
        df = reader.parquet(
            *(paths.literal_path(f"{self._parts}/{part.name}") for part in parts)
        )
        return df.select(read_schema.names)

    def _store(
        self,
        df: DataFrame,
        manifest: Manifest,
        replaced_parts: Sequence[Part] = (),
        *partition_columns: str,
    ) -> Manifest:
        part_name = _next_part_prefix(manifest) + uuid.uuid4().hex[:12]
        level = max((part.level + 1 for part in replaced_parts), default=0)
        new_part = self._write_part(df, part_name, level, partition_columns)
        if not manifest.parts and not paths.exists(
            self.spark, f"{self.path}/{_NOTICE_FILENAME}"
        ):
            paths.write_text(
                self.spark,
                f"{self.path}/{_NOTICE_FILENAME}",
                "Only the parts in the latest manifest count.\n",
            )
        parts = (
            *(part for part in manifest.parts if part not in replaced_parts),
            new_part,
        )
        committed = manifests.commit(
            self.spark, self.path, replace(manifest, parts=parts)
        )
        return self._published(committed) if manifest.names else committed

    def _write_part(
        self,
        df: DataFrame,
        part_name: str,
        level: int,
        partition_columns: Sequence[str],
    ) -> Part:
        df.write.parquet(
            f"{self._parts}/{part_name}", partitionBy=list(partition_columns)
        )
        return Part(
            part_name,
            level,
            *paths.get_file_count_and_size(self.spark, f"{self._parts}/{part_name}"),
        )

    def _published(self, manifest: Manifest) -> Manifest:
        """Refresh the views that still point to this table. Also runs on retries, to recover from an interruption."""
        for view_name in filter(self.spark.catalog.tableExists, manifest.names):
            if self.spark.catalog.getTable(
                view_name
            ).description == _VIEW_COMMENT + paths.qualify_path(self.spark, self.path):
                self._define_view(view_name, manifest)
        return manifest

    def _define_view(self, view_name: str, manifest: Manifest) -> DataFrame:
        base_path = paths.qualify_path(self.spark, self._parts)
        nonempty_parts = [part.name for part in manifest.parts if part.files]
        parts_glob = (
            f"{paths.literal_path(base_path)}/{{{','.join(nonempty_parts)}}}".replace(
                "`", "``"
            )
        )
        source = (
            f"FROM parquet.`{parts_glob}` WITH (basePath = {literal(base_path)})"
            if nonempty_parts
            else "WHERE false"
        )
        column_types = {
            field.name: field.dataType.simpleString() for field in self.schema
        } | {"part": "string"}
        columns = (
            f"CAST({column if nonempty_parts else 'NULL'} AS {data_type}) AS {column}"
            for column, data_type in column_types.items()
        )
        relation = self._current(
            Relation(self.spark, f"SELECT {', '.join(columns)} {source}"),
            manifest.parts,
        )
        return define_view(
            view_name,
            relation,
            _VIEW_COMMENT + paths.qualify_path(self.spark, self.path),
        )


@dataclass(frozen=True)
class AppendTable(_BatchTable):
    """An append-only table. Every `merge_every` parts at one level are compacted into one part at the next level."""

    merge_every: int = 16

    def append(self, df: DataFrame, batch_id: int) -> bool:
        """Append `df`. Return False and leave the data unchanged if the batch was already applied."""
        manifest, level = self._manifest(), 0
        if manifest.has_batch(batch_id):
            self._published(manifest)
            return False
        manifest = self._store(
            conform_to_schema(df, self.schema), manifest.with_batch(batch_id)
        )
        while (
            len(level_parts := [part for part in manifest.parts if part.level == level])
            >= self.merge_every
        ):
            manifest, level = (
                self._merge(level_parts, manifest, TARGET_FILE_BYTES),
                level + 1,
            )
        return True

    def compact(self, target_file_bytes: int = TARGET_FILE_BYTES) -> None:
        """Compact parts whose files average under half of `target_file_bytes` into one part with files of that size."""
        manifest = self._published(self._manifest())
        small_parts = [
            part
            for part in manifest.parts
            if 2 * part.size < part.files * target_file_bytes
        ]
        if sum(part.files for part in small_parts) > 1:
            self._merge(small_parts, manifest, target_file_bytes)

    def row_count(self) -> int:
        """Return the table's row count, scanning only the parts that have no count in the manifest."""
        parts = self._manifest().parts
        uncounted_parts = [part for part in parts if part.rows is None]
        recorded_count = sum(part.rows for part in parts if part.rows is not None)
        return recorded_count + (
            self._rows(uncounted_parts, self.schema).count() if uncounted_parts else 0
        )

    def _write_part(
        self,
        df: DataFrame,
        part_name: str,
        level: int,
        partition_columns: Sequence[str],
    ) -> Part:
        """Write a part and count its rows. Compactions are recounted, so any lost rows would show in `row_count`."""
        observation = Observation()
        part = super()._write_part(
            df.observe(observation, *aliased_columns(row_count="count(*)")),
            part_name,
            level,
            partition_columns,
        )
        return part._replace(rows=observation.get["row_count"])

    def _merge(
        self, parts: Sequence[Part], manifest: Manifest, target_file_bytes: int
    ) -> Manifest:
        num_files = 1 + sum(part.size for part in parts) // target_file_bytes
        return self._store(
            self._rows(parts, self.schema).drop("part").coalesce(num_files),
            manifest,
            parts,
        )


@dataclass(frozen=True)
class KeyedTable(_BatchTable):
    """A merge-on-read table with one current row per key. Null is a valid key value.

    A batch writes only its changed rows. To keep reads cheap, the whole table is rewritten every `rewrite_every`
    batches. Rows store the hash bucket of their key, so a batch reads only the buckets it may change: each part is
    partitioned into `key_folders` bucket ranges, and its files are sorted by bucket. The number of partitions is set
    by the first batch and by each rewrite.
    """

    keys: Sequence[str]
    rewrite_every: int = 16
    key_folders: int = 1

    def upsert(self, df: DataFrame, batch_id: int) -> bool:
        """Upsert `df` (one row per key). Return False and leave the data unchanged if the batch was already applied."""
        manifest = self._manifest()
        df = conform_to_schema(df, self.schema)
        if manifest.has_batch(batch_id):
            self._published(manifest)
            return False
        replaced_parts = (
            manifest.parts if len(manifest.parts) >= self.rewrite_every else ()
        )
        if replaced_parts:
            df = self._newest(
                self._rows(replaced_parts, self.schema).unionByName(
                    df, allowMissingColumns=True
                )
            )
        if replaced_parts or not manifest.parts:
            manifest = replace(manifest, key_folders=self.key_folders)
        df = self._bucketed(df, manifest)
        rebalanced_df = (
            df.hint("rebalance", "key_folder") if manifest.key_folders > 1 else df
        )
        sorted_df = rebalanced_df.sortWithinPartitions("key_folder", "_bucket")
        self._store(
            sorted_df, manifest.with_batch(batch_id), replaced_parts, "key_folder"
        )
        return True

    def stored_rows_for(self, df: DataFrame) -> DataFrame:
        """Return the current rows matching the keys in `df`, scanning only the partitions for those keys."""
        manifest = self._manifest()
        join_key = f"struct({', '.join(self.keys)})"
        lookup_df = self._bucketed(df.to(self.schema), manifest)
        buckets = lookup_df.select("key_folder", "_bucket").distinct().collect()
        stored_df = self._rows(manifest.parts, lookup_df.schema.toNullable())
        for column in ("key_folder", "_bucket"):
            stored_df = stored_df.where(
                is_in(column, sorted({bucket[column] for bucket in buckets}))
            )
        matched_df = with_columns(stored_df, _key=join_key).join(
            with_columns(lookup_df, _key=join_key), "_key", "left_semi"
        )
        return self._newest(matched_df.drop("_key", "_bucket", "key_folder"))

    def accumulate(
        self, increments: DataFrame, batch_id: int, agg_functions: Mapping[str, str]
    ) -> bool:
        """Aggregate `increments` with the stored rows by key, using each column's function, and upsert the result."""
        manifest = self._manifest()
        if manifest.has_batch(batch_id) or not manifest.parts:
            return self.upsert(increments, batch_id)
        agg_exprs = aliased_columns(
            **{
                column: f"{function}({column})"
                for column, function in agg_functions.items()
            }
        )
        increments.persist()
        try:
            combined_df = self.stored_rows_for(increments).unionByName(increments)
            return self.upsert(
                combined_df.groupBy(*self.keys).agg(*agg_exprs), batch_id
            )
        finally:
            increments.unpersist()

    def _bucketed(self, df: DataFrame, manifest: Manifest) -> DataFrame:
        bucket_expr = f"int(pmod(xxhash64({', '.join(self.keys)}), {KEY_BUCKETS}))"
        return with_columns(
            df,
            _bucket=bucket_expr,
            key_folder=f"int(_bucket * {manifest.key_folders} div {KEY_BUCKETS})",
        )

    def _current(self, df: Rows, parts: Sequence[Part]) -> Rows:
        return self._newest(df) if len(parts) > 1 else df.drop("part")

    def _newest(self, df: Rows) -> Rows:
        """Deduplicate by key, keeping the row from the latest part. Incoming rows (null `part`) take precedence."""
        row_number_expr = f"row_number() OVER (PARTITION BY {', '.join(self.keys)} ORDER BY part DESC NULLS FIRST)"
        return (
            with_columns(df, _age=row_number_expr)
            .where("_age = 1")
            .drop("_age", "part")
        )


def _next_part_prefix(manifest: Manifest) -> str:
    return f"part={manifest.number + 1:012d}_"
