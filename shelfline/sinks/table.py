"""A named Parquet table with atomic append and overwrite.

Overwriting a Parquet table in place loses data if the job fails, and appending duplicates rows when a
stream replays a batch. Spark therefore writes to a staging folder, and a single rename commits the result::

    <location>/v000002/000000.<batch_id>/   data from one append; the highest version is current
    <location>/v000002/_schema/             saved schema, used to register the table in a fresh catalog
    <location>/v000002/_progress/           checkpoint of the stream that writes to the table
    <location>/_staging/                    writes in progress

Like Spark's own streaming checkpoints, this requires atomic renames and a single writer per table. Committed
data is never deleted, so readers of an earlier version can finish.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame

from shelfline.folders import Folder, TemporaryFolder
from shelfline.functions.text import sql_string_literal
from shelfline.operators.columns import Schema, to_ddl
from shelfline.sources.bronze import ANY_FILE_AGE

_NUMBERED_GLOB = "[0-9]*"


class SavedSchema:
    """A schema persisted in a folder between runs. Schema evolution can add columns but not change their types."""

    def __init__(self, folder: Folder):
        self._folder = folder

    def load(self) -> dict[str, str]:
        """Return the saved schema, which is empty before the first ``widen``."""
        latest_file = self._folder.last(_NUMBERED_GLOB)
        return json.loads(self._folder.read_text(latest_file)) if latest_file else {}

    def widen(self, columns: Schema) -> dict[str, str]:
        """Add any new ``columns`` to the saved schema and return the merged schema."""
        saved_schema = self.load()
        type_conflicts = [
            name
            for name in saved_schema
            if columns.get(name, saved_schema[name]) != saved_schema[name]
        ]
        if type_conflicts:
            raise ValueError(
                f"columns {type_conflicts} differ in type from those saved in {self._folder}"
            )
        merged_schema = {**saved_schema, **columns}
        if merged_schema != saved_schema:
            self._folder.write_text(
                f"{len(merged_schema):06d}.json", json.dumps(merged_schema)
            )
        return merged_schema


@dataclass(frozen=True)
class StagedWrite:
    """Rows that are written but not yet committed."""

    folder: Folder
    schema: Schema

    def read(self) -> DataFrame:
        """Read the staged rows. The result is only valid until they are committed."""
        return self.folder.spark.read.schema(to_ddl(self.schema)).parquet(
            self.folder.uri
        )


class Table:
    """A versioned Parquet table at ``location``, registered in the catalog as ``name`` if given."""

    def __init__(self, name: str | None, location: Folder, comment: str = ""):
        self.name = name
        self.location = location
        self.comment = comment
        self.spark = location.spark
        self._registered: tuple[str, Schema] | None = None

    def schema(self) -> dict[str, str]:
        """Return the table's schema, which is empty if the table was never written or was dropped."""
        return SavedSchema(self._version() / "_schema").load()

    def create(self, schema: Schema) -> None:
        """Ensure that the table exists with at least these columns."""
        SavedSchema(self._version() / "_schema").widen(schema)
        self.register()

    def read(self) -> DataFrame:
        """Read the committed rows."""
        if self.name is None:
            return self.spark.read.schema(to_ddl(self.schema())).parquet(
                self._version().uri, recursiveFileLookup=True
            )
        self.register()
        return self.spark.table(self.name)

    def read_stream(self, **options: object) -> DataFrame:
        """Stream the rows appended since the last run. Replacing the table requires a new stream."""
        self.register()
        return self.spark.readStream.options(**ANY_FILE_AGE, **options).table(self.name)

    def batches(self) -> list[Folder]:
        """Return the folders of the committed batches, oldest first."""
        version_dir = self._version()
        return [version_dir / name for name in version_dir.names(_NUMBERED_GLOB)]

    def is_empty(self) -> bool:
        """Return whether the current version has no committed batches."""
        return self._version().count(_NUMBERED_GLOB) == 0

    def has_batch(self, batch_id: str | None) -> bool:
        """Return whether ``batch_id`` has been committed to the current version."""
        return (
            batch_id is not None
            and self._version().count(f"{_NUMBERED_GLOB}.{batch_id}") > 0
        )

    def stage(self, rows: DataFrame, **parquet_options: object) -> StagedWrite:
        """Write rows to a staging folder so the caller can decide later whether to commit them."""
        folder = self._new_staging_folder() / "rows"
        rows.write.options(**parquet_options).parquet(folder.uri)
        return StagedWrite(folder, dict(rows.dtypes))

    def append(
        self, rows: DataFrame | StagedWrite, batch_id: str | None = None
    ) -> None:
        """Append rows, adding any new columns (null in older rows). Replaying a committed ``batch_id`` is a no-op."""
        if self.has_batch(batch_id):
            return
        staged = rows if isinstance(rows, StagedWrite) else self.stage(rows)
        version_dir = self._version()
        SavedSchema(version_dir / "_schema").widen(staged.schema)
        staged.folder.move_to(
            version_dir
            / f"{version_dir.count(_NUMBERED_GLOB):06d}.{batch_id or 'rows'}"
        )
        self.register()

    def replace(
        self, rows: DataFrame | StagedWrite, batch_id: str | None = None
    ) -> None:
        """Atomically overwrite the table with ``rows``."""
        with self.rebuild() as staging_table:
            staging_table.append(rows, batch_id)

    @contextmanager
    def rebuild(self) -> Iterator[Table]:
        """Yield an empty staging table whose data and checkpoint replace this table's if the block succeeds."""
        staging_table = Table(None, self._new_staging_folder())
        yield staging_table
        next_version = int((self.location.last(f"v{_NUMBERED_GLOB}") or "v0")[1:]) + 1
        staging_table._version().create().move_to(
            self.location / f"v{next_version:06d}"
        )
        self.register()

    @contextmanager
    def appending_at_once(self, staging_dir: Folder) -> Iterator[Table]:
        """Yield a staging table whose appends are committed to this table as one batch if the block succeeds.

        On failure they stay uncommitted in ``staging_dir``, and the next such block appends to them.
        """
        staging_table = Table(None, staging_dir)
        yield staging_table
        if not staging_table.is_empty():
            self.append(StagedWrite(staging_table._version(), staging_table.schema()))

    def drop(self) -> None:
        """Drop the catalog entry if it exists, and supersede the data and checkpoint with an empty version."""
        self.spark.sql(f"DROP TABLE IF EXISTS {self.name}")
        with self.rebuild():
            pass

    def progress(self) -> Folder:
        """Return the checkpoint folder for a stream that appends to this table. It resets with each new version."""
        checkpoint_root = self._version() / "_progress"
        latest_checkpoint = checkpoint_root.last(_NUMBERED_GLOB)
        return (
            checkpoint_root / latest_checkpoint
            if latest_checkpoint
            else self.reset_progress()
        )

    def lasting_progress(self) -> Folder:
        """Return the checkpoint folder for a stream that overwrites this table. It persists across versions."""
        return self.location / "_progress/batches"

    def reset_progress(self) -> Folder:
        """Create a new checkpoint so the next stream run reads its source from the start. Existing rows are kept."""
        checkpoint_root = self._version() / "_progress"
        return (
            checkpoint_root
            / f"{checkpoint_root.count(_NUMBERED_GLOB):04d}-{uuid.uuid4().hex[:12]}"
        ).create()

    def superseded(self) -> list[Folder]:
        """List earlier versions, which a retention policy may remove once their readers have finished."""
        return [
            self.location / name
            for name in self.location.names(f"v{_NUMBERED_GLOB}")[:-1]
        ]

    def register(self) -> None:
        """Sync the catalog with the current version's location and schema. Reads and writes do this automatically."""
        if self.name is None:
            return
        version_dir = self._version()
        schema = SavedSchema(version_dir / "_schema").load()
        if not schema:
            return
        if self._registered != (version_dir.uri, schema):
            self._update_catalog(sql_string_literal(version_dir.uri), schema)
            self._registered = (version_dir.uri, schema)
        self.spark.catalog.refreshTable(self.name)

    def _new_staging_folder(self) -> Folder:
        return TemporaryFolder(self.location / "_staging", "write")

    def _version(self) -> Folder:
        return self.location / (self.location.last(f"v{_NUMBERED_GLOB}") or "v000001")

    def _update_catalog(self, location: str, schema: Schema) -> None:
        spark, columns = self.spark, list(schema.items())
        existing_cols = (
            spark.table(self.name).dtypes
            if spark.catalog.tableExists(self.name)
            else []
        )
        if existing_cols and existing_cols == columns[: len(existing_cols)]:
            if len(columns) > len(existing_cols):
                spark.sql(
                    f"ALTER TABLE {self.name} ADD COLUMNS ({to_ddl(dict(columns[len(existing_cols) :]))})"
                )
            spark.sql(f"ALTER TABLE {self.name} SET LOCATION {location}")
            return
        if existing_cols:
            spark.sql(f"DROP TABLE {self.name}")
        spark.sql(
            f"CREATE TABLE {self.name} ({to_ddl(schema)}) USING parquet OPTIONS (recursiveFileLookup true) "
            f"COMMENT {sql_string_literal(self.comment)} LOCATION {location}"
        )
