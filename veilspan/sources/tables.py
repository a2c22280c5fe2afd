"""Parquet tables with atomic writes.

Each write is staged in a hidden directory and committed by renaming it to
``generation=<n>/load=<id>``. An append adds a load. An overwrite renames the current generation to
``_retired-<n>`` before publishing the next one, so any Parquet reader that opens the table
directory sees at most one generation. A job can read the table it overwrites, and an interrupted
job leaves the table unchanged. Requires atomic directory renames and a single writer at a time.
"""

from __future__ import annotations

import logging
import re
from collections.abc import Callable, Collection, Iterator, Sequence
from contextlib import contextmanager
from urllib.parse import unquote
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from veilspan.sources.files import Folder, ManagedFolder
from veilspan.sources.schemas import Schema, ddl

log = logging.getLogger(__name__)

# Compaction skips loads of at least this size.
LARGE_LOAD_BYTES = 2**30

# Generation states: written but unpublished, current, moving retained directories out, replaced.
_NEXT = "_next-"
_CURRENT = "generation="
_LEAVING = "_leaving-"
_RETIRED = "_retired-"
_GENERATION_DIGITS = 8
_EARLIER_LOADS = "_earlier-loads"
_KEPT_LOADS = "_kept-loads"
_LOAD_ID_PATTERN = re.compile(r"[A-Za-z0-9][A-Za-z0-9._-]{0,199}")


def validate_load_id(load_id: str) -> str:
    """Validate that ``load_id`` is safe to use in a directory name and return it."""
    if not _LOAD_ID_PATTERN.fullmatch(load_id):
        raise ValueError(
            f"a load id consists of letters, digits, '.', '_' and '-': {load_id!r}"
        )
    return load_id


class ParquetTable:
    """A table with an explicit schema, backed by a directory of Parquet files.

    Plain Parquet files or directories created by other tools are supported as read-only.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: Schema,
        partition_by: Sequence[str] = (),
    ) -> None:
        self.spark = spark
        self.folder = Folder(spark, path)
        self.schema = schema
        self.partition_by = tuple(partition_by)
        self._own_loads: dict[str, ManagedFolder] = {}
        self._inherited: tuple[str, set[str]] = "", set()

    def create(self) -> None:
        """Create an empty table if none exists, and complete any interrupted overwrite."""
        generations = self._generations()
        if not generations:
            if self.folder.is_file() or self.folder.count("[^_.]*"):
                raise ValueError(
                    f"{self.folder.path} holds other data; copy it into a new table"
                )
            (self.folder / _format_generation_name(_CURRENT, 1)).create()
        if pending_loads := self._lagging_loads(generations):
            old_name = _format_generation_name(
                _LEAVING, _parse_generation_number(generations[-2])
            )
            new_name = generations[-1]
            if generations[-2] != old_name:
                (self.folder / generations[-2]).rename(old_name)
            for load in pending_loads:
                (self.folder / old_name / load).move_to(self.folder / new_name / load)
            generations[-2] = old_name
        for name in generations[:-1]:
            (self.folder / name).rename(
                _format_generation_name(_RETIRED, _parse_generation_number(name))
            )
        if generations and generations[-1].startswith(_NEXT):
            (self.folder / generations[-1]).rename(
                _format_generation_name(
                    _CURRENT, _parse_generation_number(generations[-1])
                )
            )

    def current_folder(self) -> Folder:
        """Return the directory containing the current data."""
        generations = self._generations()
        return self.folder / generations[-1] if generations else self.folder

    def read(self) -> DataFrame:
        """Read the current contents of the table."""
        generations = self._generations()
        df = self._read(self.folder / generations[-1] if generations else self.folder)
        if pending_loads := self._lagging_loads(generations):
            return df.union(self._read(self.folder / generations[-2], pending_loads))
        return df

    def loads(self) -> set[str]:
        """Return the ids of the loads that make up the current generation."""
        names = {
            *self.current_folder().names("load=*"),
            *self._lagging_loads(self._generations()),
        }
        return {_parse_load_id(name).removeprefix("load=") for name in names}

    def read_load(self, load_id: str) -> DataFrame:
        """Read a single load, given an id returned by ``loads``."""
        generations = self._generations()
        load = f"load={validate_load_id(load_id)}"
        current_dir = self.folder / generations[-1]
        if pending_loads := {
            name
            for name in self._lagging_loads(generations)
            if _parse_load_id(name) == load
        }:
            df = self._read(self.folder / generations[-2], pending_loads)
            return (
                df.union(self._read(current_dir, [load]))
                if (current_dir / load).exists()
                else df
            )
        return self._read(current_dir, [load])

    def n_loads(self) -> int:
        """Return the number of loads in the current generation."""
        return self.current_folder().count("load=*")

    def has_load(self, load_id: str) -> bool:
        """Return whether this load was ever appended, even if it has since been overwritten."""
        load = f"load={validate_load_id(load_id)}"
        current_dir = self.current_folder()
        return (current_dir / load).exists() or load in self._earlier_loads(current_dir)

    def append(
        self,
        rows: DataFrame,
        load_id: str,
        should_commit: Callable[[], bool] | None = None,
    ) -> bool:
        """Append ``rows`` idempotently by ``load_id`` and return whether they were added.

        ``should_commit`` is called after the rows are staged; returning False discards them.
        """
        self.create()
        if self.has_load(load_id):
            log.warning(
                "%s already holds load %s; nothing was added", self.folder.path, load_id
            )
            return False
        with self._staging() as staging_dir:
            self._write(rows, staging_dir.path)
            if should_commit and not should_commit():
                staging_dir.discard()
                return False
            staging_dir.move_to(self.current_folder() / f"load={load_id}")
        self._own_loads[f"load={load_id}"] = staging_dir
        return True

    def replace(self, rows: DataFrame) -> None:
        """Overwrite the table with ``rows``.

        Replaced files written by this instance are deleted. Files from other runs are never
        deleted; see ``retired_folders``.
        """
        self.create()
        self._replace(rows)

    def compact(self, large_bytes: int = LARGE_LOAD_BYTES) -> None:
        """Compact loads smaller than ``large_bytes`` into one, without reading the others."""
        self.create()
        current_dir = self.current_folder()
        loads = set(current_dir.names("load=*"))
        if small_loads := {
            load for load in loads if (current_dir / load).n_bytes() < large_bytes
        }:
            df = self._read(current_dir, small_loads)
            self._check_layout(df)
            self._replace(
                df.hint("rebalance", *self.partition_by), kept=loads - small_loads
            )

    def retired_folders(self) -> list[str]:
        """List replaced generations that still contain data. Cleanup is left to their owner."""
        generations = self._generations()
        n_in_use = 2 if self._lagging_loads(generations) else 1
        names = [*self.folder.names(f"{_RETIRED}*"), *generations[:-n_in_use]]
        folders = (self.folder / name for name in names)
        return [folder.path for folder in folders if folder.count("load=*")]

    def _replace(self, rows: DataFrame, kept: Collection[str] = ()) -> None:
        """Commit a new generation with ``rows`` and the ``kept`` loads or load subdirectories."""
        old_dir = self.current_folder()
        rewrite_load = f"load=rewrite-{uuid4().hex}"
        loads = old_dir.names("load=*")
        with self._staging() as staging_dir:
            rewrite_dir = ManagedFolder(self.spark, (staging_dir / rewrite_load).path)
            self._write(rows, rewrite_dir.path)
            if (self.current_folder().path, self.n_loads()) != (
                old_dir.path,
                len(loads),
            ):
                raise RuntimeError(
                    f"{self.folder.path} was written to meanwhile; run again"
                )
            manifest = "\n".join(sorted(self._earlier_loads(old_dir).union(loads)))
            (staging_dir / _EARLIER_LOADS).write_bytes(manifest.encode())
            if kept:
                (staging_dir / _KEPT_LOADS).write_bytes(
                    "\n".join(sorted(kept)).encode()
                )
            staging_dir.move_to(
                self.folder
                / _format_generation_name(
                    _NEXT, _parse_generation_number(old_dir.path) + 1
                )
            )
        for load in self._own_loads.keys() - map(_parse_load_id, kept):
            self._own_loads.pop(load).discard()
        self.create()
        for load in self._own_loads.keys() - kept:
            obsolete_dir = self._own_loads[load]
            obsolete_dir.follow(
                self.folder
                / _format_generation_name(
                    _RETIRED, _parse_generation_number(old_dir.path)
                )
                / load
            )
            obsolete_dir.discard()
        self._own_loads[rewrite_load], new_dir = rewrite_dir, self.current_folder()
        for load, folder in self._own_loads.items():
            folder.follow(new_dir / load)

    def _generations(self) -> list[str]:
        return sorted(
            self.folder.names(f"{{{_CURRENT},{_NEXT},{_LEAVING}}}*"),
            key=_parse_generation_number,
        )

    def _lagging_loads(self, generations: list[str]) -> set[str]:
        """Return retained directories not yet moved from the previous generation to the latest."""
        if len(generations) < 2:
            return set()
        old_dir, new_dir = (self.folder / name for name in generations[-2:])
        return {
            name
            for name in _read_manifest(new_dir / _KEPT_LOADS)
            if (old_dir / name).exists()
        }

    def _check_layout(self, df: DataFrame) -> None:
        """Raise if the first input file lacks columns, which would be rewritten as nulls."""
        if files := df.inputFiles():
            file_columns = self.spark.read.parquet(unquote(files[0])).columns
            if missing_columns := sorted(
                self.schema.keys() - {*file_columns, *self.partition_by}
            ):
                raise ValueError(
                    f"{self.folder.path} has another layout: it lacks {missing_columns}"
                )

    def _read(self, generation: Folder, loads: Collection[str] = ()) -> DataFrame:
        """Read the given loads from a generation, or all of its loads if none are given."""
        reader = self.spark.read.schema(ddl(self.schema))
        paths = [generation.path]
        if loads:
            reader = reader.option("basePath", generation.path)
            paths = [f"{generation.path}/{load}" for load in sorted(loads)]
        return reader.parquet(*paths).selectExpr(*self.schema)

    def _earlier_loads(self, generation: Folder) -> set[str]:
        if self._inherited[0] != generation.path:
            self._inherited = generation.path, _read_manifest(
                generation / _EARLIER_LOADS
            )
        return self._inherited[1]

    def _columns_to_write(self, rows: DataFrame) -> list[str]:
        return list(self.schema)

    def _write(self, rows: DataFrame, path: str, **options: int | str) -> None:
        writer = rows.selectExpr(*self._columns_to_write(rows)).write.mode("append")
        writer.options(**options).partitionBy(*self.partition_by).parquet(path)

    @contextmanager
    def _staging(self) -> Iterator[ManagedFolder]:
        """Yield a hidden staging directory, deleting it if the block raises."""
        staging_dir = ManagedFolder(
            self.spark, f"{self.folder.path}/_staging-{uuid4().hex}"
        )
        try:
            yield staging_dir
        except Exception:
            staging_dir.discard()
            raise


def _read_manifest(file: Folder) -> set[str]:
    return set(file.read_bytes().decode().split()) if file.exists() else set()


def _parse_load_id(kept: str) -> str:
    return kept.partition("/")[0]


def _format_generation_name(state: str, number: int) -> str:
    return f"{state}{number:0{_GENERATION_DIGITS}}"


def _parse_generation_number(generation: str) -> int:
    return int(generation[-_GENERATION_DIGITS:])


def write_table(
    rows: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Overwrite the table at ``path`` with ``rows`` and read it back."""
    table = ParquetTable(rows.sparkSession, path, dict(rows.dtypes), partition_by)
    table.replace(rows)
    return table.read()
