"""A Parquet table store with atomic, incremental commits across multiple tables.

A table is a short list of *parts*, each stored in a numbered folder. A commit writes its new parts
to unused folders, followed by a small manifest that lists all parts of all tables. Readers use the
latest complete manifest, so a job that fails before writing it has no visible effect.

Commits alternate between two manifest files, and a folder is reused once neither references it.
Storage therefore does not grow with the number of commits, and the previous snapshot stays readable
during a commit. Concurrent writers are not supported.
"""

import copy
import json
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager, suppress
from dataclasses import dataclass
from itertools import count
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from riskframe.operators.rows import create_empty_df, union_all
from riskframe.session import CONCURRENT_WRITE_SETTINGS, session_settings
from riskframe.sources import files

MAX_PARTS = 16

Combine = Callable[[Sequence[DataFrame]], DataFrame]


class Tables:
    """A snapshot of a store's tables, as defined by one manifest."""

    def __init__(
        self, spark: SparkSession, path: str, manifest: dict[str, Any]
    ) -> None:
        self._spark = spark
        self._path = path
        self._manifest = manifest

    def __contains__(self, name: str) -> bool:
        return name in self._manifest["tables"]

    @property
    def version(self) -> int:
        """The number of commits up to this snapshot."""
        return self._manifest["version"]

    @property
    def notes(self) -> dict[str, Any]:
        """Small JSON metadata values committed with the tables, such as a job's progress."""
        return self._manifest["notes"]

    def read(self, name: str) -> DataFrame:
        """Read all rows of a table."""
        return self._load(name, self._table(name)["parts"])

    def parts(self, name: str) -> list[DataFrame]:
        """Return a DataFrame per part, oldest first, or one empty DataFrame if there are none."""
        parts = [self._load(name, [part]) for part in self._table(name)["parts"]]
        return parts or [self.read(name)]

    def _table(self, name: str) -> dict[str, Any]:
        if name not in self:
            raise FileNotFoundError(f"No table {name} is stored at {self._path}")
        return self._manifest["tables"][name]

    def _load(self, name: str, parts: Sequence[dict]) -> DataFrame:
        schema = StructType.fromJson(self._table(name)["schema"])
        if not parts:
            return create_empty_df(self._spark, schema)
        return self._spark.read.schema(schema).parquet(
            *(f"{self._path}/{p['at']}" for p in parts)
        )


class Commit(Tables):
    """A pending commit. Its reads include the staged changes; ``before`` is the prior snapshot."""

    def __init__(
        self, spark: SparkSession, path: str, manifests: Sequence[dict]
    ) -> None:
        super().__init__(spark, path, copy.deepcopy(manifests[-1]))
        self.before = Tables(spark, path, manifests[-1])
        self._manifest["version"] += 1
        tables = (
            table for manifest in manifests for table in manifest["tables"].values()
        )
        used_folders = {
            part["at"].partition("/")[0] for table in tables for part in table["parts"]
        }
        self._free_folders = (
            name for n in count() if (name := f"data-{n}") not in used_folders
        )

    def append(
        self, name: str, df: DataFrame, combine: Combine = union_all
    ) -> DataFrame:
        """Append ``df`` as a new part and return the stored rows.

        If the table then exceeds ``MAX_PARTS``, ``combine`` compacts the newest small parts.
        """
        appended = self._add(name, df.schema, self._write(df))
        self._compact(name, combine)
        return appended

    def append_split(
        self, df: DataFrame, by: str, names: Sequence[str]
    ) -> list[DataFrame]:
        """Append each row to the table in ``names`` given by its ``by`` column, in a single pass."""
        with session_settings(df.sparkSession, CONCURRENT_WRITE_SETTINGS):
            folder = self._write(df, by)
        appended = [
            self._add(name, df.drop(by).schema, f"{folder}/{by}={name}")
            for name in names
        ]
        for name in names:
            self._compact(name, union_all)
        return appended

    def clear(self, name: str) -> None:
        """Drop a table if it exists."""
        self._manifest["tables"].pop(name, None)

    def replace(self, name: str, df: DataFrame) -> None:
        """Overwrite a table with ``df``, which may read from that table."""
        self.clear(name)
        self.append(name, df)

    def rewrite(
        self, name: str, transform: Callable[[DataFrame], DataFrame | None]
    ) -> None:
        """Rewrite each part with ``transform``, skipping parts for which it returns None."""
        parts = self._table(name)["parts"]
        for index, part in enumerate(parts):
            if (transformed := transform(self._load(name, [part]))) is not None:
                parts[index] = self._describe(self._write(transformed))

    def publish(self) -> None:
        """Write the manifest, making all changes visible atomically."""
        manifest = json.dumps(self._manifest)
        files.write_text(
            self._spark, _manifest_path(self._path, self.version), manifest
        )

    def _write(self, df: DataFrame, *partition_by: str) -> str:
        folder = next(self._free_folders)
        writer = df.write.option("partitionOverwriteMode", "static").partitionBy(
            *partition_by
        )
        writer.parquet(f"{self._path}/{folder}", mode="overwrite")
        return folder

    def _add(self, name: str, schema: StructType, folder: str) -> DataFrame:
        table = self._manifest["tables"].setdefault(name, {"parts": []})
        table["schema"] = schema.jsonValue()
        has_rows = files.exists(self._spark, f"{self._path}/{folder}")
        new_parts = [self._describe(folder)] if has_rows else []
        table["parts"] += new_parts
        return self._load(name, new_parts)

    def _describe(self, folder: str) -> dict[str, Any]:
        return {
            "at": folder,
            "bytes": files.total_bytes(self._spark, f"{self._path}/{folder}"),
        }

    def _compact(self, name: str, combine: Combine) -> None:
        """Merge the newest parts, stopping at one that is larger than all newer parts combined."""
        parts = self._table(name)["parts"]
        if len(parts) > MAX_PARTS:
            start = len(parts) - 2
            while start and parts[start - 1]["bytes"] <= sum(
                p["bytes"] for p in parts[start:]
            ):
                start -= 1
            parts[start:] = [
                self._describe(self._write(combine(self.parts(name)[start:])))
            ]


@dataclass(frozen=True)
class TableStore:
    """A set of tables stored under one root folder."""

    spark: SparkSession
    path: str

    def tables(self) -> Tables:
        """Return the latest committed snapshot."""
        return Tables(self.spark, self.path, self._manifests()[-1])

    @contextmanager
    def commit(self) -> Iterator[Commit]:
        """Yield a pending commit, and publish it if the block exits without an error."""
        commit = Commit(self.spark, self.path, self._manifests())
        yield commit
        commit.publish()

    def _manifests(self) -> list[dict[str, Any]]:
        manifests = [{"version": 0, "notes": {}, "tables": {}}]
        for path in (_manifest_path(self.path, slot) for slot in (0, 1)):
            if files.is_file(self.spark, path):
                # Ignore a partially written manifest, since its commit never completed.
                with suppress(json.JSONDecodeError):
                    manifests.append(json.loads(files.read_text(self.spark, path)))
        return sorted(manifests, key=lambda manifest: manifest["version"])


def _manifest_path(path: str, version: int) -> str:
    return f"{path}/_commits/{version % 2}.json"
