"""Versioned output folders with atomic commits.

Each write goes to a new subfolder and is committed by publishing a numbered manifest. Data files are never
renamed, overwritten or deleted, so this is safe on object stores, readers never see partial writes, and a failed
job leaves the previous version intact. The manifest records the live versions, so the folder itself is never
listed, regardless of history length. Concurrent writers to the same folder are not supported.
"""

import hashlib
import json
import re
import uuid
from bisect import bisect_left
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass

from pyspark.sql import SparkSession

from shelfrank.sources import files

FULL = "full"

_LABEL_PATTERN = r"[A-Za-z0-9_.-]*"


def make_label(job_name: str, source: str) -> str:
    """Build a deterministic label from a job name and an arbitrary source string."""
    return f"{job_name}-{hashlib.sha256(source.encode()).hexdigest()[:12]}"


@dataclass(frozen=True)
class Version:
    """A committed write. ``label`` is an idempotency key that lets a rerun skip the write."""

    subfolder: str
    kind: str
    label: str
    n_buckets: int


@dataclass(frozen=True)
class VersionedFolder:
    """A folder of numbered versions."""

    spark: SparkSession
    path: str

    def live_versions(self) -> list[Version]:
        """Return the versions in the current snapshot, oldest first, excluding superseded ones."""
        upper_bound = 1
        while self._is_complete(upper_bound):
            upper_bound *= 2
        latest_number = (
            bisect_left(
                range(upper_bound),
                True,
                upper_bound // 2 + 1,
                key=lambda n: not self._is_complete(n),
            )
            - 1
        )
        return self._manifest(latest_number) if latest_number else []

    def exists(self) -> bool:
        """Return whether any version has been committed."""
        return self._is_complete(1)

    def has(self, label: str) -> bool:
        """Return whether a version with this label has been committed. Always false for an empty label."""
        return bool(label and self._labelled(label))

    def latest(self, label: str = "") -> str:
        """Return the path of the latest committed version, optionally filtered by label."""
        versions = self._labelled(label) if label else self.live_versions()
        if not versions:
            raise FileNotFoundError(f"{self.path} holds no completely written version")
        return self.path_of(versions[-1])

    def path_of(self, version: Version) -> str:
        """Return the path of a version's data folder."""
        return f"{self.path}/{version.subfolder}"

    @contextmanager
    def new_version(
        self,
        label: str = "",
        kind: str = FULL,
        on_top_of: Sequence[Version] = (),
        n_buckets: int = 1,
    ) -> Iterator[str]:
        """Yield a new output path and commit the version if the block exits without an error.

        The new version supersedes all earlier versions except those in ``on_top_of``.
        """
        attempts_folder = self._attempts_folder(label)
        live_versions = self.live_versions()
        number = (
            _parse_version_number(live_versions[-1].subfolder) + 1
            if live_versions
            else 1
        )
        subfolder = "-".join(
            filter(None, [f"v{number:08d}", kind, uuid.uuid4().hex[:8], label])
        )
        yield f"{self.path}/{subfolder}"
        if label:
            files.write_text(self.spark, f"{attempts_folder}/{subfolder}")
        manifest = [
            asdict(version)
            for version in (*on_top_of, Version(subfolder, kind, label, n_buckets))
        ]
        files.publish_text(
            self.spark, self._manifest_path(number), json.dumps(manifest)
        )

    def _manifest_path(self, number: int) -> str:
        return f"{self.path}/_manifests/{number:08d}.json"

    def _is_complete(self, number: int) -> bool:
        return files.exists(self.spark, self._manifest_path(number))

    def _manifest(self, number: int) -> list[Version]:
        return [
            Version(**entry)
            for entry in json.loads(
                files.read_text(self.spark, self._manifest_path(number))
            )
        ]

    def _attempts_folder(self, label: str) -> str:
        if not re.fullmatch(_LABEL_PATTERN, label):
            raise ValueError(
                f"a label may hold letters, digits, '_', '.' and '-', not {label!r}"
            )
        return f"{self.path}/_labels/label={label}"

    def _labelled(self, label: str) -> list[Version]:
        """Return committed versions with this label. Label markers precede the commit, so check each one's manifest."""
        subfolders = [
            path.rpartition("/")[2]
            for path in files.glob(self.spark, f"{self._attempts_folder(label)}/v*")
        ]
        committed = [
            self._manifest(number)[-1]
            for number in map(_parse_version_number, subfolders)
            if self._is_complete(number)
        ]
        return [version for version in committed if version.label == label]


def _parse_version_number(subfolder: str) -> int:
    return int(subfolder.partition("-")[0].removeprefix("v"))
