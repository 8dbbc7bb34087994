"""The numbered version folders that store a ``VersionedTable``."""

import re
from typing import NamedTuple

from pyspark.sql import SparkSession

from newsflow.filesystem import Location

_FOLDER_NAME_PATTERN = re.compile(r"v(\d+)-try(\d+)-from(\d+)")


class VersionFolder(NamedTuple):
    """A folder holding the net changes of versions ``since`` through ``version``."""

    version: int
    attempt: int
    since: int
    path: str


class VersionFolders:
    """The version folders under ``path``.

    A folder is committed once Spark writes its ``_SUCCESS`` marker. Folders are never modified or deleted.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._spark, self._path = spark, path

    def newest(self, before: int | None = None) -> VersionFolder | None:
        """Return the latest committed folder, optionally before a given version.

        Versions are usually consecutive, so ``before - 1`` is tried first to avoid a full listing.
        """
        for version in (before - 1, None) if before else (None,):
            for folder in sorted(self._listed(version), reverse=True):
                is_earlier = before is None or folder.version < before
                if (
                    is_earlier
                    and Location(self._spark, f"{folder.path}/_SUCCESS").exists()
                ):
                    return folder
        return None

    def current(self, before: int | None = None) -> list[VersionFolder]:
        """Return the folders in the latest snapshot, optionally before a given version, newest first."""
        latest = self.newest(before)
        folders = [latest] if latest else []
        while folders and (since := folders[-1].since):
            previous = self.newest(before=since)
            if previous is None or previous.version != since - 1:
                raise FileNotFoundError(
                    f"{self._path} lacks version {since - 1}, which later ones build on."
                )
            folders.append(previous)
        return folders

    def superseded(self) -> list[VersionFolder]:
        """Return the folders no longer needed to read the table or retry its last commit."""
        current = self.current()
        if not current:
            return []
        last_version = current[0].version
        required = {*current, *self.current(before=last_version)}
        return [
            folder
            for folder in self._listed()
            if folder.version <= last_version and folder not in required
        ]

    def new_path(self, version: int, on_top_of: VersionFolder | None) -> str:
        attempt = 1 + max(
            (folder.attempt for folder in self._listed(version)), default=0
        )
        return f"{self._path}/v{version:010d}-try{attempt}-from{on_top_of.version + 1 if on_top_of else 0}"

    def _listed(self, version: int | None = None) -> list[VersionFolder]:
        names = Location(self._spark, self._path).children(
            "v*" if version is None else f"v{version:010d}-*"
        )
        matches = filter(None, map(_FOLDER_NAME_PATTERN.fullmatch, names))
        return [
            VersionFolder(*map(int, match.groups()), f"{self._path}/{match[0]}")
            for match in matches
        ]
