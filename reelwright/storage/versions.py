"""Versioned output folders that are committed by writing a ``_SUCCESS`` marker.

Every write goes to a new numbered folder, so an interrupted job never affects readers. A ``full``
version supersedes all earlier versions, and a ``delta`` version adds to them. Nothing is ever deleted.
"""

import hashlib
import re

from pyspark.sql import SparkSession

from reelwright.storage import files

FULL, DELTA = "full", "delta"
SUCCESS_MARKER = "_SUCCESS"
_VERSION_FOLDER_PATTERN = re.compile(rf"(\d{{8}})-({FULL}|{DELTA})(-[0-9a-f]+)?")


def _token_suffix(token: str | None) -> str:
    return (
        "" if token is None else "-" + hashlib.sha256(token.encode()).hexdigest()[:24]
    )


class VersionStore:
    """Manages the version folders under ``root``. Concurrent writers are not supported."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def _names(self) -> list[str]:
        return sorted(
            name
            for name in files.list_child_names(self.spark, self.root)
            if _VERSION_FOLDER_PATTERN.fullmatch(name)
        )

    def live(self, token: str | None = None) -> list[str]:
        """List the committed folders from the latest full version onwards, oldest first, optionally filtered by ``token``."""
        folders = []
        for name in reversed(self._names()):
            matches_token = name.endswith(_token_suffix(token))
            if (matches_token or FULL in name) and files.exists(
                self.spark, f"{self.root}/{name}/{SUCCESS_MARKER}"
            ):
                if matches_token:
                    folders.append(f"{self.root}/{name}")
                if FULL in name:
                    break
        return folders[::-1]

    def partitions(self, column: str) -> dict[str, str]:
        """Map each value of the partition ``column`` to its latest committed partition folder."""
        entries = (
            (folder, name)
            for folder in self.live()
            for name in files.list_child_names(self.spark, folder)
        )
        return {
            name.partition("=")[2]: f"{folder}/{name}"
            for folder, name in entries
            if name.startswith(f"{column}=")
        }

    def next_folder(self, kind: str, token: str | None = None) -> str:
        """Return the path for the next write, skipping version numbers used by uncommitted attempts."""
        names = self._names()
        next_version = (
            int(_VERSION_FOLDER_PATTERN.fullmatch(names[-1])[1]) + 1 if names else 0
        )
        return f"{self.root}/{next_version:08d}-{kind}{_token_suffix(token)}"

    def publish(self, folder: str) -> None:
        """Commit ``folder`` by writing its ``_SUCCESS`` marker, unless Spark has already written one."""
        if not files.exists(self.spark, f"{folder}/{SUCCESS_MARKER}"):
            files.write_text(self.spark, f"{folder}/{SUCCESS_MARKER}", "")
