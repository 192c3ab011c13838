"""Staged writes: a directory is replaced only once its new content is complete, so a failed write loses no data.

Staging and backup directory names start with an underscore, so Spark's readers skip them. Replaced data is never
deleted here: it is moved under ``_replaced/``, next to the new data, for its owner to restore or expire.
"""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import UTC, datetime

from pyspark.sql import SparkSession

from stopledger.folders import Folder

BACKUP_DIR = "_replaced"


class StagingArea:
    """A hidden directory under ``parent`` whose subdirectories can be promoted to replace those of ``parent``."""

    def __init__(self, spark: SparkSession, parent: str, label: str | None = None):
        """Create a staging area, or reopen an existing one by its ``label``."""
        self.label = label or f"{datetime.now(UTC):%Y%m%d_%H%M%S}_{uuid.uuid4().hex}"
        self._name, self._retired = f"_draft_{self.label}", f"{BACKUP_DIR}/{self.label}"
        self.parent = Folder(spark, parent)
        self.folder = self.parent.inside(self._name)

    def adopt(self, name: str) -> None:
        """Promote a staged subdirectory. This takes two renames, and the destination is briefly absent between them."""
        self.retire(name)
        try:
            self.parent.rename(f"{self._name}/{name}", name)
        except Exception:
            self._restore(name)
            raise

    def withdraw(self, name: str) -> None:
        """Roll back a complete or partial ``adopt``."""
        if not self.folder.has(name):
            self.parent.rename(name, f"{self._name}/{name}")
        self._restore(name)

    def retire(self, name: str) -> None:
        """Move ``name`` from ``parent`` to the backup directory, if it exists."""
        if self.parent.has(name):
            self.parent.rename(name, f"{self._retired}/{name}")

    def _restore(self, name: str) -> None:
        if self.parent.has(f"{self._retired}/{name}"):
            self.parent.rename(f"{self._retired}/{name}", name)


@contextmanager
def drafting(spark: SparkSession, parent: str) -> Iterator[StagingArea]:
    """Yield a new staging area. Anything not promoted by the end of the block is deleted."""
    staging = StagingArea(spark, parent)
    try:
        yield staging
    finally:
        staging.folder.remove()
