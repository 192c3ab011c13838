"""All-or-nothing commits across multiple outputs.

Each output is first written in full to a staging area next to its destination. A small marker file listing the
staging areas is then renamed into the root directory: this is the commit point. Only then are the staged outputs
promoted, using renames alone. An error during promotion triggers a rollback. If the process crashes instead, the
marker remains and the next writer completes the commit before doing anything else.
"""

import json
import logging
import uuid
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager, nullcontext

from pyspark.sql import SparkSession

from stopledger.folders import Folder
from stopledger.sinks.drafts import StagingArea, drafting

log = logging.getLogger(__name__)

MARKER = "_commit.json"


class _DeferredStagingArea(StagingArea):
    """A staging area that records ``adopt`` calls so they can be applied at commit time."""

    def __init__(self, spark: SparkSession, parent: str):
        super().__init__(spark, parent)
        self.names: list[str] = []

    def adopt(self, name: str) -> None:
        self.names.append(name)


class Commit:
    """Tracks the staging areas of a ``committing`` block. Multiple threads may add to it concurrently."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self.drafts: list[_DeferredStagingArea] = []

    def draft_in(self, parent: str) -> StagingArea:
        """Create a staging area whose outputs are promoted on commit. Staging areas are promoted in creation order."""
        self.drafts.append(staging := _DeferredStagingArea(self._spark, parent))
        return staging


def open_staging_area(
    spark: SparkSession, parent: str, commit: Commit | None
) -> AbstractContextManager[StagingArea]:
    """Open a staging area tied to ``commit``, or one that promotes outputs immediately if there is no commit."""
    return nullcontext(commit.draft_in(parent)) if commit else drafting(spark, parent)


@contextmanager
def committing(spark: SparkSession, folder: str) -> Iterator[Commit]:
    """Yield a commit whose writes all take effect when the block exits, or are all discarded on error.

    ``folder`` holds the commit marker and supports only one writer at a time. Outputs may be located outside it.
    """
    recover_interrupted_commit(spark, folder)
    commit = Commit(spark)
    root = Folder(spark, folder)
    try:
        yield commit
        if commit.drafts:
            _switch(spark, root, commit)
    finally:
        # While the marker exists, the staging areas hold committed data awaiting promotion and must not be deleted.
        if not root.has(MARKER):
            for staging in commit.drafts:
                staging.folder.remove()


def recover_interrupted_commit(spark: SparkSession, folder: str) -> None:
    """Complete a commit whose writer crashed after the commit point. Safe to retry if recovery is interrupted."""
    root = Folder(spark, folder)
    if root.has(MARKER):
        log.warning("Finishing a publication in %s that was interrupted", folder)
        for entry in json.loads(root.text(MARKER)):
            staging = StagingArea(
                spark,
                f"{folder}/{entry['folder']}" if entry["inside"] else entry["folder"],
                entry["draft"],
            )
            for name in filter(staging.folder.has, entry["names"]):
                staging.adopt(name)
        StagingArea(spark, folder).retire(MARKER)


def _switch(spark: SparkSession, root: Folder, commit: Commit) -> None:
    temp_marker = f"_commit_{uuid.uuid4().hex}.tmp"
    undo_log = []
    try:
        root.put(
            temp_marker,
            json.dumps(
                [_build_manifest_entry(staging, root) for staging in commit.drafts],
                indent=1,
            ),
        )
        root.rename(temp_marker, MARKER)
        for deferred in commit.drafts:
            staging = StagingArea(spark, deferred.parent.path, deferred.label)
            for name in deferred.names:
                undo_log.append((staging, name))
                staging.adopt(name)
        root.rename(MARKER, temp_marker)
    except BaseException:
        if root.has(MARKER):
            for staging, name in reversed(undo_log):
                staging.withdraw(name)
            root.rename(MARKER, temp_marker)
        raise
    finally:
        root.inside(temp_marker).remove()


def _build_manifest_entry(draft: _DeferredStagingArea, root: Folder) -> dict:
    """Build a manifest entry. Paths under ``root`` are stored as relative, so it can be moved or restored elsewhere."""
    parent_uri = f"{draft.parent.uri()}/"
    root_uri = f"{root.uri()}/"
    location = {
        "folder": parent_uri.removeprefix(root_uri),
        "inside": parent_uri.startswith(root_uri),
    }
    return location | {"draft": draft.label, "names": draft.names}
