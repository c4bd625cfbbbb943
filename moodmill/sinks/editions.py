"""Snapshot publishing: replace the shards in a directory that readers access by a fixed path.

The directory's `_SUCCESS` marker is a manifest of the entries in the current snapshot. Publishing moves exactly
those entries into `_superseded`, which Spark's readers skip, and moves the new ones in. Other files are never
touched, and nothing is deleted: retention of superseded snapshots is up to the directory's owner.

During the swap there is no marker, and the manifests are named `_PENDING-*`. If a writer crashes at that point,
the next one uses them to find the entries to archive. Concurrent writers to the same directory are not supported.
"""

import logging
import uuid
from collections.abc import Mapping
from datetime import UTC, datetime

from moodmill.storage import SUCCESS_MARKER, FileSystemClient

SUPERSEDED_DIR = "_superseded"

_PENDING_PREFIX = "_PENDING-"

_log = logging.getLogger(__name__)


def publish_snapshot(
    fs: FileSystemClient, folder: str, staged: Mapping[str, str]
) -> None:
    """Publish a new snapshot of `folder`. `staged` maps each staged path to its final name."""
    existing = set(fs.names(folder))
    manifests = sorted(
        name
        for name in existing
        if name == SUCCESS_MARKER or name.startswith(_PENDING_PREFIX)
    )
    previous = existing & {
        name
        for manifest in manifests
        for name in fs.read_text(f"{folder}/{manifest}").split("\n")
    }
    if conflicts := (existing - previous) & set(staged.values()):
        raise FileExistsError(
            f"{folder}/{min(conflicts)} belongs to no earlier edition, so it is not replaced"
        )

    pending_manifest = f"{folder}/{_PENDING_PREFIX}{uuid.uuid4().hex[:12]}"
    fs.create(pending_manifest, "\n".join(staged.values()).encode())
    if manifests:
        _archive_previous_snapshot(fs, folder, previous, manifests)
    fs.move({path: f"{folder}/{name}" for path, name in staged.items()})
    fs.move({pending_manifest: f"{folder}/{SUCCESS_MARKER}"})


def _archive_previous_snapshot(
    fs: FileSystemClient, folder: str, entries: set[str], manifests: list[str]
) -> None:
    archive_id = f"{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:12]}"
    archive_dir = f"{folder}/{SUPERSEDED_DIR}/{archive_id}"
    if SUCCESS_MARKER in manifests:
        fs.move(
            {f"{folder}/{SUCCESS_MARKER}": f"{folder}/{_PENDING_PREFIX}{archive_id}"}
        )
    pending_manifests = [
        _PENDING_PREFIX + archive_id if name == SUCCESS_MARKER else name
        for name in manifests
    ]
    for names in (entries, pending_manifests):
        fs.move({f"{folder}/{name}": f"{archive_dir}/{name}" for name in names})
    _log.warning(
        "The earlier edition is kept in %s. Delete it when nobody needs it any more.",
        archive_dir,
    )
