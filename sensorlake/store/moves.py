"""Multi-file renames backed by a write-ahead log, so that a commit can be completed after a job crashes."""

from __future__ import annotations

import json
import threading
import uuid
from collections.abc import Mapping

from sensorlake.store.folder import Folder

_PENDING = "commits/pending"
_DONE = "commits/done"
_MOVE_LOCK = threading.RLock()


def commit_moves(root: Folder, moves: Mapping[str, str]) -> None:
    """Record the moves in the write-ahead log, then apply them. Fails up front if another job has moved a source file."""
    with _MOVE_LOCK:
        if missing_files := [name for name in moves if not root.has(name)]:
            raise FileNotFoundError(
                f"{root.path}/{missing_files[0]} was replaced by another job"
            )
        root.publish(f"{_PENDING}/{uuid.uuid4().hex}.json", json.dumps(moves, indent=1))
        replay_pending_moves(root)


def replay_pending_moves(root: Folder) -> None:
    """Apply the pending moves in the write-ahead log. File names are never reused, so replay is idempotent."""
    with _MOVE_LOCK:
        for name in root.names(_PENDING):
            for source, target in json.loads(root.read(f"{_PENDING}/{name}")).items():
                root.rename(source, target)
            root.rename(f"{_PENDING}/{name}", f"{_DONE}/{name}")
