"""Atomic commit protocol for staged writes.

A failed overwrite loses the old rows, and a retried append duplicates the new ones. To avoid both,
Spark writes `new/day=<date>/write=<name>` in a staging folder, and renaming that folder into
`_pending` commits the write. Its partitions are then moved into place; after a crash, the next job
completes the move. The remaining folder is archived in `_done` together with the replaced data,
which is not deleted.
"""

from __future__ import annotations

from gapsignals.sources.files import Folder

# Write modes: append to date partitions (ADDED) or overwrite them (WHOLE).
ADDED, WHOLE = "added", "whole"


def commit_staged_write(folder: Folder, staging_dir: str, write_name: str) -> None:
    """Commit a staged write. `write_name` has the form `<mode>-<id>`."""
    folder.rename(staging_dir, f"_pending/{write_name}")
    finish_pending_commit(folder)


def finish_pending_commit(folder: Folder) -> None:
    """Move a pending write into place. Safe to retry after a failure at any step."""
    for write_name in folder.names("_pending/*"):
        pending_dir, (mode, write_id) = f"_pending/{write_name}", write_name.split("-")
        for partition in folder.names(f"{pending_dir}/new/day=*"):
            target_dir = (
                partition if mode == WHOLE else f"{partition}/write={write_name}"
            )
            if folder.exists(f"{pending_dir}/new/{target_dir}"):
                if folder.exists(target_dir):
                    folder.rename(target_dir, f"{pending_dir}/old/{target_dir}")
                folder.rename(f"{pending_dir}/new/{target_dir}", target_dir)
        folder.rename(pending_dir, f"_done/{write_id}")
