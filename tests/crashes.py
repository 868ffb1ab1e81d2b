"""Fault injection that crashes a job after it writes its data but before it commits."""

from __future__ import annotations

from collections.abc import Callable
from unittest.mock import patch

from quaywatch.sources.folders import StorageFolder


def run_with_injected_crashes(job: Callable[[], object]) -> int:
    """Retry a job until it succeeds, injecting a crash at each table's first commit. Return the number of crashes."""
    original_publish = StorageFolder.publish_text
    crashed_paths = set()

    def crash_once(folder: StorageFolder, name: str, text: str) -> None:
        if folder.path not in crashed_paths:
            crashed_paths.add(folder.path)
            raise OSError("staged crash")
        original_publish(folder, name, text)

    with patch.object(StorageFolder, "publish_text", crash_once):
        while True:
            try:
                job()
            except Exception as error:
                if "staged crash" not in str(error):
                    raise
            else:
                return len(crashed_paths)
