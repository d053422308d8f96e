"""Helpers for injecting a failure at a given job step and detecting which files a job wrote."""

from collections.abc import Iterator
from contextlib import contextmanager
from itertools import count
from pathlib import Path
from unittest.mock import patch

from stakescope.sources.markers import MarkerFile


class Stopped(Exception):
    """Raised to simulate the process being killed."""


@contextmanager
def stop_at_marker(step: int) -> Iterator[None]:
    """Allow ``step`` marker writes, then raise ``Stopped`` just before the next one."""
    original_replace = MarkerFile._replace
    write_counter = count()

    def replace_or_raise(marker: MarkerFile, text: str) -> None:
        if next(write_counter) >= step:
            raise Stopped
        original_replace(marker, text)

    with patch.object(MarkerFile, "_replace", replace_or_raise):
        yield


def get_file_mtimes(directory: Path | str) -> dict[Path, int]:
    """Return the modification time, in nanoseconds, of each data file under a directory."""
    mtimes = {path: path.stat().st_mtime_ns for path in Path(directory).rglob("part-*")}
    assert mtimes, f"{directory} holds no data"
    return mtimes
