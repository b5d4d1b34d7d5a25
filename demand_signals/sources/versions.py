"""Atomically overwrite or append to an output by writing a new numbered folder and then committing it.

Readers see only committed folders, so an interrupted job leaves the previous output live and a rerun
takes the next version number. Nothing is ever deleted; ``superseded_folders`` lists the folders that can
be removed. Assumes a single writer at a time.

Each commit adds a numbered entry to the output's commit log, listing the folders live at that point. The latest
entry is found by probing entry numbers, so readers and writers do not need to list the history.
"""

import json
import re
from collections.abc import Callable, Iterator
from contextlib import suppress
from dataclasses import dataclass
from itertools import count

from demand_signals.sources.files import Location

_COMMIT_MARKER = "_PUBLISHED"
_FOLDER_NAME_PATTERN = re.compile(r"(\d+)-(full|delta)(?:-(.+))?")


@dataclass(frozen=True)
class Version:
    """One version folder of an output. A full snapshot supersedes all earlier versions; a delta adds to them.

    The label identifies the version's inputs, so that a rerun can detect that it is already written.
    """

    number: int
    is_delta: bool
    label: str
    folder: Location


class VersionedFolder:
    def __init__(self, root: Location):
        self.root = root
        self._known_entries = 0

    def attempts(self) -> list[Version]:
        """List all versions, committed or not, newest first."""
        versions = map(
            self._version,
            filter(_FOLDER_NAME_PATTERN.fullmatch, self.root.subfolders()),
        )
        return sorted(versions, key=lambda version: -version.number)

    def current(self) -> Version | None:
        return next(iter(self.live()), None)

    def live(self, as_of: int | None = None) -> list[Version]:
        """Return the latest full snapshot and subsequent deltas, newest first, optionally as of a given version."""
        for entry_number in range(self._count_entries(), 0, -1):
            # Treat a log entry truncated by an interrupted write as uncommitted.
            with suppress(json.JSONDecodeError):
                live_versions = list(
                    map(
                        self._version, json.loads(self._entry(entry_number).read_text())
                    )
                )
                if as_of is None or live_versions[0].number <= as_of:
                    return live_versions
        return self._live_before_any_entry(as_of)

    def publish(
        self,
        write_fn: Callable[[Location], object],
        label: str = "",
        delta: bool = False,
    ) -> Version:
        """Call ``write_fn`` on a new folder, then commit that folder as the current version."""
        previous_versions = self.live()
        numbers = count(previous_versions[0].number + 1 if previous_versions else 1)
        names = (
            f"{number:06d}-{'delta' if delta else 'full'}-{label}".removesuffix("-")
            for number in numbers
        )
        version = next(
            version
            for version in map(self._version, names)
            if not version.folder.exists()
        )
        write_fn(version.folder)
        live_folder_names = [
            v.folder.name for v in [version, *(previous_versions if delta else [])]
        ]
        self._entry(self._known_entries + 1).write_text(json.dumps(live_folder_names))
        # Write the marker last, so that an interruption never leaves one on an uncommitted folder.
        (version.folder / _COMMIT_MARKER).write_text("")
        return version

    def _version(self, folder_name: str) -> Version:
        number, kind, label = _FOLDER_NAME_PATTERN.fullmatch(folder_name).groups("")
        return Version(int(number), kind == "delta", label, self.root / folder_name)

    def _entry(self, number: int) -> Location:
        return self.root / f"_log/{number:06d}.json"

    def _count_entries(self) -> int:
        """Count the log entries using exponential search from the last known entry."""
        step = 1
        while step:
            if self._entry(self._known_entries + step).exists():
                self._known_entries, step = self._known_entries + step, 2 * step
            else:
                step //= 2
        return self._known_entries

    def _live_before_any_entry(self, as_of: int | None) -> list[Version]:
        """Resolve the live versions from commit markers when no log entry applies."""
        live_versions = []
        for version in self.attempts():
            if (as_of is None or version.number <= as_of) and (
                version.folder / _COMMIT_MARKER
            ).exists():
                live_versions.append(version)
                if not version.is_delta:
                    break
        return live_versions


def superseded_folders(root: Location) -> Iterator[Location]:
    """Recursively yield the superseded or abandoned folders under ``root``, which no new reader will open."""
    output = VersionedFolder(root)
    if all_versions := output.attempts():
        live_versions = {
            version.folder.name: version.number for version in output.live()
        }
        latest_number = max(live_versions.values(), default=0)
        yield from (
            v.folder
            for v in all_versions
            if v.folder.name not in live_versions and v.number <= latest_number
        )
    else:
        for name in root.subfolders():
            yield from superseded_folders(root / name)
