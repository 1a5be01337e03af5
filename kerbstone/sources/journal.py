"""A durable commit log of the work a job has completed."""

import json

from kerbstone.sources.files import Folder

_JOURNAL_DIR = "_journal"


class Journal:
    """Sequentially numbered JSON entries in a directory. Appends are atomic and assume a single writer."""

    def __init__(self, folder: Folder):
        self._folder = folder

    def entries(self) -> list[dict]:
        """Return all entries, oldest first."""
        return [self._read(name) for name in self._folder.names(_JOURNAL_DIR)]

    def latest(self) -> dict | None:
        """Return the latest entry, or None if the journal is empty."""
        count = self._count()
        return self._read(self._name(count)) if count else None

    def append(self, entry: dict) -> None:
        """Append an entry with the next sequence number."""
        self._folder.add_text(
            f"{_JOURNAL_DIR}/{self._name(self._count() + 1)}", json.dumps(entry)
        )

    def _count(self) -> int:
        """Count entries by exponential search to avoid listing a long journal. Relies on gapless sequence numbers."""
        count, step = 0, 1
        while self._has(count + step):
            count, step = count + step, step * 2
        while step := step // 2:
            count += step * self._has(count + step)
        return count

    def _has(self, sequence_number: int) -> bool:
        return self._folder.exists(f"{_JOURNAL_DIR}/{self._name(sequence_number)}")

    def _read(self, name: str) -> dict:
        return json.loads(self._folder.read_text(f"{_JOURNAL_DIR}/{name}"))

    @staticmethod
    def _name(sequence_number: int) -> str:
        return f"{sequence_number:010d}.json"
