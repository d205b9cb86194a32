"""A durable record of work that must happen only once."""

from __future__ import annotations

from dataclasses import dataclass
from typing import Any

from shopstrata.sinks.files import Folder


@dataclass(frozen=True)
class Ledger:
    """Stores one JSON file per entry, so that concurrent jobs never write to the same file."""

    folder: Folder

    def __contains__(self, name: str) -> bool:
        return (self.folder / f"{name}.json").exists()

    def names(self) -> list[str]:
        """Return the sorted names of all entries."""
        return [name.removesuffix(".json") for name in self.folder.names()]

    def get(self, name: str) -> dict[str, Any] | None:
        """Return the entry's details, or None if it does not exist."""
        return self.folder.read_json(f"{name}.json") if name in self else None

    def record(self, name: str, details: dict[str, Any] | None = None) -> None:
        """Add an entry, raising FileExistsError if it already exists."""
        self.folder.create_json(f"{name}.json", details or {})
