"""Persist fitted models for later scoring."""

from __future__ import annotations

import json
from dataclasses import asdict
from typing import Self

from pleamar.folders import Folder


class JsonPersistenceMixin:
    """Saves and loads a JSON-serialisable dataclass as versioned files in a folder."""

    def save(self, folder: Folder) -> None:
        """Save the model as a new version. Earlier versions are retained for comparison."""
        version = max(_list_versions(folder), default=0) + 1
        folder.write_text(f"{version}.json", json.dumps(asdict(self), indent=2))

    @classmethod
    def load(cls, folder: Folder) -> Self:
        """Load the latest saved version of the model."""
        versions = _list_versions(folder)
        if not versions:
            raise FileNotFoundError(f"no model was saved in {folder.path}")
        return cls(**json.loads(folder.read_text(f"{max(versions)}.json")))


def _list_versions(folder: Folder) -> list[int]:
    return [
        int(name.removesuffix(".json"))
        for name in folder.names()
        if name.endswith(".json")
    ]
