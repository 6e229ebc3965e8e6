"""Experiment tracking: records a run's data, settings, parameters and metrics for reproducibility."""

import json
from dataclasses import asdict, dataclass, field
from datetime import date
from typing import Any

from pyspark.sql import DataFrame

from macroloom.sources.folders import VersionedFolder, Folder

_RECORD_FILE = "experiment.json"


@dataclass(frozen=True)
class Experiment:
    """Metadata for a model run. ``model`` holds all fitted parameters needed to score new rows."""

    name: str
    first_month: date | None
    last_month: date | None
    inputs: list[str]
    preprocessing: str
    split: str
    settings: dict[str, Any]
    metrics: dict[str, Any]
    model: dict[str, Any] = field(default_factory=dict)

    def write(self, version_folder: Folder) -> None:
        """Write the record as JSON to the folder of a version that is being published."""
        version_folder.write_text(
            _RECORD_FILE, json.dumps(asdict(self), indent=2, default=str)
        )

    def save(self, folder: Folder) -> Folder:
        """Publish the record as the folder's latest version. Earlier runs are retained."""
        with VersionedFolder(folder).publish("experiment") as version:
            self.write(version.folder)
        return version.folder


@dataclass(frozen=True)
class FitResult:
    """A model's output DataFrame and its experiment record."""

    rows: DataFrame
    experiment: Experiment


def load_experiment(folder: Folder) -> dict[str, Any]:
    """Load the latest experiment record from a versioned folder."""
    return json.loads(VersionedFolder(folder).current().read_text(_RECORD_FILE))
