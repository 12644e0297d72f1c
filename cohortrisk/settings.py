"""Load the JSON settings file that defines a study's inputs, output folder and parameters."""

import json
import posixpath
from collections.abc import Sequence
from dataclasses import dataclass, fields
from typing import Self
from urllib.parse import urlsplit

from pyspark.sql import SparkSession

from cohortrisk.errors import SettingsError
from cohortrisk.functions.randomness import SEED
from cohortrisk.plans.cases import CaseRules
from cohortrisk.plans.cohort import NO, STUDY_ETHNICITIES
from cohortrisk.plans.strata import EXCLUSION_THRESHOLD
from cohortrisk.sources import filesystem
from cohortrisk.sources.tables import REPORT_TABLES, SURVEY_TABLES, require_paths

DEFAULT_OUTPUT_FOLDER = "processed"
REPORT_FOLDER = "report_folder"


@dataclass(frozen=True)
class Parameters(CaseRules):
    """Configurable study parameters, in addition to those in ``CaseRules``."""

    # Quarterly deliveries to include, such as "2024Q3"; None for all.
    quarters: Sequence[str] | None = None
    # Survey ethnicity codes to include; None for all.
    ethnicities: Sequence[int] | None = STUDY_ETHNICITIES
    # The answer code that adds a condition's weight to the health score.
    scored_answer: int = NO
    # Whether variable names in SAS transport files are matched case-insensitively.
    ignore_variable_case: bool = False
    exclusion_threshold: float = EXCLUSION_THRESHOLD
    seed: int = SEED


@dataclass(frozen=True)
class Settings:
    """A study's ``inputs``, ``output_folder`` and ``parameters``.

    ``inputs`` maps each of the seven raw tables to a path. A survey path may be a SAS
    transport file (``.xpt``) instead of Parquet, and ``report_folder``, a folder of delivered
    text files, may replace the four report tables.
    """

    inputs: dict[str, str]
    output_folder: str
    parameters: Parameters

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Read a settings file and check that its inputs exist.

        Relative paths are resolved against the folder containing the settings file.
        """
        require_paths(spark, [path])
        try:
            config = json.loads(filesystem.read_text(spark, path))
        except json.JSONDecodeError as error:
            raise SettingsError(f"{path} is not valid JSON: {error}") from error

        inputs = config.get("inputs", {})
        parameters = config.get("parameters", {})
        required = (
            *([REPORT_FOLDER] if REPORT_FOLDER in inputs else REPORT_TABLES),
            *SURVEY_TABLES,
        )
        if missing := [name for name in required if name not in inputs]:
            raise SettingsError(f"{path} names no input for: {', '.join(missing)}")
        if unknown := sorted(
            parameters.keys() - {field.name for field in fields(Parameters)}
        ):
            raise SettingsError(f"{path} has unknown parameters: {', '.join(unknown)}")

        base_folder = posixpath.dirname(filesystem.qualify_path(spark, path))

        def resolve_path(location: str) -> str:
            return (
                location
                if urlsplit(location).scheme
                else posixpath.join(base_folder, location)
            )

        paths = {name: resolve_path(inputs[name]) for name in required}
        require_paths(spark, paths.values())
        output_folder = resolve_path(config.get("output_folder", DEFAULT_OUTPUT_FOLDER))
        return cls(paths, output_folder, Parameters(**parameters))

    def output(self, name: str) -> str:
        """Return the folder path of the named output."""
        return posixpath.join(self.output_folder, name)
