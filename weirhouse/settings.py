"""Per-environment settings, loaded from TOML files with one section per environment and an optional ``default``."""

import tomllib
from collections.abc import Iterable, Mapping
from functools import reduce
from pathlib import Path
from typing import Any

Settings = Mapping[str, Any]

DEFAULT_SECTION = "default"


def _merge_settings(base: Settings, over: Settings) -> Settings:
    merged = dict(base)
    for name, value in over.items():
        both_are_mappings = isinstance(value, Mapping) and isinstance(
            base.get(name), Mapping
        )
        merged[name] = (
            _merge_settings(base[name], value) if both_are_mappings else value
        )
    return merged


def read_environments(files: Iterable[str | Path]) -> Mapping[str, Settings]:
    """Read and deep-merge the sections of all ``files``. Later files take precedence."""
    return reduce(
        _merge_settings,
        (tomllib.loads(Path(file).read_text(encoding="utf-8")) for file in files),
        {},
    )


def get_environment_settings(
    environment: str, environments: Mapping[str, Settings]
) -> Settings:
    """Return an environment's settings merged over the defaults. Raises ValueError if it has no section."""
    if environment not in environments:
        raise ValueError(f"There are no settings for the environment {environment!r}")
    return _merge_settings(
        environments.get(DEFAULT_SECTION, {}), environments[environment]
    )
