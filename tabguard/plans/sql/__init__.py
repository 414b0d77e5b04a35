"""DuckDB SQL that states what several queries return, used to test them.

Each ``<query>.sql`` file reads the service tables registered as views under
their own names and returns the same columns as the Spark query of that name.
"""

from __future__ import annotations

from importlib import resources


def available() -> list[str]:
    return sorted(
        p.name[: -len(".sql")] for p in resources.files(__name__).iterdir() if p.name.endswith(".sql")
    )


def load(name: str) -> str:
    return resources.files(__name__).joinpath(f"{name}.sql").read_text()
