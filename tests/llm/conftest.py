"""Tables with odd rows, built for these tests."""

from __future__ import annotations

import pytest


@pytest.fixture
def as_table(spark, tmp_path):
    """Writes rows as ``<folder>/<name>.parquet`` and returns the folder."""

    def write(name: str, rows: list[tuple], schema: str) -> str:
        spark.createDataFrame(rows, schema).write.mode("overwrite").parquet(f"{tmp_path}/{name}.parquet")
        return str(tmp_path)

    return write
