"""Every query that has reference SQL returns what the SQL returns, at sf0.01."""

from __future__ import annotations

import importlib

import pytest

from oracle import diff
from tabguard.plans import sql as S

MODULES = ("quality", "prepare", "serving", "ingest", "batches", "files", "models", "streams", "contracts", "trust")


def _query(name):
    for m in MODULES:
        mod = importlib.import_module(f"tabguard.plans.{m}")
        if hasattr(mod, name):
            return getattr(mod, name)
    raise LookupError(name)


@pytest.mark.parametrize("name", S.available())
def test_query_matches_sql(spark, sf01, name):
    problems = diff(_query(name)(spark, sf01), S.load(name), sf01)
    assert not problems, "\n".join(problems)
