"""The better model is in production afterwards, and slices of errors are found."""

from __future__ import annotations

from tabguard.plans import promotion, trust


def test_only_a_better_model_replaces_the_champion():
    assert promotion.decide(0.8, 0.81) == ("archived", "production")
    assert promotion.decide(0.8, 0.8) == promotion.decide(0.8, 0.5) == ("production", "staging")
    assert promotion.decide(None, 0.1)[1] == "production"


def test_a_weak_slice_stands_out(spark):
    # Wrong only where both values are in their last quarter.
    rows = [(float(i), float(j), i >= 12 and j >= 12) for i in range(16) for j in range(16)]
    found = trust.weak_slices(spark.createDataFrame(rows, "a double, b double, wrong boolean"), ["a", "b"]).collect()
    assert len(found) == 16 and all((r.feature_a, r.feature_b, r.n_rows) == ("a", "b", 16) for r in found)
    assert [(r.bin_a, r.bin_b, r.n_wrong, r.error_rate) for r in found if r.weak] == [(4, 4, 16, 1.0)]
    assert trust.weak_slices(spark.createDataFrame([], "a double, b double, wrong boolean"), ["a", "b"]).isEmpty()
