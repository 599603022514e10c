"""Test the codegen and GC tuning that reduces overhead for many-column stages and short tasks in any session."""

import gc

import numpy as np
import pytest

from loanloom.jobs import challenger, preparation
from loanloom.models import histogram_trees
from loanloom.sources.readers import table_path
from loanloom.workers import settle_worker

HUGE_METHOD_LIMIT_KEY = "spark.sql.codegen.hugeMethodLimit"


@pytest.mark.parametrize("chosen, expected", [(None, "8000"), ("20000", "20000")])
def test_export_parsing_applies_huge_method_limit_unless_configured(
    spark, small_tables, tmp_path, setting, monkeypatch, chosen, expected
):
    def raise_with_current_limit(*_):
        raise LookupError(spark.conf.get(HUGE_METHOD_LIMIT_KEY))

    setting(HUGE_METHOD_LIMIT_KEY, expected)
    if chosen is None:
        spark.conf.unset(HUGE_METHOD_LIMIT_KEY)
    monkeypatch.setattr(preparation, "type_accounts", raise_with_current_limit)
    monkeypatch.setattr(challenger, "prepare_accounts", raise_with_current_limit)
    export_path = table_path(small_tables, "raw_accounts")
    model_path = table_path(small_tables, "saved_model")
    with pytest.raises(LookupError, match=expected):
        preparation.prepare_accounts(spark, export_path, str(tmp_path))
    with pytest.raises(LookupError, match=expected):
        challenger.review_challenger(spark, export_path, model_path, str(tmp_path))
    assert spark.conf.get(HUGE_METHOD_LIMIT_KEY, None) == chosen


def test_histograms_over_small_blocks_are_exact_and_leave_few_gc_tracked_objects():
    rng = np.random.default_rng(0)
    codes = rng.integers(200, size=(2, 5_000), dtype=np.uint8)
    signs = rng.choice(np.int8([-1, 1]), 5_000)
    block_indices = [*np.array_split(np.arange(5_000), 19), np.arange(0)]
    blocks = (
        histogram_trees.BinnedBlock(codes[:, idx], signs[idx], np.zeros(len(idx)))
        for idx in block_indices
    )
    residuals = histogram_trees.Residuals(True, 1, 1.0)
    settle_worker.cache_clear()
    n_objects_before = len(gc.get_objects())
    try:
        (histograms,) = histogram_trees._compute_partition_histograms(
            {0: (1, 0, 50, 199)}, [2, 1], [200, 200], residuals, blocks
        )
        assert len(gc.get_objects()) < n_objects_before / 10
    finally:
        gc.unfreeze()
    for position, mask in enumerate([codes[0] >= 50, codes[0] < 50]):
        for sums, weights in zip(histograms, (None, signs[mask])):
            assert (
                sums[position]
                == np.hstack(
                    [np.bincount(column[mask], weights, 200) for column in codes]
                )
            ).all()
