"""Training boosted trees on a feed and scoring its roster works through the claims once."""

from functools import partial

from claimrisk.operators import boosting
from claimrisk.operators import features as feature_ops
from claimrisk.plans import training


def test_provider_features_are_built_once(spark, small_dir, monkeypatch):
    build, built = feature_ops.provider_features, []

    def counted(*args, **kwargs):
        built.append(1)
        return build(*args, **kwargs)

    monkeypatch.setattr(feature_ops, "provider_features", counted)
    monkeypatch.setattr(boosting, "fit_second_order", partial(boosting.fit_second_order, trees=1))
    assert training.boosted_tree_model_job(spark, small_dir).count() > 0
    assert len(built) == 1
