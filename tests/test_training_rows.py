"""Test which columns are checkpointed during training. All account data is synthetic."""

from loanloom.config import Boosting
from loanloom.models import boosted
from loanloom.schema import FEATURES
from loanloom.session import checkpoint
from tests.test_histogram_trees import make_training_data


def test_training_checkpoints_raw_features_instead_of_encoded_inputs(
    spark, monkeypatch
):
    def spy_checkpoint(df):
        checkpointed_cols.append(set(df.columns))
        return checkpoint(df)

    checkpointed_cols = []
    train_df = make_training_data(spark, 300)
    monkeypatch.setattr(boosted, "checkpoint", spy_checkpoint)
    training = boosted.train_boosted_model(train_df, Boosting(max_trees=1, max_depth=2))
    assert checkpointed_cols == [{"row_id", "target", "is_stop", *FEATURES}]
    actual_df, expected_df = (
        df.select("inputs", "target")
        for df in (training.rows, training.model.encode(train_df))
    )
    assert sorted(actual_df.collect()) == sorted(expected_df.collect())
