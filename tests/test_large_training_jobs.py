"""Tests that large jobs pass all training rows to the histogram fit in bounded-size partitions."""

import pytest
from pyspark.ml.classification import GBTClassifier
from pyspark.sql.functions import spark_partition_id

from staycast.operators import boosting
from staycast.queries import training as queries
from tests.helpers import outage

# Expected total training rows across all of a job's fits, given n subscribers.
TRAINING_ROWS = {
    "train_and_record": lambda n: n * 4 // 5,
    "explain_fitted_model": lambda n: n * 4 // 5,
    "model_roundtrip": lambda n: n * 4 // 5,
    "training_job": lambda n: n * 4 // 5,
    "train_from_raw": lambda n: n * 4 // 5,
    "learning_curve": lambda n: int(0.7 * n),
    "prototype_experiment": lambda n: int(0.7 * n),
    "cross_validate": lambda n: 2 * n,
}


class FitReached(BaseException):
    """Raised to stop a job at the fit step. Extends ``BaseException`` to bypass job retries."""


@pytest.mark.parametrize("name", TRAINING_ROWS)
def test_large_training_job_uses_bounded_partitions(medium, monkeypatch, name):
    partition_sizes = []

    def record_partition_sizes(train_df, *_):
        partition_sizes.extend(
            [n for _, n in train_df.groupBy(spark_partition_id()).count().collect()]
        )
        raise FitReached

    monkeypatch.setattr(boosting, "_MOST_ROWS_FOR_MLLIB", 1_000)
    monkeypatch.setattr(boosting, "_ROWS_PER_TASK", (700, 700))
    monkeypatch.setattr(boosting, "grow", record_partition_sizes)
    monkeypatch.setattr(GBTClassifier, "fit", outage)
    with pytest.raises(FitReached):
        getattr(queries, name)(medium.spark, medium.folder)
    assert sum(partition_sizes) == TRAINING_ROWS[name](
        medium.table("subscribers").count()
    )
    assert max(partition_sizes) < 1.5 * 700
