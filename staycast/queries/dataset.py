"""Read input tables from a directory where each is stored as ``<name>.parquet``."""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from staycast.model import TreeModel
from staycast.operators.features import active, encode_features, preprocess
from staycast.operators.joins import ensure_parallelism
from staycast.schema import TABLE_SCHEMAS, USAGE_INPUT_SCHEMA
from staycast.sources.files import read_parquet
from staycast.sources.models import load_model, models_from_nodes

# Names of the production model and its candidate replacement.
CURRENT, CANDIDATE = "current", "candidate"


@dataclass(frozen=True)
class Dataset:
    """Reader for a directory of input tables, with preprocessing steps shared across queries."""

    spark: SparkSession
    folder: str

    def path(self, table: str) -> str:
        """Return the table's Parquet path."""
        return f"{str(self.folder).rstrip('/')}/{table}.parquet"

    def table(self, name: str, columns: Iterable[str] | None = None) -> DataFrame:
        """Read a table using its declared schema, optionally selecting only ``columns``."""
        schema = {
            column: TABLE_SCHEMAS[name][column]
            for column in columns or TABLE_SCHEMAS[name]
        }
        return read_parquet(self.spark, self.path(name), schema)

    def model(self, name: str = CURRENT) -> TreeModel:
        """Load a saved model by name."""
        return load_model(self.spark, self.path("model_nodes"), name)

    def models(self) -> dict[str, TreeModel]:
        """Load all saved models, keyed by name."""
        return models_from_nodes(self.table("model_nodes"))

    def preprocessed(self, active_only: bool = False) -> DataFrame:
        """Return the preprocessed subscribers joined with their aggregated usage."""
        subscribers = self.table("subscribers")
        calls = self.table("calls", USAGE_INPUT_SCHEMA)
        selected_df = active(subscribers) if active_only else subscribers
        return ensure_parallelism(preprocess(selected_df, calls), subscribers)

    def features(
        self, keep: Sequence[str] = ("Churn", "User_id"), active_only: bool = False
    ) -> DataFrame:
        """Return the subscribers' model features, followed by the passthrough columns ``keep``."""
        return encode_features(self.preprocessed(active_only), keep)
