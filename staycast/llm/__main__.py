"""Run a predefined corpus query and write its result."""

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from staycast.llm import queries
from staycast.sources.files import write_parquet

QUERIES = (
    queries.temperature_mix,
    queries.sentence_token_counts,
    queries.paragraph_fingerprints,
    queries.shuffled_shards,
    queries.toxicity_scores,
    queries.bpe_round_trip,
    queries.unique_lines,
    queries.simhash_groups,
    queries.quality_verdicts,
    queries.token_file_round_trip,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run the named query and write its result as Parquet."""
    queries_by_name = {query.__name__: query for query in QUERIES}
    parser = argparse.ArgumentParser("staycast.llm", description=__doc__)
    parser.add_argument("query", choices=queries_by_name)
    parser.add_argument(
        "data_dir", help="the folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output_path", help="a new folder for the result")
    options = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"staycast {options.query}").getOrCreate()
    write_parquet(
        queries_by_name[options.query](spark, options.data_dir), options.output_path
    )


if __name__ == "__main__":
    main()
