"""Five-stage pipeline that converts raw documents to token ids for training.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All
but the last preserve their input columns. To write the result:

    spark-submit corpus_pipeline.py DATA_DIR OUTPUT_PATH
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from staycast.llm import bpe, line_dedup, mixing, queries, simhash, toxicity
from staycast.llm.documents import pack_rows, unpack_rows, sanitized_text
from staycast.llm.vocabulary import load_vocabulary
from staycast.sources.files import write_parquet
from staycast.sources.scratch import materialize


def drop_toxic_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents flagged by a model trained on ``sf_dir``. Null and empty texts are kept."""
    model = queries.train_toxicity_model(spark, sf_dir)
    return toxicity.drop_toxic(docs, model, queries.TOXICITY_THRESHOLD)


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate lines, keeping the first occurrence, and drop documents that lose every line."""
    return line_dedup.deduplicate_lines(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the earliest document of each SimHash group. Texts without words form one group."""
    return simhash.drop_near_duplicates(
        docs, queries.SHINGLE_WORDS, queries.MAX_HAMMING_DISTANCE
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample large sources and upsample small ones. Texts without words are never sampled."""
    packed_df = pack_rows(
        docs, **{name: col(name) for name in ("doc_id", "source", "text")}
    )
    return unpack_rows(mixing.mix(packed_df, queries.MIX_TARGET))


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each text as packed token ids and flag whether it round-trips losslessly."""
    encoded_df = bpe.encode(
        docs, load_vocabulary(queries.MULTILINGUAL_VOCABULARY), round_trip=True
    )
    is_lossless = col("decoded") == sanitized_text().cast("binary")
    return encoded_df.select(
        "doc_id", "source", "n_tokens", "ids", is_lossless.alias("is_lossless")
    )


STAGES = [
    ("toxicity", drop_toxic_documents),
    ("line_dedup", remove_repeated_lines),
    ("simhash_dedup", drop_near_duplicates),
    ("mixing", mix_sources),
    ("bpe", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each output as Parquet."""
    docs = queries.read_documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn raw documents into token ids for training."
    )
    parser.add_argument(
        "data_dir", help="the folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output_path", help="a new folder for the token ids")
    arguments = parser.parse_args()
    session = SparkSession.builder.appName("corpus pipeline").getOrCreate()
    write_parquet(run(session, arguments.data_dir), arguments.output_path)
