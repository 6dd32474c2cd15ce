"""Queries that run each corpus operator on a data directory with its production settings.

The directory holds ``documents.parquet`` (doc_id, text, lang, source, n_chars) and, for supervised
operators, ``labels.parquet`` (doc_id, quality, toxic). Vocabularies come from ``TOKENIZER_DIR``.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    length,
    lit,
    lower,
    lpad,
    sha2,
    try_element_at,
)

from staycast.llm import (
    attribution,
    bpe,
    line_dedup,
    mixing,
    multiset_hash,
    quality,
    sharding,
    simhash,
    token_files,
    toxicity,
)
from staycast.llm.documents import sanitized_text
from staycast.llm.vocabulary import load_vocabulary
from staycast.sources.scratch import create_scratch_folder

VOCABULARY = "byte_bpe_50k.json"
MULTILINGUAL_VOCABULARY = "byte_bpe_multi_50k.tiktoken"
END_ID = 0
N_SHARDS = 40
MIX_TARGET = mixing.MixTarget(entropy=0.95, max_epochs=4.0)
TOXICITY_THRESHOLD = 0.3
SHINGLE_WORDS = 3
MAX_HAMMING_DISTANCE = 2


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def train_toxicity_model(spark: SparkSession, data_dir: str) -> toxicity.ToxicityModel:
    """Fit the toxicity model on the labelled documents, excluding the holdout set."""
    labels = _read_training_labels(spark, data_dir, "toxic")
    return toxicity.fit_toxicity(read_documents(spark, data_dir), labels)


def temperature_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample the corpus to rebalance its sources while keeping the total word count."""
    return mixing.mix(read_documents(spark, data_dir), MIX_TARGET)


def sentence_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count tokens per document and per sentence."""
    token_counts = attribution.count_tokens_by_section(
        read_documents(spark, data_dir),
        load_vocabulary(VOCABULARY),
        attribution.sentences(),
    )
    return token_counts.select("doc_id", "source", "n_tokens", "n_crossing", "sections")


def paragraph_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint each document by its paragraphs, ignoring their order."""
    fingerprints = multiset_hash.with_fingerprint(read_documents(spark, data_dir))
    return fingerprints.select("doc_id", "fingerprint")


def shuffled_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard, slot, stored size and checksum after a uniform shuffle.

    Shards are balanced by row count, so there is no rule for adding a shard and ``grown_shard``
    is always null.
    """
    text = sanitized_text().cast("binary")
    return sharding.shuffle_into_shards(
        read_documents(spark, data_dir), N_SHARDS
    ).select(
        "doc_id",
        (length(text).cast("long") + 16).alias("size"),
        crc32(text).alias("text_crc32"),
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score, prediction, toxic passages and holdout flag."""
    model = train_toxicity_model(spark, data_dir)
    return toxicity.with_toxicity(read_documents(spark, data_dir), model).select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "score",
        (col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
        "passages",
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return digests of each document's token ids and decoded text, and its last end offset."""
    vocabulary = load_vocabulary(MULTILINGUAL_VOCABULARY)
    docs = read_documents(spark, data_dir)
    encoded = bpe.encode(docs, vocabulary, offsets=True, round_trip=True)
    return encoded.select(
        "doc_id",
        "n_tokens",
        sha2("ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
        coalesce(try_element_at("ends", lit(-1)), lit(0)).alias("n_chars_spanned"),
    )


def unique_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that duplicate an earlier line, allowing a one-word difference."""
    return line_dedup.remove_repeated_lines(read_documents(spark, data_dir))


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash in hex and the smallest id in its near-duplicate group."""
    docs = read_documents(spark, data_dir)
    groups = simhash.near_duplicate_groups(docs, SHINGLE_WORDS, MAX_HAMMING_DISTANCE)
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's statistics, quality flags and any learned rule that rejected it."""
    docs = read_documents(spark, data_dir)
    rules = quality.learn_quality_rules(
        docs, _read_training_labels(spark, data_dir, "quality")
    )
    stat_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    flagged = quality.with_quality_flags(docs, rules)
    return flagged.select("doc_id", *stat_cols, "base_failed", "kept", "rejected_by")


def token_file_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write token files, read them back and return each document's offset, length and checksum."""
    output_dir = create_scratch_folder(spark, "tokens")
    docs = read_documents(spark, data_dir)
    token_files.write_token_files(docs, load_vocabulary(VOCABULARY), output_dir, END_ID)
    stored = token_files.read_token_files(spark, output_dir)
    return stored.select("doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32"))


def _is_held_out() -> Column:
    """Flag the 25% of ids whose labels are excluded from training."""
    return (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2)


def _read_training_labels(
    spark: SparkSession, data_dir: str, label_col: str
) -> DataFrame:
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").filter(~_is_held_out())
    return labels.select("doc_id", col(label_col).alias("label"))
