"""Queries that run the corpus operators with default settings on a directory of Parquet tables.

The tables are `documents` (doc_id, text, source), `labels` (doc_id, toxic), `benchmark` (item_id,
text) and `embeddings` (vec_id, embedding). Tokenizer files are read from `TOKENIZER_DIR`.
"""

import os
import zlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bezelbook.errors import MissingSettingsError
from bezelbook.llm.decontamination import flag_contamination
from bezelbook.llm.embedding_dedup import assign_embedding_components
from bezelbook.llm.jaccard_join import assign_jaccard_components
from bezelbook.llm.language_model import fit_language_model, score_texts
from bezelbook.llm.mixing import schedule_sources, compute_temperature_weights
from bezelbook.llm.sharding import assign_shards
from bezelbook.llm.token_counts import count_tokens, load_sentencepiece_vocabulary
from bezelbook.llm.token_store import read_tokens, write_tokens
from bezelbook.llm.toxicity import fit_toxicity, score_toxicity
from bezelbook.llm.unigram_baseline import score_unigram_baseline
from bezelbook.sources.tables import Tables
from bezelbook.staging import create_output_folder

END_OF_DOCUMENT = 2
SHARDS = 24
TOXICITY_THRESHOLD = 0.3

_BYTES_PER_ID = 8


def orc_token_store(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write token ids to ORC and read back each document's offset, length and checksum."""
    store_path = create_output_folder(spark, "tokens")
    docs = Tables(spark, sf_dir)["documents"]
    write_tokens(
        docs, store_path, _tokenizer_path("byte_bpe_50k.json"), END_OF_DOCUMENT
    )
    checksum = F.arrow_udf(_crc32_of_ids, "bigint")("ids").alias("ids_crc32")
    return read_tokens(spark, store_path).select(
        "doc_id", "start", "n_tokens", checksum
    )


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document's toxicity after spelling normalisation, with a 25% holdout."""
    tables = Tables(spark, sf_dir)
    model = fit_toxicity(tables["documents"], toxicity_training_labels(tables))
    return score_toxicity(tables["documents"], model).select(
        "doc_id",
        _in_fold(2, of=4).alias("held_out"),
        "score",
        (F.col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
    )


def toxicity_training_labels(tables: Tables) -> DataFrame:
    """Return the training labels, excluding the 25% held out for evaluation."""
    return tables["labels"].filter(~_in_fold(2, of=4))


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item, verbatim or with substituted values."""
    tables = Tables(spark, sf_dir)
    docs = tables["documents"].select("doc_id", "text")
    return flag_contamination(docs, tables["benchmark"]).drop("text")


def ring_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign each document a shard and slot so that shard row counts differ by at most one."""
    text_bytes = F.coalesce("text", F.lit("")).cast("binary")
    docs = Tables(spark, sf_dir)["documents"].select(
        "doc_id",
        (F.length(text_bytes).cast("bigint") + _BYTES_PER_ID).alias("size"),
        F.crc32(text_bytes).alias("text_crc32"),
        F.lit("rows").alias("law"),
    )
    return assign_shards(docs, SHARDS, tie_break=["text_crc32"]).select(
        *docs.columns,
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
        "home_shard",
    )


def language_model_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document with a bigram model and a unigram baseline.

    10% of the documents are held out from training.
    """
    docs = Tables(spark, sf_dir)["documents"].select(
        "doc_id", _in_fold(0, of=10).alias("held_out"), "text"
    )
    model = fit_language_model(docs.filter(~F.col("held_out")))
    train_tokens = F.lit(model.smoothing.n_tokens).cast("bigint").alias("train_tokens")
    return score_unigram_baseline(score_texts(docs, model), model).select(
        "doc_id", "held_out", "n_tokens", "n_known", train_tokens, "base_score", "score"
    )


def source_schedule(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign each document a stream slot, weighting sources by the square root of their size."""
    docs = Tables(spark, sf_dir)["documents"].select("doc_id", "source")
    return schedule_sources(docs, compute_temperature_weights(docs))


def jaccard_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and edge count, using five-word shingles."""
    docs = Tables(spark, sf_dir)["documents"].select("doc_id", "text")
    return assign_jaccard_components(docs).drop("text")


def embedding_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cluster near-duplicate embeddings by cosine similarity and flag one per cluster to keep."""
    embeddings = Tables(spark, sf_dir)["embeddings"].select("vec_id", "embedding")
    return assign_embedding_components(embeddings).drop("embedding")


def word_piece_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count each document's greedy WordPiece tokens using a 32,000-piece vocabulary."""
    vocabulary = load_sentencepiece_vocabulary(_tokenizer_path("piece_bpe_32k.model"))
    docs = Tables(spark, sf_dir)["documents"].select("doc_id", "text")
    return count_tokens(docs, vocabulary).drop("text")


def _in_fold(fold: int, of: int) -> Column:
    """Return whether the CRC32 of `doc_id` modulo `of` equals `fold`. A null id is in no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % of).eqNullSafe(fold)


def _tokenizer_path(filename: str) -> str:
    if "TOKENIZER_DIR" not in os.environ:
        raise MissingSettingsError(
            f"set TOKENIZER_DIR to the folder that holds {filename}"
        )
    return os.path.join(os.environ["TOKENIZER_DIR"], filename)


def _crc32_of_ids(documents: pa.Array) -> pa.Array:
    checksums = (zlib.crc32(ids.values.to_numpy().astype("<u4")) for ids in documents)
    return pa.array(checksums, pa.int64())
