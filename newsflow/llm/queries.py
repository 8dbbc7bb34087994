"""Predefined queries that run each operator with its standard settings on a full table in a data directory.

Queries take ``(spark, data_dir)``. Texts and arrays are reported as SHA-256 digests, which keeps results small and
easy to compare between runs. Tokenizer files are loaded from the directory set in ``TOKENIZER_DIR``.
"""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_size,
    col,
    collect_list,
    concat,
    count,
    crc32,
    length,
    lit,
    lower,
    lpad,
    octet_length,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from newsflow.llm.chat import expand_conversations, parse_turns, trainable_text
from newsflow.llm.decontamination import find_contamination
from newsflow.llm.documents import text_or_empty
from newsflow.llm.exact_dedup import find_exact_duplicates, normalized_text
from newsflow.llm.language_id import identify_languages, train_language_model
from newsflow.llm.pieces import encode_pieces
from newsflow.llm.sharding import HashRing, assign_shards
from newsflow.llm.simhash import find_near_duplicates
from newsflow.llm.substring_dedup import remove_repeated_passages
from newsflow.llm.token_counts import count_tokens
from newsflow.llm.toxicity import ToxicityModel, score_toxicity, train_toxicity
from newsflow.sources.files import repartition_small_scan

PIECE_MODEL = "piece_bpe_32k.model"
WORD_TOKENIZER = "word_bpe_49k.json"
N_SHARDS = 16


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def tokenizer_file(name: str) -> Path:
    if "TOKENIZER_DIR" not in os.environ:
        raise RuntimeError(f"Set TOKENIZER_DIR to the folder that holds {name}.")
    return Path(os.environ["TOKENIZER_DIR"], name)


def get_reference_sql(query_name: str) -> str:
    """Return a query's DuckDB equivalent, over views named after the tables. Only for queries expressible in SQL."""
    return Path(__file__).with_name(f"{query_name}.sql").read_text(encoding="utf-8")


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 20-word passages that occur earlier in the corpus, and summarize each document's remaining text."""
    deduplicated_df = remove_repeated_passages(_read_documents(spark, data_dir))
    return deduplicated_df.select(
        "doc_id", "n_words", "n_removed", _sha256(col("text")).alias("kept_sha256")
    )


def chat_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a training example for each assistant turn of each conversation."""
    return expand_conversations(read_table(spark, data_dir, "conversations"))


def chat_round_trip(turns_df: DataFrame) -> DataFrame:
    """Format conversations as training examples, parse them back, and summarize the result per conversation.

    The turns and ``formatted_chars`` come from the last example, which contains the whole conversation. The trainable
    text is concatenated across all examples in order, and ``example_chars`` is the total length of the examples.
    """

    def format_turn(turn: Column) -> Column:
        return concat(turn["role"], lit("\n"), turn["text"], lit("\n"))

    examples_df = expand_conversations(turns_df, keep_unanswered=True)
    parsed_df = examples_df.withColumn(
        "turns", when(col("is_last"), parse_turns(col("text")))
    ).select(
        "conv_id",
        array_size("turns").cast("bigint").alias("n_turns"),
        _sha256(array_join(transform("turns", format_turn), "")).alias("turns_sha256"),
        struct("example", trainable_text().alias("text")).alias("reply"),
        length("text").cast("bigint").alias("chars"),
    )
    loss_text = array_join(sort_array(collect_list("reply"))["text"], "")
    return parsed_df.groupBy("conv_id").agg(
        F.max("n_turns").alias("n_turns"),
        F.max("turns_sha256").alias("turns_sha256"),
        length(loss_text).cast("bigint").alias("loss_chars"),
        _sha256(loss_text).alias("loss_sha256"),
        F.max("chars").alias("formatted_chars"),
        count("*").alias("n_examples"),
        F.sum("chars").alias("example_chars"),
    )


def page_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify the language of each web page, using a text model trained on all labelled documents."""
    model = train_language_model(_read_documents(spark, data_dir))
    return identify_languages(
        repartition_small_scan(read_table(spark, data_dir, "pages")), model
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a shard and slot. The invariant (``law``) is ``rows``: shards differ by at most one row."""
    document_stats_df = read_table(spark, data_dir, "documents").select(
        "doc_id",
        (octet_length(text_or_empty()).cast("bigint") + 1).alias("size"),
        crc32(text_or_empty().cast("binary")).alias("text_crc32"),
        lit("rows").alias("law"),
    )
    return assign_shards(document_stats_df, HashRing(N_SHARDS)).withColumn(
        "grown_shard", lit(None).cast("int")
    )


def piece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece token count, with digests of its ids and decoded text."""
    encoded_df = encode_pieces(
        _read_documents(spark, data_dir), tokenizer_file(PIECE_MODEL), round_trip=True
    )
    return encoded_df.select("doc_id", *piece_digests())


def piece_digests() -> list[Column]:
    return [
        size("ids").cast("bigint").alias("n_tokens"),
        _sha256(array_join(col("ids").cast("array<string>"), ",")).alias("ids_sha256"),
        _sha256(col("decoded")).alias("decoded_sha256"),
    ]


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by 10-word benchmark passages, and report the matching items."""
    contamination_df = find_contamination(
        _read_documents(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )
    return contamination_df.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("bigint").alias("n_items"),
        _sha256(array_join("item_ids", ",")).alias("items_sha256"),
        "contaminated",
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's BPE tokens, and flag documents that exceed a context length of 2,048."""
    return count_tokens(
        _read_documents(spark, data_dir), tokenizer_file(WORD_TOKENIZER)
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity. A quarter of the documents are ``held_out`` for model evaluation."""
    documents_df = _read_documents(spark, data_dir)
    scores_df = score_toxicity(
        documents_df,
        toxicity_model(documents_df, read_table(spark, data_dir, "labels")),
    )
    return scores_df.select(
        "doc_id", _is_held_out().alias("held_out"), "score", "predicted"
    )


def toxicity_model(documents_df: DataFrame, labels_df: DataFrame) -> ToxicityModel:
    """Train a toxicity model, excluding the held-out labels."""
    return train_toxicity(documents_df, labels_df.filter(~_is_held_out()))


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents by whitespace-normalized text, and identify the document to keep in each group."""
    digest = _sha256(normalized_text()).alias("text_sha256")
    return find_exact_duplicates(
        read_table(spark, data_dir, "documents"), carry=[digest]
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and connected component, linking within Hamming distance 2."""
    fingerprint_hex = lpad(lower(F.hex("fingerprint")), 16, "0").alias("fingerprint")
    return find_near_duplicates(_read_documents(spark, data_dir)).select(
        "doc_id", fingerprint_hex, "component_id"
    )


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_small_scan(read_table(spark, data_dir, "documents"))


def _is_held_out() -> Column:
    return crc32(col("doc_id").cast("string").cast("binary")) % 4 == 2


def _sha256(text: Column) -> Column:
    return sha2(text, 256)
