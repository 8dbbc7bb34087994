"""Validate the built-in queries on the sample tables against SQL, the tokenizer libraries and held-out labels."""

import hashlib
import zlib
from collections import Counter

import duckdb
import pyarrow.parquet as pq
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from newsflow.llm import queries
from newsflow.llm.__main__ import main
from tests.comparison import assert_same_rows, collect_column, collect_rows


def table(data_dir, name, sort_keys):
    return pq.read_table(f"{data_dir}/{name}.parquet").sort_by(sort_keys).to_pylist()


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module")
def texts(sample_dir):
    return [row["text"] or "" for row in table(sample_dir, "documents", "doc_id")]


@pytest.mark.parametrize(
    "query",
    [
        queries.substring_dedup,
        queries.exact_duplicates,
        queries.benchmark_contamination,
    ],
)
def test_query_matches_reference_sql(spark, sample_dir, query):
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark"):
            connection.read_parquet(f"{sample_dir}/{name}.parquet").create_view(name)
        expected = connection.sql(
            queries.get_reference_sql(query.__name__)
        ).to_arrow_table()
    assert_same_rows(collect_rows(query(spark, sample_dir)), expected.to_pylist())


def test_piece_digests_match_sentencepiece(spark, sample_dir, texts):
    reference = SentencePieceProcessor(
        model_file=str(queries.tokenizer_file(queries.PIECE_MODEL))
    )
    expected = [
        (len(ids), sha256(",".join(map(str, ids))), sha256(reference.decode(ids)))
        for ids in reference.encode(texts)
    ]
    assert [
        tuple(row.values())[1:]
        for row in collect_rows(queries.piece_round_trip(spark, sample_dir), "doc_id")
    ] == expected


def test_token_counts_match_reference_tokenizer(spark, sample_dir, texts):
    reference = Tokenizer.from_file(str(queries.tokenizer_file(queries.WORD_TOKENIZER)))
    expected = list(map(len, reference.encode_batch(texts, add_special_tokens=False)))
    assert (
        collect_column(queries.token_counts(spark, sample_dir), "n_tokens", "doc_id")
        == expected
    )


def test_shards_are_balanced_with_correct_sizes_and_checksums(spark, sample_dir, texts):
    rows = collect_rows(queries.document_shards(spark, sample_dir), "doc_id")
    expected = [(len(text.encode()) + 1, zlib.crc32(text.encode())) for text in texts]
    assert [(row["size"], row["text_crc32"]) for row in rows] == expected
    shard_counts = Counter(row["shard"] for row in rows)
    assert (
        sorted(shard_counts) == list(range(16))
        and max(shard_counts.values()) - min(shard_counts.values()) <= 1
    )


def test_writes_one_example_per_assistant_turn(spark, sample_dir, tmp_path):
    main(["chat_examples", "--data", sample_dir, "--target", f"{tmp_path}/examples"])
    turns = table(
        sample_dir, "conversations", [("conv_id", "ascending"), ("turn", "ascending")]
    )
    examples = collect_rows(
        spark.read.parquet(f"{tmp_path}/examples"), "conv_id", "example"
    )
    loss_texts = [row["text"][row["loss_start"] : row["loss_stop"]] for row in examples]
    assert loss_texts == [turn["text"] for turn in turns if turn["role"] == "assistant"]
    report_df = queries.chat_round_trip(
        queries.read_table(spark, sample_dir, "conversations")
    )
    assert report_df.groupBy().sum("n_turns", "loss_chars").first() == (
        len(turns),
        sum(map(len, loss_texts)),
    )


def test_text_language_mostly_matches_declared_language(spark, sample_dir):
    rows = collect_rows(queries.page_languages(spark, sample_dir))
    text_matches, combined_matches = (
        sum(row[name] == row["declared_language"] for row in rows)
        for name in ("text_language", "language")
    )
    assert len(rows) == len(table(sample_dir, "pages", "page_id"))
    assert combined_matches >= text_matches >= 0.9 * len(rows)


def test_toxicity_precision_and_recall_on_held_out_documents(spark, large_sample_dir):
    true_labels = {
        row["doc_id"]: row["toxic"]
        for row in table(large_sample_dir, "labels", "doc_id")
    }
    rows = collect_rows(queries.toxicity_scores(spark, large_sample_dir))
    assert all(
        row["held_out"] == (zlib.crc32(str(row["doc_id"]).encode()) % 4 == 2)
        for row in rows
    )
    confusion_matrix = Counter(
        (true_labels[row["doc_id"]], row["predicted"])
        for row in rows
        if row["held_out"] and row["doc_id"] in true_labels
    )
    assert (
        confusion_matrix[1, 1] >= 9 * confusion_matrix[1, 0]
        and confusion_matrix[1, 1] >= 19 * confusion_matrix[0, 1]
    )


def test_held_out_labels_do_not_affect_training(spark, sample_dir):
    documents_df, labels_df = (
        queries.read_table(spark, sample_dir, name) for name in ("documents", "labels")
    )
    flipped_labels_df = labels_df.selectExpr(
        "doc_id", "if(crc32(binary(string(doc_id))) % 4 = 2, 1 - toxic, toxic) AS toxic"
    )
    baseline_model, flipped_model = (
        queries.toxicity_model(documents_df, df)
        for df in (labels_df, flipped_labels_df)
    )
    assert baseline_model.vectors.tolist() == flipped_model.vectors.tolist()
