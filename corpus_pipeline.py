"""Preprocess raw documents into token ids: toxicity filtering, exact and near dedup, decontamination, tokenization.

    spark-submit --conf spark.checkpoint.dir=<shared folder> corpus_pipeline.py <data folder> <new output folder>

The data folder contains ``documents``, ``labels`` and ``benchmark``. Each stage takes ``(spark, docs, sf_dir)``, where
``sf_dir`` is that folder. The first four only filter ``docs`` and preserve all columns, regardless of their names.
In every stage, null text is treated as empty, text is never truncated, and empty input produces empty output.
Stages that run Python UDFs cap the session's Arrow batch size, unless a limit is already configured.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from newsflow.llm import queries
from newsflow.llm.decontamination import drop_contaminated
from newsflow.llm.exact_dedup import drop_exact_duplicates
from newsflow.llm.pieces import encode_pieces
from newsflow.llm.simhash import drop_near_duplicates
from newsflow.llm.tasks import use_small_batches
from newsflow.llm.toxicity import drop_toxic
from newsflow.scratch import create_scratch_folder, scratch_scope
from newsflow.session import build_session


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with a toxicity score >= 0.3. The model is trained on ``sf_dir``, so ``docs`` needs no labels."""
    use_small_batches(spark)
    train_docs, labels = (
        queries.read_table(spark, sf_dir, name) for name in ("documents", "labels")
    )
    return drop_toxic(docs, queries.toxicity_model(train_docs, labels))


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate on whitespace-normalized text, keeping one row with the smallest ``doc_id`` per group."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest ``doc_id`` per near-duplicate cluster (SimHash of 3-word shingles, Hamming distance <= 2)."""
    use_small_batches(spark)
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item, or contain a shorter item in full."""
    return drop_contaminated(docs, queries.read_table(spark, sf_dir, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's SentencePiece ``ids``, their byte spans, and digests of the ids and the decoded text."""
    use_small_batches(spark)
    encoded = encode_pieces(
        docs, queries.tokenizer_file(queries.PIECE_MODEL), round_trip=True
    )
    return encoded.select("doc_id", *queries.piece_digests(), "ids", "starts", "stops")


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_exact_copies),
    ("simhash_near_dedup", remove_near_copies),
    ("decontamination", remove_benchmark_leaks),
    ("sentencepiece", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result in the shared folder for the next stage to read."""
    docs = queries.read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = create_scratch_folder(spark, name)
        with scratch_scope():
            result = stage(spark, docs, sf_dir)
            result.write.mode("append").parquet(path)
        docs = spark.read.schema(result.schema).parquet(path)
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data",
        help="the folder with documents.parquet, labels.parquet and benchmark.parquet",
    )
    parser.add_argument("target", help="a new folder for the encoded documents")
    args = parser.parse_args()
    run(build_session("corpus-pipeline"), args.data).write.parquet(args.target)


if __name__ == "__main__":
    main()
