"""End-to-end pipeline tests on a corpus seeded with one case per stage. The insult is a made-up word."""

from collections import Counter

import pyarrow.parquet as pq

import corpus_pipeline
from newsflow.llm.pieces import decode_pieces
from newsflow.llm.queries import PIECE_MODEL, tokenizer_file
from tests.llm.samples import make_documents_df, generate_text, count_row_values
from tests.samples import make_arrow_table

BENCHMARK_ITEM = generate_text(-1, 30)


def make_data_folder(spark, data_dir, rows, toxic_ids):
    make_documents_df(spark, rows).write.parquet(f"{data_dir}/documents.parquet")
    labels = [
        {"doc_id": doc_id, "toxic": int(doc_id in toxic_ids)}
        for doc_id in range(100, 300)
    ]
    pq.write_table(
        make_arrow_table(labels, "doc_id bigint, toxic int"),
        data_dir / "labels.parquet",
    )
    pq.write_table(
        make_arrow_table(
            [{"item_id": 1, "text": BENCHMARK_ITEM}], "item_id bigint, text string"
        ),
        data_dir / "benchmark.parquet",
    )
    return str(data_dir)


def test_each_stage_removes_only_its_target_documents(spark, tmp_path):
    long_text = generate_text(2, 60_000)
    clean_rows = [
        (1, long_text),
        (2, None),
        (None, generate_text(3, 50)),
        *((i, generate_text(i, 80)) for i in range(130, 300)),
    ]
    toxic_rows = [
        (i, f"{generate_text(i, 80)} grobnitch grobnitch")
        for i in [*range(100, 130), 50]
    ]
    duplicate_rows = [
        (1, long_text),
        (10, long_text.replace(" ", "\n")),
        (11, ""),
        (12, f"{long_text} postscript"),
    ]
    contaminated_rows = [(20, f"{generate_text(20, 80)} {BENCHMARK_ITEM.upper()}")]
    data_dir = make_data_folder(
        spark,
        tmp_path,
        clean_rows + toxic_rows + duplicate_rows + contaminated_rows,
        dict(toxic_rows),
    )

    decoded_df = decode_pieces(
        corpus_pipeline.run(spark, data_dir), tokenizer_file(PIECE_MODEL)
    )
    assert count_row_values(decoded_df, "doc_id", "text") == Counter(
        (doc_id, text or "") for doc_id, text in clean_rows
    )


def test_toxicity_filter_classifies_new_documents_regardless_of_id(spark, tmp_path):
    toxic_rows = [
        (i, f"{generate_text(i, 80)} grobnitch grobnitch") for i in range(100, 130)
    ]
    clean_rows = [(i, generate_text(i, 80)) for i in range(130, 300)]
    data_dir = make_data_folder(
        spark, tmp_path, clean_rows + toxic_rows, dict(toxic_rows)
    )

    new_df = make_documents_df(
        spark,
        [
            (100, generate_text(1, 80)),
            (200, f"{generate_text(2, 80)} grobnitch grobnitch"),
            (900, generate_text(3, 80)),
        ],
    )
    assert count_row_values(
        corpus_pipeline.remove_toxic(spark, new_df, data_dir), "doc_id"
    ) == {(100,): 1, (900,): 1}


def test_filters_preserve_schema_on_empty_input(spark, tmp_path):
    data_dir = make_data_folder(spark, tmp_path, [], [])
    empty_df = make_documents_df(spark, [])
    *filtered_dfs, encoded_df = (
        stage(spark, empty_df, data_dir) for _, stage in corpus_pipeline.STAGES
    )
    assert all(df.dtypes == empty_df.dtypes for df in filtered_dfs)
    assert all(df.isEmpty() for df in [*filtered_dfs, encoded_df])
