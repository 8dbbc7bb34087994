"""SentencePiece encoding, with each piece's byte span in the original text, and decoding. Neither needs a shuffle."""

from collections.abc import Iterator
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, array_compact, coalesce, col

from newsflow.llm.piece_model import PieceModel
from newsflow.llm.tasks import (
    SLICE_BYTES,
    sizes_to_offsets,
    slice_by_size,
    iter_strings,
    slice_text_batches,
)

_ENCODED_SCHEMA = "doc_id bigint, ids array<int>, starts array<int>, stops array<int>"


def encode_pieces(
    documents_df: DataFrame, model_file: str | Path, round_trip: bool = False
) -> DataFrame:
    """Encode each row into ``doc_id``, ``ids``, ``starts`` and ``stops``. Each piece spans bytes ``[start, stop)``.

    The ids match the ``sentencepiece`` library, without BOS/EOS ids. Spans refer to the UTF-8 text before
    normalization. With ``round_trip``, the same task also decodes the ids into a ``decoded`` column.
    The model file is only needed on the driver.

    Texts are never truncated. A null or empty text produces no pieces. Null document ids and duplicate rows pass
    through, and other columns are ignored.
    """
    texts_df = documents_df.select(col("doc_id").cast("bigint").alias("doc_id"), "text")
    schema = f"{_ENCODED_SCHEMA}, decoded string" if round_trip else _ENCODED_SCHEMA
    return texts_df.mapInArrow(
        partial(_encode_batches, _read_model(model_file), round_trip), schema
    )


def decode_pieces(encoded_df: DataFrame, model_file: str | Path) -> DataFrame:
    """Decode each row's ``ids``, returning ``doc_id`` and ``text``.

    Null elements are skipped, and a null array decodes to an empty string. An out-of-vocabulary id raises an error.
    """
    ids = array_compact(coalesce(col("ids").cast("array<int>"), array()))
    ids_df = encoded_df.select(
        col("doc_id").cast("bigint").alias("doc_id"), ids.alias("ids")
    )
    return ids_df.mapInArrow(
        partial(_decode_batches, _read_model(model_file)), "doc_id bigint, text string"
    )


def _read_model(model_file: str | Path) -> bytes:
    serialized = Path(model_file).read_bytes()
    PieceModel(serialized)  # Fail fast on an unsupported model, before any task starts.
    return serialized


def _encode_batches(
    serialized: bytes, round_trip: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    model = None
    for batch in slice_text_batches(batches):
        model = model or PieceModel(serialized)
        ids, boundaries = zip(
            *(model.encode(text.encode()) for text in iter_strings(batch["text"]))
        )
        offsets = sizes_to_offsets([len(piece_ids) for piece_ids in ids])
        arrays = {
            "ids": ids,
            "starts": [row[:-1] for row in boundaries],
            "stops": [row[1:] for row in boundaries],
        }
        columns = {
            name: pa.ListArray.from_arrays(offsets, np.concatenate(values))
            for name, values in arrays.items()
        }
        if round_trip:
            columns["decoded"] = pa.array(map(model.decode, ids), pa.string())
        yield pa.record_batch({"doc_id": batch["doc_id"], **columns})


def _decode_batches(
    serialized: bytes, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    model = PieceModel(serialized)
    for batch in batches:
        for row_slice in slice_by_size(
            batch["ids"].value_lengths().to_numpy(), SLICE_BYTES
        ):
            texts = pa.array(
                (
                    model.decode(ids.values.to_numpy())
                    for ids in batch["ids"][row_slice]
                ),
                pa.string(),
            )
            yield pa.record_batch({"doc_id": batch["doc_id"][row_slice], "text": texts})
