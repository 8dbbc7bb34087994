"""Compare token IDs, decoded text, normalization and spans with the sentencepiece library."""

import random
from importlib.resources import files
from itertools import pairwise

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor

from newsflow.llm.piece_model import PieceModel
from newsflow.llm.piece_normalizer import Normalizer
from newsflow.llm.pieces import decode_pieces, encode_pieces
from newsflow.llm.queries import PIECE_MODEL, tokenizer_file
from tests.comparison import assert_same_rows, collect_column, collect_rows
from tests.llm.samples import EDGE_CASE_TEXTS, make_documents_df, generate_text
from tests.samples import make_df

# Characters that sentencepiece's character maps expand, compose, drop or replace with spaces.
NORMALIZATION_SAMPLE = "Ａｂ ﬁ ㍿ ½ ｶﾞ é 각 　 ​ \x01 ´ ﷺ"


def compiled_map(name):
    return files("sentencepiece").joinpath(f"package_data/{name}.bin").read_bytes()


def encode_protobuf_field(field_number, payload):
    size, length_prefix = len(payload), b""
    while size > 127:
        length_prefix = length_prefix + bytes([size & 127 | 128])
        size = size >> 7
    return bytes([field_number << 3 | 2]) + length_prefix + bytes([size]) + payload


def make_model_with_normalizer(map_name, add_prefix, collapse_whitespace):
    """Return the serialized default model with its normalizer settings overridden."""
    normalizer_spec = encode_protobuf_field(
        2, compiled_map(map_name) if map_name else b""
    ) + bytes([3 << 3, add_prefix, 4 << 3, collapse_whitespace])
    return tokenizer_file(PIECE_MODEL).read_bytes() + encode_protobuf_field(
        3, normalizer_spec
    )


@pytest.fixture(
    scope="module",
    params=[
        (None, 1, 0),
        (None, 0, 1),
        ("nmt_nfkc", 1, 1),
        ("nfkc_cf", 1, 0),
        ("nmt_nfkc_cf", 0, 0),
    ],
)
def models(request):
    serialized = make_model_with_normalizer(*request.param)
    return PieceModel(serialized), SentencePieceProcessor(model_proto=serialized)


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(0)
    edge_cases = [text or "" for text in EDGE_CASE_TEXTS]
    fragments = [
        *"".join(edge_cases[:-2]),
        *" ".join(edge_cases[:-2]).split(),
        *NORMALIZATION_SAMPLE,
        *NORMALIZATION_SAMPLE.split(" ") * 3,
        "the",
        "ing",
    ]
    return edge_cases + [
        "".join(rng.choices(fragments, k=rng.randint(1, 20))) for _ in range(1500)
    ]


def test_ids_and_decoded_text_match_sentencepiece(models, texts):
    model, reference = models
    for text in texts:
        ids, _ = model.encode(text.encode())
        assert ids.tolist() == reference.encode(text), repr(text)
        assert model.decode(ids) == reference.decode(ids.tolist()), repr(text)


def test_spans_match_sentencepiece(models, texts):
    model, reference = models
    for text in texts:
        _, offsets = model.encode(text.encode())
        expected = reference.encode_as_offset_mapping(text.encode())["offsets"]
        assert list(pairwise(offsets.tolist())) == list(map(tuple, expected)), repr(
            text
        )


def test_blockwise_encoding_preserves_ids_and_spans(models, texts, short_blocks):
    (model, reference), text = models, " ".join(texts[:300]).encode()
    ids, offsets = model.encode(text)
    assert ids.tolist() == reference.encode(text)
    assert list(pairwise(offsets.tolist())) == list(
        map(tuple, reference.encode_as_offset_mapping(text)["offsets"])
    )


def test_decoding_random_ids_matches_sentencepiece(models):
    (model, reference), rng = models, random.Random(0)
    space_ids = [
        reference.piece_to_id(piece) for piece in ("▁", "▁▁", "▁the", "<0x20>")
    ]
    byte_ids = [reference.piece_to_id(f"<0x{byte:02X}>") for byte in "é€🙂".encode()]
    for _ in range(3000):
        ids = rng.choices(
            [0, 1, 2, *space_ids, *byte_ids, rng.randrange(32_000)], k=rng.randint(1, 6)
        )
        assert model.decode(np.array(ids)) == reference.decode(ids), ids


def test_normalizer_matches_longest_prefix_and_preserves_protected_strings():
    normalized, source_offsets = Normalizer(
        compiled_map("nfkc"), protected=["①②".encode()]
    )("  ｶﾞｶ ﬁ①②① ".encode())
    assert normalized.decode() == " ガカ fi①②1"
    assert source_offsets.tolist() == [
        2,
        2,
        2,
        2,
        8,
        8,
        8,
        11,
        12,
        12,
        *[15] * 6,
        21,
        24,
    ]


def test_all_rows_round_trip_without_truncation(spark):
    path = tokenizer_file(PIECE_MODEL)
    reference = SentencePieceProcessor(model_file=str(path))
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, generate_text(1, 100_000)]),
        (None, "no id"),
        (4, "one"),
    ]
    encoded_df = encode_pieces(make_documents_df(spark, rows), path, round_trip=True)
    expected_ids = [reference.encode(text or "") for _, text in rows]
    expected = [
        {"doc_id": doc_id, "ids": ids, "decoded": reference.decode(ids)}
        for (doc_id, _), ids in zip(rows, expected_ids)
    ]
    actual = collect_rows(encoded_df)
    for row in actual:
        source = (dict(rows)[row["doc_id"]] or "").encode()
        assert (
            b"".join(
                source[start:stop]
                for start, stop in zip(row.pop("starts"), row.pop("stops"))
            )
            == source
        )
    assert_same_rows(actual, expected)
    decoded = collect_rows(decode_pieces(encoded_df, path))
    assert_same_rows(
        decoded, [{"doc_id": row["doc_id"], "text": row["decoded"]} for row in expected]
    )


def test_null_ids_and_empty_tables(spark):
    path = tokenizer_file(PIECE_MODEL)
    token_ids_df = make_df(
        spark,
        [{"doc_id": 1}, {"doc_id": 2, "ids": [None, 272]}],
        "doc_id bigint, ids array<bigint>",
    )
    assert collect_column(decode_pieces(token_ids_df, path), "text", "doc_id") == [
        "",
        "the",
    ]
    assert (
        collect_rows(
            decode_pieces(encode_pieces(make_documents_df(spark, []), path), path)
        )
        == []
    )
