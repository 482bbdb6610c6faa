import hashlib
from dataclasses import replace
from pathlib import Path

import pyarrow as pa
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st

from routeflow.llm.arrays import RaggedArray
from routeflow.llm.piece_model import read_piece_model, tokenizer_path
from routeflow.llm.sentence_pieces import (
    PieceDecoder,
    PieceEncoder,
    decode_pieces,
    document_piece_digests,
    encode_pieces,
)
from tests.llm.support import (
    collect_by_doc_id,
    collect_column,
    check_operator_on_edge_cases,
    read_sample_rows,
)

_FRAGMENTS = [*" \t\n\0\x01▁aeéA1日𝒳🙂ﬁ㎒¨ ​", "é", "ｶﾞ", "  ", " the", "ing", "<s>"]
_LONG_RUNS = [" " * 70, "an" * 40, "=" * 67]
_TEXTS = st.lists(
    st.lists(st.sampled_from(_FRAGMENTS + _LONG_RUNS), max_size=12).map("".join)
    | st.text(),
    min_size=1,
    max_size=5,
)


def encode_varint(value):
    return (
        bytes([value])
        if value < 128
        else bytes([value & 127 | 128]) + encode_varint(value >> 7)
    )


def field(number, value):
    if isinstance(value, int):
        return encode_varint(8 * number) + encode_varint(value)
    return encode_varint(8 * number + 2) + encode_varint(len(value)) + value


def make_model(output_dir, rule_name=None, leading_space=True, collapse=False):
    """Write a copy of the default model with the given normalisation settings and return its path.

    The settings are appended, since later protobuf fields override earlier ones.
    """
    package_data_dir = Path(sentencepiece.__file__).with_name("package_data")
    charsmap = (
        (package_data_dir / f"{rule_name}.bin").read_bytes() if rule_name else b""
    )
    normalizer_spec = field(2, charsmap) + field(3, leading_space) + field(4, collapse)
    path = output_dir / "variant.model"
    path.write_bytes(tokenizer_path().read_bytes() + field(3, normalizer_spec))
    return path


@pytest.fixture(
    scope="module",
    params=[
        (),
        ("nmt_nfkc", True, True),
        ("nmt_nfkc_cf", True, False),
        ("nfkc", False, False),
    ],
    ids=str,
)
def coders(request, tmp_path_factory):
    path = make_model(tmp_path_factory.mktemp("model"), *request.param)
    model = read_piece_model(path)
    return (
        PieceEncoder(model),
        PieceDecoder(model),
        sentencepiece.SentencePieceProcessor(str(path)),
    )


@pytest.fixture(scope="module")
def library():
    return sentencepiece.SentencePieceProcessor(str(tokenizer_path()))


@settings(deadline=None, max_examples=300)
@given(_TEXTS)
def test_ids_match_sentencepiece_and_spans_reconstruct_source(coders, texts):
    encoder, _, library = coders
    for text, ids, starts, ends in zip(
        texts, *encoder.encode(pa.array(texts)), strict=True
    ):
        assert ids.tolist() == library.encode(text)
        span_texts = [
            text.encode()[start:end].decode() for start, end in zip(starts, ends)
        ]
        assert "".join(span_texts) == text or not len(ids)


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.lists(st.integers(0, 300) | st.sampled_from([1, 35, 259, 28705]), max_size=8)
    )
)
def test_decoding_arbitrary_ids_matches_sentencepiece(coders, id_lists):
    _, decoder, library = coders
    decoded = decoder.decode(
        RaggedArray.from_arrow(pa.array(id_lists, pa.list_(pa.int32())))
    )
    assert decoded == [library.decode(ids) if ids else "" for ids in id_lists]


@pytest.fixture(scope="module")
def encoder():
    return PieceEncoder(read_piece_model(tokenizer_path()))


@settings(deadline=None, max_examples=200)
@given(_TEXTS)
def test_piece_spans_match_sentencepiece_offsets(encoder, library, texts):
    for text, _, starts, ends in zip(
        texts, *encoder.encode(pa.array(texts)), strict=True
    ):
        offsets = library.encode(text, return_type="offset_mapping")["offsets"]
        span_texts = [
            text.encode()[start:end].decode() for start, end in zip(starts, ends)
        ]
        assert span_texts == [text[start:end] for start, end in offsets]


def test_normalised_pieces_map_back_to_source_spans(tmp_path):
    model = read_piece_model(make_model(tmp_path, "nmt_nfkc", collapse=True))
    text = " ﬁne   Ｃａｆé ½𓀀 "
    ids, starts, ends = (
        array.values for array in PieceEncoder(model).encode(pa.array([text]))
    )
    actual = [
        (model.pieces[i], text.encode()[start:end].decode())
        for i, start, end in zip(ids, starts, ends)
    ]
    assert actual == [
        *[("▁fine", " ﬁne"), ("▁C", "   Ｃ"), ("af", "ａｆ"), ("é", "é")],
        *[("▁", " "), ("1", ""), ("⁄", ""), ("2", "½")],
        *[("<0xF0>", ""), ("<0x93>", ""), ("<0x80>", ""), ("<0x80>", "𓀀 ")],
    ]


def test_merges_consecutive_unknown_characters_without_byte_fallback():
    encoder = PieceEncoder(
        replace(read_piece_model(tokenizer_path()), byte_fallback=False)
    )
    ids, starts, _ = encoder.encode(pa.array(["a𓀀𓀁 a"]))
    assert (ids.values.tolist(), starts.values.tolist()) == ([264, 0, 264], [0, 1, 9])


def test_rejects_non_bpe_models():
    with pytest.raises(ValueError, match="only BPE"):
        PieceEncoder(replace(read_piece_model(tokenizer_path()), is_bpe=False))


def test_edge_case_rows_round_trip(spark, library):
    def round_trip(docs):
        return decode_pieces(encode_pieces(docs, tokenizer_path()), tokenizer_path())

    for row in check_operator_on_edge_cases(spark, round_trip):
        assert row["token_ids"] == library.encode(row["text"] or "")
        assert row["decoded"] == (row["text"] or "").replace("▁", " ")


def test_invalid_token_ids_decode_to_null(spark):
    id_lists = [None, [], [264], [264, None], [-1], [32_000]]
    df = spark.createDataFrame(
        list(enumerate(id_lists)), "doc_id int, token_ids array<int>"
    )
    assert collect_column(decode_pieces(df, tokenizer_path()), "decoded") == [
        "",
        "",
        "a",
        *[None] * 3,
    ]


def test_sample_digests_match_sentencepiece(spark, sample_tables, library):
    rows_by_id = collect_by_doc_id(document_piece_digests(spark, sample_tables))
    for doc in read_sample_rows(sample_tables, "documents"):
        ids = library.encode(doc["text"])
        texts = ",".join(map(str, ids)), library.decode(ids)
        digests = [hashlib.sha256(text.encode()).hexdigest() for text in texts]
        assert list(rows_by_id.pop(doc["doc_id"]).values()) == [
            doc["doc_id"],
            len(ids),
            *digests,
        ]
    assert not rows_by_id
