import hashlib
import tracemalloc
from dataclasses import replace
from functools import cache
from pathlib import Path

import pandas as pd
import pyarrow as pa
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit
from sentencepiece import sentencepiece_model_pb2

from factorloom.llm import queries
from factorloom.llm.pieces import (
    PieceModel,
    decode_pieces,
    encode_pieces,
    explode_pieces,
)
from factorloom.llm.vocabularies import resolve_vocabulary_path
from tests.llm.corpus import to_multiset, documents, get_plan, prose
from tests.tables import column, table

# Characters that normalization expands, merges, drops or turns into spaces, plus out-of-vocabulary characters.
EDGE_CASE_FRAGMENTS = [
    *" \t\n\0aAeé▁ﬁ㍿¨Ａｶﾞ̣́ 　​\u0001한😀𠮷�",
    "한",
    "<s>",
    "the",
    "ＡＡ",
]
VARIANTS = {
    "as shipped": {},
    "compatibility forms": {"rules": "nmt_nfkc", "remove_extra_whitespaces": True},
    "all spaces kept": {"rules": "nfkc_cf", "add_dummy_prefix": False},
    "space last": {
        "rules": "nmt_nfkc",
        "remove_extra_whitespaces": True,
        "space_last": True,
    },
    "protected symbols": {
        "rules": "nmt_nfkc_cf",
        "remove_extra_whitespaces": True,
        "symbols": ("ＡＡ", "ＡＡａ", "aA"),
    },
    "unigram without bytes": {
        "rules": "nfkc",
        "remove_extra_whitespaces": True,
        "unigram": True,
    },
}


@cache
def variant(rules=None, symbols=(), space_last=False, unigram=False, **spaces):
    """Return a PieceModel and a reference SentencePiece processor for the default vocabulary with these overrides."""
    proto = sentencepiece_model_pb2.ModelProto.FromString(
        resolve_vocabulary_path(queries.PIECE_VOCABULARY).read_bytes()
    )
    if rules:
        serialized_normalizer = sentencepiece.SentencePieceNormalizer(
            rule_name=rules
        ).serialized_model_proto()
        spaces["precompiled_charsmap"] = proto.FromString(
            serialized_normalizer
        ).normalizer_spec.precompiled_charsmap
    proto.normalizer_spec.MergeFrom(sentencepiece_model_pb2.NormalizerSpec(**spaces))
    proto.trainer_spec.treat_whitespace_as_suffix = space_last
    for symbol in symbols:
        proto.pieces.add(piece=symbol, type="USER_DEFINED")
    if unigram:
        proto.trainer_spec.model_type, proto.trainer_spec.byte_fallback = (
            proto.trainer_spec.UNIGRAM,
            False,
        )
        del proto.pieces[3:259]
    serialized_model = proto.SerializeToString()
    return PieceModel(serialized_model), sentencepiece.SentencePieceProcessor(
        model_proto=serialized_model
    )


def digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.mark.parametrize("name", VARIANTS)
@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS) | st.just(" "), max_size=12).map(
            "".join
        )
        | st.text(),
        max_size=6,
    )
)
def test_ids_and_offsets_match_sentencepiece(name, texts):
    model, reference = variant(**VARIANTS[name])
    for text, pieces in zip(
        texts, model.pieces(pa.array(texts, pa.string())).to_pylist(), strict=True
    ):
        expected = reference.encode_as_offset_mapping(text.encode())
        assert pieces["ids"] == expected["ids"]
        assert (
            list(zip(pieces["starts"], pieces["ends"], strict=True))
            == expected["offsets"]
        )


@cache
def in_tiny_parts(name: str):
    model, reference = variant(
        **(VARIANTS | {"spaces collapsed": {"remove_extra_whitespaces": True}})[name]
    )
    return replace(model, part_size=2), reference


@pytest.mark.parametrize(
    "name", ["as shipped", "spaces collapsed", "compatibility forms", "space last"]
)
@settings(deadline=None, max_examples=200)
@given(
    st.lists(
        st.lists(
            st.sampled_from(EDGE_CASE_FRAGMENTS) | st.sampled_from(["a ", ". "]),
            max_size=20,
        ).map("".join),
        max_size=4,
    )
)
def test_chunked_encoding_matches_unchunked(name, texts):
    model, reference = in_tiny_parts(name)
    assert model.divisible == (name in ("as shipped", "spaces collapsed"))
    for text, pieces in zip(
        texts, model.pieces(pa.array(texts, pa.string())).to_pylist(), strict=True
    ):
        expected = reference.encode_as_offset_mapping(text.encode())
        assert pieces["ids"] == expected["ids"]
        assert (
            list(zip(pieces["starts"], pieces["ends"], strict=True))
            == expected["offsets"]
        )


@pytest.mark.parametrize("name", ["as shipped", "spaces collapsed"])
@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.integers(0, 2) | st.integers(3, 270) | st.integers(28_700, 28_710),
        max_size=30,
    )
)
def test_chunked_decoding_matches_unchunked(name, ids):
    model, reference = in_tiny_parts(name)
    assert model.texts(pa.array([ids], pa.list_(pa.int32()))).to_pylist() == [
        reference.decode(ids)
    ]


def test_chunking_reduces_peak_memory_for_long_text():
    texts = pa.array([" ".join([prose(0, 1000)] * 800)])
    peak_bytes = []
    for model in (variant()[0], replace(variant()[0], part_size=2**30)):
        assert model.divisible
        tracemalloc.start()
        model.pieces(texts)
        peak_bytes.append(tracemalloc.get_traced_memory()[1])
        tracemalloc.stop()
    assert 3 * peak_bytes[0] < peak_bytes[1]


def test_offsets_refer_to_unnormalized_text(spark):
    model, reference = variant(**VARIANTS["compatibility forms"])
    text = "  ﬁne   Ａ "
    rows = (
        explode_pieces(documents(spark, [(1, text), (2, None)]), model)
        .orderBy("position")
        .collect()
    )
    actual = [
        (reference.id_to_piece(row.id), text.encode()[row.start : row.end].decode())
        for row in rows
    ]
    assert actual == [("▁fine", "ﬁne"), ("▁A", "   Ａ")]


def test_edge_case_rows_round_trip(spark):
    model, reference = variant()
    rows = [
        (1, None),
        (2, ""),
        (None, " "),
        (3, "twice"),
        (3, "twice"),
        (4, prose(4, 60_000)),
        (5, "a" * 100_000),
    ]
    docs_df = documents(spark, rows).withColumns({"pieces": lit(1), "decoded": lit(2)})
    result_df = decode_pieces(encode_pieces(docs_df, model), model)
    assert to_multiset(result_df.drop("pieces", "decoded")) == to_multiset(
        docs_df.drop("pieces", "decoded")
    )
    for row in result_df.collect():
        assert row.pieces.ids == reference.encode(row.text or "")
        assert row.decoded == (row.text or "")
        assert [0, *row.pieces.ends] == [*row.pieces.starts, len(row.decoded.encode())]
    assert "Exchange" not in get_plan(result_df)
    assert encode_pieces(documents(spark, []), model).collect() == []


def test_handles_malformed_utf8_and_invalid_ids(spark):
    model, _ = variant()
    # Synthetic input containing an invalid UTF-8 byte.
    malformed_df = spark.range(1).selectExpr("string(X'61FF62') AS text")
    assert (
        decode_pieces(encode_pieces(malformed_df, model), model).first().decoded
        == "a�b"
    )
    ids_df = table(
        spark,
        "row int, ids array<long>",
        *enumerate([[264], [], None, [264, None], [32_000], [-1], [2**32]]),
    )
    assert column(decode_pieces(ids_df, model, "ids"), "decoded", "row") == [
        "a",
        "",
        *[None] * 5,
    ]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_query_matches_sentencepiece_and_encodes_once(spark, data_root, folder):
    (_, reference), expected = variant(), []
    for doc in pd.read_parquet(data_root / folder / "documents.parquet").itertuples():
        ids = reference.encode(doc.text or "")
        digests = digest(",".join(map(str, ids))), digest(reference.decode(ids))
        expected.append(
            (doc.doc_id, len(ids), *digests, len((doc.text or "").encode()))
        )
    result_df = queries.piece_round_trip(spark, str(data_root / folder))
    assert get_plan(result_df).count("ArrowEvalPython") == 1
    assert to_multiset(result_df) == to_multiset(expected)


def test_missing_vocabulary_error_includes_filename(monkeypatch, tmp_path: Path):
    monkeypatch.delenv("TOKENIZER_DIR")
    for folder in (None, tmp_path):
        with pytest.raises(FileNotFoundError, match="TOKENIZER_DIR.*absent.model"):
            resolve_vocabulary_path("absent.model", folder)
