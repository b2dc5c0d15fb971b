import base64
import hashlib
from collections import Counter
from functools import cache
from itertools import accumulate

import pandas as pd
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from factorloom.llm import queries
from factorloom.llm.pieces import PieceModel
from factorloom.llm.token_alignment import (
    FIELDS,
    TokenAlignment,
    pair_counts,
    with_pair_support,
)
from factorloom.llm.vocabularies import ByteLevelBpe, resolve_vocabulary_path
from tests.llm.corpus import to_multiset, documents, prose
from tests.tables import column, table

EDGE_CASE_FRAGMENTS = [
    *"  \t\n\r\0\x1c\x85aé'1.▁  　語😀𠮷",
    "'s",
    "'ll",
    "the",
    "<|endoftext|>",
    "<s>",
    "<0x41>",
]
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "a▁b",
    "<s> <|endoftext|>",
    "𠮷野家で 12345円\n\n  it's",
    "twice",
    "twice",
    "a" * 3000,
]


@cache
def libraries() -> tuple[Tokenizer, list[bytes], SentencePieceProcessor, list[bytes]]:
    """Load both reference tokenizers and their ID-to-bytes lookups. The BPE lookup comes from the .tiktoken file."""
    bpe_tokenizer = Tokenizer.from_file(
        str(resolve_vocabulary_path(queries.BYTE_VOCABULARY))
    )
    bpe_tokenizer.encode_special_tokens = True
    bpe_vocab = [
        base64.b64decode(token)
        for token in resolve_vocabulary_path("byte_bpe_50k.tiktoken")
        .read_bytes()
        .split()[::2]
    ]
    sp_tokenizer = SentencePieceProcessor(
        model_file=str(resolve_vocabulary_path(queries.PIECE_VOCABULARY))
    )
    sp_vocab = [
        (
            bytes.fromhex(piece[3:5])
            if sp_tokenizer.is_byte(token_id)
            else piece.replace("▁", " ").encode()
        )
        for token_id, piece in enumerate(
            map(sp_tokenizer.id_to_piece, range(len(sp_tokenizer)))
        )
    ]
    return bpe_tokenizer, bpe_vocab, sp_tokenizer, sp_vocab


@cache
def vocabularies(prefix: str = " ") -> tuple[ByteLevelBpe, PieceModel]:
    byte_level_bpe = ByteLevelBpe.read(
        resolve_vocabulary_path(queries.BYTE_VOCABULARY), prefix
    )
    return byte_level_bpe, PieceModel.read(
        resolve_vocabulary_path(queries.PIECE_VOCABULARY)
    )


def tokens(text: str | None) -> list[list[tuple[int, int, int]]]:
    """Return a list of (token ID, start byte, end byte) tuples for each reference tokenizer."""
    bpe_tokenizer, bpe_vocab, sp_tokenizer, sp_vocab = libraries()
    encodings = [
        (bpe_tokenizer.encode(f" {text}", add_special_tokens=False).ids, bpe_vocab),
        (sp_tokenizer.encode(text or ""), sp_vocab),
    ]
    if not text or any(
        b"".join(vocab[token_id] for token_id in ids) != f" {text}".encode()
        for ids, vocab in encodings
    ):
        return [[], []]
    boundaries = [
        [0, *accumulate(len(vocab[token_id]) for token_id in ids)]
        for ids, vocab in encodings
    ]
    return [
        list(zip(ids, offsets, offsets[1:], strict=False))
        for (ids, _), offsets in zip(encodings, boundaries, strict=True)
    ]


def groups(
    tokens_a: list[tuple], tokens_b: list[tuple]
) -> list[tuple[int, int, list[int], list[int]]]:
    shared_boundaries = sorted(
        {end for *_, end in tokens_a} & {end for *_, end in tokens_b}
    )
    aligned_groups = [
        (start, end, [], [])
        for start, end in zip([0, *shared_boundaries], shared_boundaries, strict=False)
    ]
    for field_index, side_tokens in ((2, tokens_a), (3, tokens_b)):
        group_index = 0
        for token_id, _, end in side_tokens:
            aligned_groups[group_index][field_index].append(token_id)
            group_index += end == shared_boundaries[group_index]
    return aligned_groups


def notation(tokens_a: list[tuple], tokens_b: list[tuple]) -> str:
    return ";".join(
        "|".join(",".join(map(str, ids)) for ids in id_lists)
        for _, _, *id_lists in groups(tokens_a, tokens_b)
    )


@settings(deadline=None, max_examples=500)
@given(
    st.lists(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=14).map("".join)
        | st.text(),
        max_size=6,
    ),
    st.booleans(),
)
def test_rank_based_bpe_matches_tokenizers_library(texts, add_prefix_space):
    vocabulary, _ = vocabularies(" " * add_prefix_space)
    expected = [
        libraries()[0]
        .encode(" " * add_prefix_space + text, add_special_tokens=False)
        .ids
        for text in texts
    ]
    assert vocabulary.ids(pa.array(texts, pa.string())).to_pylist() == expected


def test_rejects_tokenizer_that_modifies_text():
    with pytest.raises(ValueError, match="byte-level"):
        ByteLevelBpe.read(resolve_vocabulary_path("word_bpe_49k.json"))


@pytest.mark.parametrize(
    ("link", "shared"),
    [
        ("overlap", slice(0)),
        ("start", slice(1, 2)),
        ("end", slice(2, 3)),
        ("exact", slice(1, 3)),
    ],
)
def test_groups_and_links_match_brute_force(spark, link, shared):
    texts = [*EDGE_CASE_TEXTS, *(prose(seed, seed) for seed in range(60))]
    docs_df = documents(spark, enumerate(texts)).withColumn("alignment", lit(0))
    alignments = column(
        TokenAlignment(*vocabularies(), link).align(docs_df), "alignment", "doc_id"
    )
    for (tokens_a, tokens_b), actual in zip(
        map(tokens, texts), alignments, strict=True
    ):
        expected_links = [
            (i, j)
            for i, token_a in enumerate(tokens_a)
            for j, token_b in enumerate(tokens_b)
            if token_a[1] < token_b[2]
            and token_b[1] < token_a[2]
            and token_a[shared] == token_b[shared]
        ]
        assert (actual.n_a, actual.n_b, actual.n_groups) == (
            len(tokens_a),
            len(tokens_b),
            len(groups(tokens_a, tokens_b)),
        )
        assert actual.groups == groups(
            tokens_a, tokens_b
        ) and actual.notation == notation(tokens_a, tokens_b)
        assert actual.links == expected_links and actual.n_links == len(expected_links)
        assert {pair[:2]: pair.uses for pair in actual.pairs} == Counter(
            (tokens_a[i][0], tokens_b[j][0]) for i, j in expected_links
        )


@settings(deadline=None, max_examples=200)
@given(
    st.lists(
        st.none()
        | st.lists(
            st.sampled_from(EDGE_CASE_FRAGMENTS) | st.just("a "), max_size=20
        ).map("".join),
        max_size=4,
    ),
    st.lists(st.sampled_from(list(FIELDS)), min_size=1, unique=True),
)
def test_chunked_alignment_matches_unchunked(texts, fields):
    unchunked, chunked = (
        TokenAlignment(*vocabularies(), part_bytes=size) for size in (2**30, 3)
    )
    batch = pa.array(texts, pa.string())
    assert chunked.of_texts(batch, fields).equals(unchunked.of_texts(batch, fields))


def test_alignment_is_empty_when_any_chunk_fails_to_round_trip():
    texts = pa.array([f"{prose(0, 200)} a▁b {prose(1, 200)}", ""])
    lossy_result, empty_result = (
        TokenAlignment(*vocabularies(), part_bytes=100).of_texts(texts).to_pylist()
    )
    assert lossy_result == empty_result


def test_marks_all_tied_pairs_best_and_fully_counts_skewed_pairs(spark, any_group_size):
    links = [
        [(1, 7), (2, 7)],
        [(1, 7), (2, 7), (3, 7)],
        [],
        None,
        [(5, 8)] * 500,
        [(a_id, 8) for a_id in range(20)],
    ]
    pairs = [
        row and [(*pair, count) for pair, count in Counter(row).items()]
        for row in links
    ]
    aligned_df = table(spark, f"serial int, pairs {FIELDS['pairs']}", *enumerate(pairs))
    assert to_multiset(
        pair_counts(aligned_df, "pairs").where("best").drop("best")
    ) == to_multiset([(1, 7, 2), (2, 7, 2), (5, 8, 501)])
    support_df = with_pair_support(
        aligned_df.withColumns({"n_best": lit(9), "row": lit(9)}), "pairs"
    )
    expected = [
        (0, 2, 4),
        (1, 2, 5),
        (2, 0, 0),
        (3, 0, 0),
        (4, 500, 500 * 501),
        (5, 1, 501 + 19),
    ]
    assert to_multiset(
        support_df.select("serial", "n_best", "count_sum")
    ) == to_multiset(expected)


@pytest.mark.parametrize("corpus", ["sample", "odd rows", "empty"])
def test_query_matches_reference_implementation(spark, data_root, tmp_path, corpus):
    sample = pd.read_parquet(data_root / "sf0.001" / "documents.parquet")
    edge_case_rows = [
        (index // 2 or None, text)
        for index, text in enumerate([*EDGE_CASE_TEXTS, prose(0, 50_000)])
    ]
    rows = {
        "sample": list(zip(sample.doc_id, sample.text, strict=True)),
        "odd rows": edge_case_rows,
        "empty": [],
    }[corpus]
    documents(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")

    tokenized_docs = [tokens(text) for _, text in rows]
    links = []
    max_counts = Counter()
    expected = []
    for tokens_a, tokens_b in tokenized_docs:
        b_id_by_end = {end: token_id for token_id, _, end in tokens_b}
        links.append(
            [
                (token_id, b_id_by_end[end])
                for token_id, _, end in tokens_a
                if end in b_id_by_end
            ]
        )
    counts = Counter(pair for pairs in links for pair in pairs)
    for (_, b_id), count in counts.items():
        max_counts[b_id] = max(max_counts[b_id], count)
    for (doc_id, _), (tokens_a, tokens_b), pairs in zip(
        rows, tokenized_docs, links, strict=True
    ):
        support = sum(counts[pair] == max_counts[pair[1]] for pair in pairs), sum(
            counts[pair] for pair in pairs
        )
        digest = (
            hashlib.sha256(notation(tokens_a, tokens_b).encode()).hexdigest()
            if tokens_a
            else ""
        )
        expected.append(
            (
                doc_id,
                len(tokens_a),
                len(tokens_b),
                len(groups(tokens_a, tokens_b)),
                len(pairs),
                *support,
                digest,
            )
        )
    assert to_multiset(
        queries.tokenizer_alignment(spark, str(tmp_path))
    ) == to_multiset(expected)
