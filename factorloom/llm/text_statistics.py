"""Language-agnostic text statistics for distinguishing prose from boilerplate, spam and noise."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from factorloom.llm.arrays import change_mask, runs
from factorloom.llm.frames import with_arrow_column
from factorloom.llm.texts import between, tokenize_whitespace

STATISTICS = (
    "words",
    "mean_word_length",
    "words_per_line",
    "short_word_share",
    "distinct_word_share",
    "top_word_share",
    "repeated_trigram_share",
    "repeated_line_share",
    "finished_line_share",
    "letter_share",
    "capital_share",
    "digit_share",
    "punctuation_share",
    "symbol_share",
)

_SHORT_WORD_LENGTH = 3
_HASH_BITS = 40


def with_statistics(df: DataFrame, text_col: str) -> DataFrame:
    """Add a ``statistics`` struct computed over each full text in ``text_col``.

    Lengths are in bytes. Ratios with a zero denominator are 0.
    """
    schema = f"struct<{', '.join(f'{name}: double' for name in STATISTICS)}>"
    return with_arrow_column(df, "statistics", schema, _compute_statistics, text_col)


def _compute_statistics(column: pa.Array) -> pa.Array:
    words = tokenize_whitespace(column)
    texts = words.texts
    data = words.texts.data
    text_ids = words.owners
    lines = texts.split(data != ord("\n"))

    def count_bytes(mask: np.ndarray) -> np.ndarray:
        return np.add.reduceat(mask, texts.bounds[:-1], dtype=np.int32)

    def sum_by(group_ids: np.ndarray, values: np.ndarray | None = None) -> np.ndarray:
        return np.bincount(group_ids, values, len(texts))

    def ratio(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
        return numerator / np.maximum(denominator, 1)

    word_bytes = sum_by(text_ids, words.lengths)
    letters = count_bytes(between(data | 0x20, "a", "z") | (data >= 0x80))
    digits = count_bytes(between(data, "0", "9"))
    punctuation = count_bytes((data == ord(".")) | (data == ord(",")))
    word_text_ids, frequencies = _count_hashes_per_text(text_ids, words.hashes)
    top_word_count = np.zeros(len(texts), np.int64)
    np.maximum.at(top_word_count, word_text_ids, frequencies)
    ngram_text_ids, ngram_counts = _count_hashes_per_text(*words.shingles(3))
    line_text_ids, line_counts = _count_hashes_per_text(lines.owners, lines.hashes)
    has_end_punctuation = np.isin(data[lines.starts + lines.lengths - 1], list(b'.!?"'))

    values = {
        "words": words.counts.astype(float),
        "mean_word_length": ratio(word_bytes, words.counts),
        "words_per_line": ratio(words.counts, lines.counts),
        "short_word_share": ratio(
            sum_by(text_ids[words.lengths <= _SHORT_WORD_LENGTH]), words.counts
        ),
        "distinct_word_share": ratio(sum_by(word_text_ids), words.counts),
        "top_word_share": ratio(top_word_count, words.counts),
        "repeated_trigram_share": ratio(
            sum_by(ngram_text_ids, ngram_counts - 1),
            sum_by(ngram_text_ids, ngram_counts),
        ),
        "repeated_line_share": ratio(
            sum_by(line_text_ids, line_counts - 1), lines.counts
        ),
        "finished_line_share": ratio(
            sum_by(lines.owners[has_end_punctuation]), lines.counts
        ),
        "letter_share": ratio(letters, word_bytes),
        "capital_share": ratio(count_bytes(between(data, "A", "Z")), letters),
        "digit_share": ratio(digits, word_bytes),
        "punctuation_share": ratio(punctuation, word_bytes),
        "symbol_share": ratio(word_bytes - letters - digits - punctuation, word_bytes),
    }
    return pa.StructArray.from_arrays([values[name] for name in STATISTICS], STATISTICS)


def _count_hashes_per_text(
    text_ids: np.ndarray, hashes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and occurrence count of each distinct (text, hash) pair."""
    keys = np.sort(
        text_ids.astype(np.uint64) << _HASH_BITS | hashes >> (64 - _HASH_BITS)
    )
    starts, counts = runs(change_mask(keys))
    return (keys[starts] >> _HASH_BITS).astype(np.int64), counts
