"""Context scoring that distinguishes direct use of an offensive word from a quotation or mention."""

import numpy as np
import pyarrow as pa

from factorloom.llm.texts import Words, tokenize_alphanumeric

# Straight, curly, low and angle double quotation marks.
QUOTATION_MARKS = '"“”„«»'
# Cue words for reported speech or discussion of a word, in English, German, French and Spanish.
REPORTING_WORDS = """said says wrote writes called quote quoted word words term insult slur
    sagte schrieb nannte zitat wort beleidigung  déclaré écrit traité citation mot insulte
    dijo escribió llamó cita palabra insulto"""
# Second-person cue words, in the same languages.
ADDRESSING_WORDS = "you your yours yourself  bist dich dir dein deine  toi vous votre  eres usted ustedes"

WINDOW_WORDS = 5
QUOTED, REPORTED, ADDRESSED = 0.1, 0.3, 1.5


def context_scores(words: Words, hit_indices: np.ndarray) -> np.ndarray:
    """Return a context multiplier for the abuse weight of each hit, where 1 means no adjustment.

    A hit is heavily downweighted inside a quotation and moderately downweighted near a reporting word. Outside
    quotations, a nearby second-person word increases the weight and overrides any reporting word.
    """
    text_indices = np.searchsorted(words.bounds, hit_indices, "right") - 1
    window_indices = hit_indices[:, None] + np.arange(-WINDOW_WORDS, WINDOW_WORDS + 1)
    window = words.hashes[
        np.clip(
            window_indices,
            words.bounds[text_indices, None],
            words.bounds[text_indices + 1, None] - 1,
        )
    ]

    def is_near(cues: str) -> np.ndarray:
        return np.isin(window, tokenize_alphanumeric(pa.array([cues])).hashes).any(
            axis=1
        )

    reporting_factor = np.where(is_near(REPORTING_WORDS), REPORTED, 1.0)
    return np.select(
        [_is_quoted(words, hit_indices), is_near(ADDRESSING_WORDS)],
        [QUOTED * reporting_factor, ADDRESSED],
        reporting_factor,
    )


def _is_quoted(words: Words, hit_indices: np.ndarray) -> np.ndarray:
    """Return whether each hit is between paired quotation marks on its line, or on a line starting with ``>``."""
    data = words.texts.data
    padded = words.texts.padded
    hit_offsets = words.starts[hit_indices]
    quote_offsets = []
    for mark in map(str.encode, QUOTATION_MARKS):
        candidates = np.flatnonzero(data == mark[0])
        for offset in range(1, len(mark)):
            candidates = candidates[padded[candidates + offset] == mark[offset]]
        quote_offsets.append(candidates)
    newlines = np.append(-1, np.flatnonzero(data == ord("\n")))
    lines = np.searchsorted(newlines, hit_offsets)
    sorted_quotes = np.sort(np.concatenate(quote_offsets))
    start_rank, hit_rank, end_rank = np.searchsorted(
        sorted_quotes, [newlines[lines - 1], hit_offsets, newlines[lines]]
    )
    return ((hit_rank - start_rank) % 2 == 1) & (end_rank > hit_rank) | (
        data[newlines[lines - 1] + 1] == ord(">")
    )
