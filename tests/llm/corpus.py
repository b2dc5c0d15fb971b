"""Synthetic test documents and pure-Python reference implementations."""

import random
import re
import string
from collections import Counter
from collections.abc import Iterable, Sequence
from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.tables import table

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
# Column names that collide with the operators' intermediate and output columns.
CONFLICTING_COLUMNS = "row doc variant size data digest score label spans root node block ticket weight host copies".split()

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def prose(seed: int, words: int) -> str:
    """Generate random text that shares no long substrings with text from other seeds."""
    rng = random.Random(seed)
    syllables = "ka ro mi zu len tä vé ño sha pri gon dax".split()
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(words)
    )


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a DataFrame from ``(doc_id, text)`` or ``(doc_id, text, source)`` rows, adding conflicting columns."""
    records = [
        (doc_id, text, "xx", *(source or ["web"]), None if text is None else len(text))
        for doc_id, text, *source in rows
    ]
    return with_conflicting_columns(table(spark, DOCUMENT_SCHEMA, *records))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.coalesce(2).withColumns(
        {name: lit("clash") for name in CONFLICTING_COLUMNS}
    )


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def find_repeated_spans(
    texts: Sequence[str | None], window: int
) -> list[list[tuple[int, int]]]:
    """Return the maximal byte ranges covered by repeated windows in each text."""
    encoded = [(text or "").encode() for text in texts]
    counts = Counter(
        data[start : start + window]
        for data in encoded
        for start in range(len(data) - window + 1)
    )
    result = []
    for data in encoded:
        spans = []
        for start in range(len(data) - window + 1):
            if counts[data[start : start + window]] > 1:
                spans.append(
                    (
                        spans.pop()[0] if spans and start <= spans[-1][1] else start,
                        start + window,
                    )
                )
        result.append(spans)
    return result


def gaps(text: str | None, spans: Sequence[tuple[int, int]]) -> list[bytes]:
    data = (text or "").encode()
    offsets = [0, *(offset for span in spans for offset in span), len(data)]
    return [
        data[start:end] for start, end in zip(offsets[::2], offsets[1::2], strict=True)
    ]


def shingle_set(text: str | None, width: int) -> frozenset:
    words = words_of(text and text.translate(_LOWER))
    return frozenset(
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, bool(words)))
    )


def find_jaccard_pairs(
    sets: Sequence[frozenset], threshold_pct: int
) -> list[tuple[int, int]]:
    def is_similar(left: frozenset, right: frozenset) -> bool:
        overlap = len(left & right)
        return overlap > 0 and 100 * overlap >= threshold_pct * (
            len(left) + len(right) - overlap
        )

    return [
        (i, j)
        for i, j in combinations(range(len(sets)), 2)
        if is_similar(sets[i], sets[j])
    ]


def min_component_ids(
    ids: Sequence[int | None], edges: Iterable[tuple[int, int]]
) -> list[int | None]:
    """Return the minimum ID in each row's connected component."""
    components = [{row} for row in range(len(ids))]
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            for row in merged:
                components[row] = merged
    return [
        min((ids[row] for row in component if ids[row] is not None), default=None)
        for component in components
    ]


def edit_distance(
    pattern: Sequence, text: Sequence, anywhere: bool = False, swaps: bool = False
) -> int:
    """Return the Levenshtein distance from ``pattern`` to ``text``, or to its closest substring if ``anywhere``."""
    rows = [[0 if anywhere else column for column in range(len(text) + 1)]]
    for i, pattern_token in enumerate(pattern, 1):
        row = [i]
        for j, text_token in enumerate(text, 1):
            row.append(
                min(
                    rows[-1][j] + 1,
                    row[-1] + 1,
                    rows[-1][j - 1] + (pattern_token != text_token),
                )
            )
            if (
                swaps
                and i > 1
                and j > 1
                and (pattern_token, pattern[i - 2]) == (text[j - 2], text_token)
            ):
                row[-1] = min(row[-1], rows[-2][j - 2] + 1)
        rows.append(row)
    return min(rows[-1]) if anywhere else rows[-1][-1]


def to_multiset(rows: DataFrame | Iterable) -> Counter:
    """Convert rows to a multiset for order-independent comparison."""
    return Counter(map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows))


def get_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
