"""Align two tokenizations of the same texts, and learn a token id mapping from a corpus.

Both tokenizations cover the same bytes. Their tokens are sorted together by start offset, and a group ends
wherever the next start reaches the running maximum of the end offsets, i.e. at a shared token boundary. Within a
group, each subsequent token overlaps the latest token of the other side, so there are fewer overlaps than tokens.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property, partial
from typing import Literal

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, inline, monotonically_increasing_id, struct

from factorloom.llm.arrays import (
    counts_to_offsets,
    map_text_slices,
    build_list_array,
    build_struct_lists,
    build_string_array,
)
from factorloom.llm.frames import valid_utf8_text, save, with_arrow_column
from factorloom.llm.long_texts import (
    CHUNK_BYTES,
    map_text_chunks,
    one_list,
    apply_chunk_offsets,
)
from factorloom.llm.vocabularies import Vocabulary
from factorloom.operators.groups import GROUP_ROWS, join_group_stats

FIELDS = {
    "n_a": "long",
    "n_b": "long",
    "n_groups": "long",
    "n_links": "long",
    "groups": "array<struct<start: int, end: int, a_ids: array<int>, b_ids: array<int>>>",
    "links": "array<struct<a: int, b: int>>",
    "pairs": "array<struct<a_id: int, b_id: int, uses: int>>",
    "notation": "string",
}
# The boundaries that two overlapping tokens must share to be linked, per link rule.
_SHARED_BOUNDARIES = {
    "overlap": (),
    "start": ("starts",),
    "end": ("ends",),
    "exact": ("starts", "ends"),
}
# Separator before a token in the notation: first in a text, first on a group's A side, first on its B side, any other.
_SEPARATORS = ("", ";", "|", ",")


@dataclass(frozen=True)
class TokenAlignment:
    """Aligns the tokens of ``a`` with those of ``b``. Both must decode to ``prefix`` followed by the text.

    Two tokens are linked if their bytes ``overlap``. Stricter ``link`` rules also require the same ``start``,
    the same ``end``, or an ``exact`` span match. If both vocabularies are ``divisible``, long texts are
    aligned in chunks of about ``part_bytes``, which bounds memory usage without affecting the result.
    """

    a: Vocabulary
    b: Vocabulary
    link: Literal["overlap", "start", "end", "exact"] = "overlap"
    prefix: str = " "
    part_bytes: int = CHUNK_BYTES

    def __post_init__(self) -> None:
        if self.link not in _SHARED_BOUNDARIES:
            raise ValueError(
                f"Expected a link rule among {', '.join(_SHARED_BOUNDARIES)}, but got {self.link}"
            )

    def align(
        self, docs: DataFrame, fields: Sequence[str] = tuple(FIELDS)
    ) -> DataFrame:
        """Add or replace the ``alignment`` struct column, containing the requested ``fields``.

        - ``n_a``, ``n_b``, ``n_groups`` and ``n_links`` count tokens, groups and links.
        - ``groups`` holds each group's token ids and its byte range in the prefixed text.
        - ``links`` holds the zero-based positions of each link's tokens in their sequences.
        - ``pairs`` holds each distinct pair of linked ids, with its count in the text as ``uses``.
        - ``notation`` serializes the groups as ``a1,a2|b1;a3|b2,b3``.

        A text has no tokens if it is NULL or empty, or if either tokenizer fails to round-trip its bytes. Malformed
        UTF-8 is first replaced with U+FFFD. Rows are aligned independently regardless of id, other columns are
        unchanged, and empty input returns no rows. In addition to a text and its result, a worker needs memory on
        the order of 100 times the largest chunk. A text without spaces is a single chunk.
        """
        schema = f"struct<{', '.join(f'{name}: {FIELDS[name]}' for name in fields)}>"
        return with_arrow_column(
            docs,
            "alignment",
            schema,
            partial(self.of_texts, fields=list(fields)),
            valid_utf8_text(),
        )

    def of_texts(
        self, texts: pa.Array, fields: Sequence[str] = tuple(FIELDS)
    ) -> pa.StructArray:
        """Compute the ``alignment`` struct for one Arrow batch. See ``align``."""
        align_batch = partial(
            self._aligned, list(dict.fromkeys([*fields, "n_a", "n_b"]))
        )
        if self.prefix == " " and self.a.divisible and self.b.divisible:
            aligned = map_text_chunks(
                align_batch, _merge_chunk_alignments, texts, self.part_bytes
            )
        else:
            aligned = map_text_slices(align_batch, texts)
        return pa.StructArray.from_arrays(
            [aligned.field(name) for name in fields], fields
        )

    def _aligned(self, fields: list[str], texts: pa.Array) -> pa.StructArray:
        texts = texts.cast(pa.string()).fill_null("")
        expected = pc.binary_join_element_wise(self.prefix, texts, "").cast(pa.binary())
        encodings = [
            (vocabulary.ids(texts), vocabulary.token_bytes)
            for vocabulary in (self.a, self.b)
        ]
        is_valid = pc.not_equal(texts, "")
        for ids, token_bytes in encodings:
            decoded = _concat_strings(
                token_bytes.take(ids.values), ids.offsets.to_numpy()
            ).cast(pa.binary())
            is_valid = pc.and_(is_valid, pc.equal(decoded, expected))
        batch = _BatchAlignment(
            *(_Tokens.of(ids, token_bytes, is_valid) for ids, token_bytes in encodings),
            self.link,
        )
        return pa.StructArray.from_arrays(
            [getattr(batch, name) for name in fields], fields
        )


def pair_counts(aligned: DataFrame, pairs_col: str = "alignment.pairs") -> DataFrame:
    """Count ``n_links`` per (``a_id``, ``b_id``) across all rows, and flag each B id's most frequent pair as ``best``.

    All tied pairs are flagged. Pairs per B id are bounded by A's vocabulary size, and counts are partially
    aggregated before the shuffle.
    """
    counts = (
        aligned.select(inline(pairs_col))
        .groupBy("a_id", "b_id")
        .agg(F.sum("uses").alias("n_links"))
    )
    return counts.selectExpr(
        "*", "n_links = max(n_links) OVER (PARTITION BY b_id) AS best"
    )


def with_pair_support(
    aligned: DataFrame, pairs_col: str = "alignment.pairs"
) -> DataFrame:
    """Add or replace the ``n_best`` and ``count_sum`` columns.

    ``n_best`` counts a row's links that are best pairs, and ``count_sum`` sums the corpus-wide pair counts of all
    its links. Rows whose alignment is typical of the corpus have a high fraction of best links. Duplicate rows
    count separately, and rows without links get zeros. ``aligned`` is computed once and materialized.
    """
    rows = save(
        aligned.select(
            monotonically_increasing_id().alias("serial"), struct("*").alias("row")
        )
    )
    counts = pair_counts(rows, f"row.{pairs_col}").withColumn(
        GROUP_ROWS, col("n_links")
    )
    with_counts = join_group_stats(
        rows.select("serial", inline(f"row.{pairs_col}")), counts, ["a_id", "b_id"]
    )
    sums = with_counts.groupBy("serial").agg(
        expr("sum(if(best, uses, 0)) AS n_best"),
        expr("sum(uses * n_links) AS count_sum"),
    )
    support_cols = ["n_best", "count_sum"]
    other_cols = [
        col("row")[name].alias(name)
        for name in aligned.columns
        if name.lower() not in support_cols
    ]
    return (
        rows.join(sums, "serial", "left")
        .fillna(0, support_cols)
        .select(*other_cols, *support_cols)
    )


def _merge_chunk_alignments(
    parts: pa.StructArray, offsets: np.ndarray
) -> pa.StructArray:
    """Merge the chunk alignments of one text. If any chunk has no tokens, the merged alignment is empty."""
    if not parts.field("n_a").to_numpy().all():
        parts, offsets = parts[:0], offsets[:0]
    a_offsets, b_offsets = (
        counts_to_offsets(parts.field(name).to_numpy())[:-1] for name in ("n_a", "n_b")
    )
    shifts = {"start": offsets, "end": offsets, "a": a_offsets, "b": b_offsets}

    def merge_field(name: str) -> pa.Array:
        field = parts.field(name)
        if FIELDS[name] == "long":
            return pa.array([field.to_numpy().sum()])
        if name == "notation":
            return pc.binary_join(one_list(field), ";")
        items = dict(
            zip(field.type.value_type.names, field.flatten().flatten(), strict=True)
        )
        if name == "pairs":
            sums = (
                pa.table(items)
                .group_by(["a_id", "b_id"], use_threads=False)
                .aggregate([("uses", "sum")])
            )
            sums = sums.rename_columns({"uses_sum": "uses"}).sort_by(
                [("a_id", "ascending"), ("b_id", "ascending")]
            )
            items = {key: sums[key].to_numpy().astype(np.int32) for key in items}
        items |= {
            key: apply_chunk_offsets(items[key], field, shifts[key])
            for key in items.keys() & shifts
        }
        return one_list(pa.record_batch(items).to_struct_array())

    return pa.StructArray.from_arrays(
        list(map(merge_field, parts.type.names)), parts.type.names
    )


@dataclass(frozen=True)
class _Tokens:
    """One tokenization of a batch. Text ``i`` starts at token ``bounds[i]``; byte offsets are relative to the batch."""

    ids: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(
        cls, encoded: pa.ListArray, token_bytes: pa.Array, is_valid: pa.BooleanArray
    ) -> "_Tokens":
        ids = encoded.filter(is_valid).flatten().to_numpy()
        offsets = counts_to_offsets(
            pc.binary_length(token_bytes).to_numpy()[ids]
        ).astype(np.int32)
        counts = pc.if_else(is_valid, pc.list_value_length(encoded), 0).to_numpy()
        return cls(ids, offsets[:-1], offsets[1:], counts_to_offsets(counts))


class _BatchAlignment:
    """The groups and links of a batch, with a property for each of the ``FIELDS``."""

    def __init__(self, a: _Tokens, b: _Tokens, link: str):
        self._a, self._b, self._link = a, b, link
        starts = np.concatenate((a.starts, b.starts))
        ends = np.concatenate((a.ends, b.ends))
        from_b = np.repeat([False, True], [len(a.ids), len(b.ids)])
        order = np.lexsort((from_b, starts))
        is_group_start = np.ones(len(order), bool)
        is_group_start[1:] = starts[order[1:]] >= np.maximum.accumulate(
            ends[order[:-1]]
        )

        latest_b = np.cumsum(from_b[order], dtype=np.int32) - 1
        latest_a = np.arange(len(order), dtype=np.int32) - latest_b - 1
        self._overlaps = latest_a[~is_group_start], latest_b[~is_group_start]
        self._first_a = latest_a[is_group_start]
        self._first_b = latest_b[is_group_start] + 1
        self._bounds = np.searchsorted(self._first_a, a.bounds)
        self.n_a, self.n_b, self.n_groups = map(
            np.diff, (a.bounds, b.bounds, self._bounds)
        )

    @property
    def groups(self) -> pa.ListArray:
        a, b = self._a, self._b
        a_bounds = np.append(self._first_a, len(a.ids))
        b_bounds = np.append(self._first_b, len(b.ids))
        text_offsets = a.starts[np.repeat(a.bounds[:-1], self.n_groups)]
        spans = (
            a.starts[self._first_a] - text_offsets,
            a.ends[a_bounds[1:] - 1] - text_offsets,
        )
        fields = [
            *spans,
            build_list_array(a.ids, a_bounds),
            build_list_array(b.ids, b_bounds),
        ]
        return build_list_array(
            pa.StructArray.from_arrays(fields, ["start", "end", "a_ids", "b_ids"]),
            self._bounds,
        )

    @cached_property
    def _linked(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The A and B token indices of each link, and the offset of each text's first link."""
        left, right = self._overlaps
        for boundary in _SHARED_BOUNDARIES[self._link]:
            is_shared = (
                getattr(self._a, boundary)[left] == getattr(self._b, boundary)[right]
            )
            left, right = left[is_shared], right[is_shared]
        return left, right, np.searchsorted(left, self._a.bounds)

    @property
    def n_links(self) -> np.ndarray:
        return np.diff(self._linked[2])

    @property
    def pairs(self) -> pa.ListArray:
        left, right, _ = self._linked
        links = (
            np.repeat(np.arange(len(self.n_a)), self.n_links),
            self._a.ids[left],
            self._b.ids[right],
        )
        shape = [int(field.max(initial=0)) + 1 for field in links]
        keys, counts = np.unique(np.ravel_multi_index(links, shape), return_counts=True)
        text_ids, a_ids, b_ids, counts = (
            field.astype(np.int32) for field in (*np.unravel_index(keys, shape), counts)
        )
        return build_struct_lists(
            text_ids, len(self.n_a), {"a_id": a_ids, "b_id": b_ids, "uses": counts}
        )

    @property
    def links(self) -> pa.ListArray:
        left, right, bounds = self._linked
        text_starts = (
            np.repeat(side.bounds[:-1].astype(np.int32), np.diff(bounds))
            for side in (self._a, self._b)
        )
        positions = [
            tokens - start
            for tokens, start in zip((left, right), text_starts, strict=True)
        ]
        return build_list_array(
            pa.StructArray.from_arrays(positions, ["a", "b"]), bounds
        )

    @property
    def notation(self) -> pa.StringArray:
        a = self._a
        b = self._b
        n_separators = len(_SEPARATORS)
        a_codes = a.ids * n_separators + _SEPARATORS.index(",")
        b_codes = b.ids * n_separators + _SEPARATORS.index(",")
        text_starts = a.bounds[:-1][self.n_a > 0]
        b_codes[self._first_b] = b.ids[
            self._first_b
        ] * n_separators + _SEPARATORS.index("|")
        a_codes[self._first_a] = a.ids[
            self._first_a
        ] * n_separators + _SEPARATORS.index(";")
        a_codes[text_starts] = a.ids[text_starts] * n_separators + _SEPARATORS.index("")

        sizes = np.column_stack(
            (
                np.diff(self._first_a, append=len(a.ids)),
                np.diff(self._first_b, append=len(b.ids)),
            )
        )
        from_b = np.repeat(np.tile([False, True], len(sizes)), sizes.ravel())
        codes = np.empty(len(from_b), np.int32)
        codes[~from_b], codes[from_b] = a_codes, b_codes
        return _concat_strings(
            _format_id_codes(codes.max(initial=0) + 1).take(codes), a.bounds + b.bounds
        )


def _format_id_codes(n_codes: int) -> pa.StringArray:
    """Build a lookup table from each code below ``n_codes`` to its separator and token id as a string."""
    ids, separator_ids = np.divmod(np.arange(n_codes), len(_SEPARATORS))
    return pc.binary_join_element_wise(
        pa.array(_SEPARATORS).take(separator_ids), pa.array(ids).cast(pa.string()), ""
    )


def _concat_strings(parts: pa.Array, bounds: np.ndarray) -> pa.StringArray:
    """Concatenate the parts between consecutive bounds, relying on them being contiguous in their buffer."""
    offsets = counts_to_offsets(pc.binary_length(parts).to_numpy())
    return build_string_array(
        np.frombuffer(parts.buffers()[2] or b"", np.uint8), offsets[bounds]
    )
