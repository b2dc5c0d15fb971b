"""An exact self-join of documents on the Jaccard similarity of their word n-grams.

Prefix trees verify every candidate pair. The preceding steps only co-locate candidates in one task, and
none of them can drop a match:

1. Documents with identical shingle sets are collapsed into one representative.
2. A set is pruned if too many of its shingles are unique to it for any other set to reach the threshold.
   Counting a fixed fraction of the hash space is enough to prune most documents.
3. The remaining sets order all their shingles by ascending document frequency. Similar sets share a shingle in
   their prefixes, and each prefix shingle assigns its set to the block keyed by the minimum id containing it. Near
   duplicates thus land in a few blocks regardless of length, while common phrases sort last and create none.
4. A block too large for one task is split into tiles. Each tile is self-joined first, which connects a large cluster
   of near duplicates in linear time. Only sets still disconnected from the rest are compared against all tiles.

Shingles are compared by 64-bit hashes.
"""

from collections.abc import Callable
from dataclasses import dataclass
from fractions import Fraction
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, explode, expr, lit, pmod

from factorloom.llm.arrays import change_mask, mix64
from factorloom.llm.frames import (
    NULL_ID_SENTINEL,
    ROW_KEY,
    map_each_group,
    pack_rows,
    row_key,
    save,
    split_by_keys,
    union,
    with_arrow_column,
)
from factorloom.llm.prefix_tree import find_similar_sets
from factorloom.llm.texts import tokenize_whitespace
from factorloom.operators.components import find_component_roots
from factorloom.operators.ranking import first_per_key
from factorloom.operators.tiles import (
    split_tile_pair,
    connected_components_by_group,
    replicate_to_tile_pairs,
)
from factorloom.scratch import scratch_scope

_PROFILE_TYPE = "struct<size: long, digest: binary, shingles: array<long>>"
_NODE_EXPR = "struct(doc, variant)"
_EDGES_SCHEMA = (
    "node struct<doc: long, variant: long>, root struct<doc: long, variant: long>"
)
# Extra fraction of the hash space counted in step 2, on top of the fraction of shingles a match may be missing.
_PREFILTER_MARGIN = 0.15
# The counts in steps 2 and 3 are the largest shuffles. They run in passes, each freeing its disk space before the next.
_NUM_PASSES = 2


@dataclass(frozen=True)
class JaccardJoin:
    """Links documents whose sets of ``width``-word shingles have a Jaccard similarity of at least ``threshold``.

    Text is split on ASCII whitespace, with A-Z lowercased. A text with fewer than ``width`` words forms a single
    shingle. A NULL or blank text has no shingles and no links. Rows are counted separately regardless of
    their ids, NULL ids sort last, and other columns are ignored. Empty input returns no rows.
    Each worker needs memory of roughly twenty times the size of the longest text.

    A tile holds about ``tile_sets`` sets or ``tile_shingles`` shingles; neither affects the result.
    """

    width: int = 5
    threshold: float = 0.8
    tile_sets: int = 512
    tile_shingles: int = 2**19

    def __post_init__(self) -> None:
        if self.width < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "Shingles need at least one word, and the threshold must lie in (0, 1]"
            )

    def components(self, docs: DataFrame) -> DataFrame:
        """Return each row's ``doc_id``, ``n_shingles`` and ``component_id`` (its connected component's minimum id)."""
        component = f"nullif(root.doc, {NULL_ID_SENTINEL}) AS component_id"
        return self._rooted(docs).selectExpr("doc_id", "size AS n_shingles", component)

    def deduplicate(self, docs: DataFrame) -> DataFrame:
        """Deduplicate ``docs``, keeping one row per component: the one with the minimum id."""
        key_counts = (
            self._rooted(docs)
            .groupBy(*ROW_KEY, expr(f"root != {_NODE_EXPR} AS goes"))
            .count()
        )
        duplicates = save(key_counts.filter("goes OR count > 1"))
        candidates, unique = split_by_keys(pack_rows(docs), duplicates)
        deduplicated = first_per_key(
            candidates.join(duplicates.filter("goes"), ROW_KEY, "left_anti"),
            ROW_KEY,
            ["doc"],
        )
        return deduplicated.unionByName(unique).select("row.*")

    def pairs(self, docs: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return the links between distinct sets as ``(left_id, right_id)``, and each row's ``(doc_id, set_id)``.

        A set is identified by the minimum id among its documents. Unlike ``components``, this takes time and
        space quadratic in the size of a near-duplicate cluster.
        """
        with scratch_scope() as keep:
            sets, candidates = self._screened(docs)
            cells = replicate_to_tile_pairs(
                self._blocks(candidates).withColumn("settled", lit(False)), ["block"]
            )
            links = self._join(candidates, cells, every_pair=True)
            ordered = links.selectExpr(
                "least(node, root).doc AS left_id",
                "greatest(node, root).doc AS right_id",
            )
            return keep(ordered.distinct()), keep(
                sets.selectExpr(
                    "doc_id", f"nullif(node.doc, {NULL_ID_SENTINEL}) AS set_id"
                )
            )

    @property
    def _ratio(self) -> Fraction:
        return Fraction(self.threshold).limit_denominator(10**6)

    def _enough(self, overlap: str) -> str:
        """Build a SQL predicate for whether a set sharing ``overlap`` of ``size`` shingles can reach the threshold."""
        return (
            f"({overlap}) * {self._ratio.denominator} >= size * {self._ratio.numerator}"
        )

    def _rooted(self, docs: DataFrame) -> DataFrame:
        """Return each row's ``doc_id``, key and ``size``, with the minimum key of its component as ``root``."""
        with scratch_scope() as keep:
            sets, candidates = self._screened(docs)
            roots = connected_components_by_group(
                self._blocks(candidates), ["block"], partial(self._join, candidates)
            )
            with_roots = sets.join(roots, "node", "left")
            return keep(
                with_roots.selectExpr(
                    "doc_id", *ROW_KEY, "size", "coalesce(root, node) AS root"
                )
            )

    def _screened(self, docs: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return each row with its set's representative ``node``, and the full profiles of the candidate nodes."""
        share = 1 - self.threshold + _PREFILTER_MARGIN
        with scratch_scope() as keep:
            profiles = save(
                self._profiles(docs.select("doc_id", *row_key(), "text"), share).drop(
                    "text"
                )
            )
            canonical = save(
                profiles.filter("size > 0")
                .groupBy("digest")
                .agg(expr(f"min({_NODE_EXPR}) AS first"))
            )
            sets = profiles.join(canonical, "digest", "left")
            sets = keep(
                sets.selectExpr(
                    "doc_id", *ROW_KEY, "size", f"coalesce(first, {_NODE_EXPR}) AS node"
                )
            )
            unique = (
                _aggregate_in_passes(profiles, _count_unique_shingles)
                .groupBy(*ROW_KEY)
                .agg(F.sum("count").alias("own"))
            )
            nodes = sets.filter(f"size > 0 AND node = {_NODE_EXPR}").join(
                unique, ROW_KEY, "left"
            )
            candidates = keep(
                nodes.filter(self._enough("size - coalesce(own, 0)")).select(*ROW_KEY)
            )
        texts, _ = split_by_keys(docs.select(*row_key(), "text"), candidates)
        return sets, save(
            self._profiles(
                first_per_key(texts.join(candidates, ROW_KEY), ROW_KEY, ["doc"]),
                share=1,
            )
        )

    def _profiles(self, df: DataFrame, share: float) -> DataFrame:
        """Add each shingle set's ``size`` and ``digest``, and its ``shingles`` within a ``share`` of the hash space."""
        profiled = with_arrow_column(
            df,
            "profile",
            _PROFILE_TYPE,
            partial(_build_profiles, self.width, share),
            "text",
        )
        return profiled.select(*df.columns, "profile.*")

    def _blocks(self, profiles: DataFrame) -> DataFrame:
        """Return one row per ``node`` and assigned ``block``, with the node's ``load`` measured in tiles."""
        suffix_size = "sum(count) OVER (PARTITION BY doc, variant ORDER BY holders DESC, block DESC) AS onward"
        prefixes = (
            _aggregate_in_passes(profiles, _count_shared_shingles)
            .selectExpr("*", suffix_size)
            .filter(self._enough("onward"))
        )
        load = f"greatest(1 / {self.tile_sets}, size / {self.tile_shingles}) AS load"
        return save(
            prefixes.selectExpr(f"{_NODE_EXPR} AS node", "block", load).distinct()
        )

    def _join(
        self, texts: DataFrame, cells: DataFrame, every_pair: bool = False
    ) -> DataFrame:
        """Return the edges in each cell: all of them if ``every_pair``, otherwise just enough for connectivity."""
        # Shuffle the text rather than its shingle hashes, which take twice the space.
        rows = texts.selectExpr(f"{_NODE_EXPR} AS node", "text").join(cells, "node")
        join_cell = partial(_join_cell, self.width, self._ratio, every_pair)
        return save(
            map_each_group(rows, ["block", "low", "high"], join_cell, _EDGES_SCHEMA)
        )


def _aggregate_in_passes(
    profiles: DataFrame, aggregate: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Explode to one row per set and ``shingle``, then apply ``aggregate`` to one hash partition at a time."""
    exploded = profiles.select(*ROW_KEY, "size", explode("shingles").alias("shingle"))
    return union(
        save(aggregate(exploded.filter(pmod("shingle", _NUM_PASSES) == i)))
        for i in range(_NUM_PASSES)
    )


def _count_unique_shingles(held: DataFrame) -> DataFrame:
    """Count each set's shingles that appear in no other set."""
    doc_freqs = held.groupBy("shingle").agg(
        count("*").alias("holders"), *(F.min(key).alias(key) for key in ROW_KEY)
    )
    return doc_freqs.filter("holders = 1").groupBy(*ROW_KEY).count()


def _count_shared_shingles(held: DataFrame) -> DataFrame:
    """Count each set's shared shingles, grouped by document frequency (``holders``) and ``block``."""
    doc_freqs = held.groupBy("shingle").agg(
        count("*").alias("holders"), F.min("doc").alias("block")
    )
    shared = held.join(save(doc_freqs.filter("holders > 1")), "shingle")
    return shared.groupBy(*ROW_KEY, "size", "holders", "block").count()


def shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct shingle hashes in one flat array, and the offsets that delimit the texts."""
    text_indices, shingles = tokenize_whitespace(pc.ascii_lower(texts)).shingles(width)
    text_range = np.arange(len(texts) + 1)
    for start, end in pairwise(np.searchsorted(text_indices, text_range).tolist()):
        shingles[start:end].sort()
    distinct = change_mask(shingles) | change_mask(text_indices)
    return shingles[distinct], np.searchsorted(text_indices[distinct], text_range)


def _build_profiles(width: int, share: float, texts: pa.Array) -> pa.Array:
    shingles, offsets = shingle_sets(texts, width)
    sums = [
        np.diff(np.insert(np.cumsum(values), 0, 0)[offsets])
        for values in (shingles, mix64(shingles))
    ]
    digests = pa.Array.from_buffers(
        pa.binary(16), len(texts), [None, pa.py_buffer(np.column_stack(sums))]
    )
    sample = np.flatnonzero(shingles <= np.uint64(min(int(share * 2**64), 2**64 - 1)))
    lists = pa.ListArray.from_arrays(
        np.searchsorted(sample, offsets).astype(np.int32),
        shingles[sample].view(np.int64),
    )
    fields = {
        "size": np.diff(offsets),
        "digest": digests.cast(pa.binary()),
        "shingles": lists,
    }
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def _join_cell(
    width: int, threshold: Fraction, every_pair: bool, cell: pa.RecordBatch
) -> pa.RecordBatch:
    shingles, offsets = shingle_sets(cell["text"], width)
    left, right = find_similar_sets(
        np.split(shingles, offsets[1:-1]), *split_tile_pair(cell), threshold
    )
    if not every_pair:
        roots = find_component_roots(len(cell), left, right)
        left = np.flatnonzero(roots != np.arange(len(cell)))
        right = roots[left]
    return pa.record_batch(
        {"node": cell["node"].take(left), "root": cell["node"].take(right)}
    )
