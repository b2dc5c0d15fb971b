"""Mix sources according to target weights, with a cap on the number of epochs per source.

This module uses only the DataFrame API. It handles any number of sources and heavy skew between them, because
documents are only aggregated per source and the per-source plan is joined back onto them.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    count,
    create_map,
    expr,
    isnull,
    least,
    lit,
    regexp_count,
    shiftright,
    struct,
    try_element_at,
    when,
    xxhash64,
)

from factorloom.llm.frames import WORD_PATTERN, save
from factorloom.operators.groups import (
    GROUP_ROWS,
    Groups,
    join_group_stats,
    join_null_safe,
    max_group_rows,
)
from factorloom.operators.ranking import with_row_number

# Adds a ``weight`` column to a DataFrame with one row per ``source``.
WeightFunction = Callable[[DataFrame], DataFrame]

# Each pass narrows the search for a source's cutoff hash by this many bits.
_RANGE_BITS = 8


def named_weights(
    weights: Mapping[str | None, float], default: float = 0.0
) -> WeightFunction:
    """Assign weights by source name. The ``None`` key applies to documents with a NULL source."""
    map_args = [
        lit(item)
        for name, weight in weights.items()
        if name is not None
        for item in (name, float(weight))
    ]
    lookup = try_element_at(
        create_map(*map_args).cast("map<string, double>"), col("source")
    )
    weight = when(isnull("source"), float(weights.get(None, default))).otherwise(
        coalesce(lookup, lit(default))
    )
    return lambda sources: sources.withColumn("weight", weight)


def cyclic_weights(weights: Sequence[float]) -> WeightFunction:
    """Assign weights round-robin to the sources in code point order, with NULL last."""

    def assign_weights(sources: DataFrame) -> DataFrame:
        single_group = sources.withColumn("corpus", lit(0))
        ranked = with_row_number(
            single_group,
            Groups.measure(single_group, "corpus"),
            [asc_nulls_last("source")],
            "place",
        )
        index = ((col("place") - 1) % len(weights)).cast("int")
        return ranked.withColumn(
            "weight", lit([float(weight) for weight in weights])[index]
        ).drop("corpus", "place")

    return assign_weights


def allocate_capped_budget(sources: DataFrame, budget: float) -> DataFrame:
    """Add a ``target`` column that splits ``budget`` in proportion to ``weight``, limited by each row's ``cap``.

    Uses water-filling: rows over their cap are clamped and the excess is redistributed until no row exceeds its cap.
    If the caps of the weighted rows sum to less than the budget, the remainder is left unallocated.
    """
    level = 0.0
    while True:
        clamped = f"cap < weight * {level!r}D"
        totals = sources.selectExpr(
            f"sum(if({clamped}, cap, 0))", f"sum(if({clamped}, 0, weight))"
        )
        capped_total, uncapped_weight = totals.first()
        if (
            not uncapped_weight
            or (next_level := (budget - capped_total) / uncapped_weight) <= level
        ):
            return sources.withColumn("target", least("cap", col("weight") * level))
        level = next_level


@dataclass(frozen=True)
class Mixture:
    """A data mixture of ``share`` times the corpus word count, with at most ``max_epochs`` epochs per source.

    Each source's target is met with full epochs plus one partial epoch. The partial epoch samples documents
    in order of a hash (``ticket``) of ``seed``, document ID and text, and truncates the last document to fit
    the target. The result is therefore independent of row order and partitioning, and meets each target to
    the nearest word.

    Words are delimited by ASCII whitespace. NULL or blank texts have no words and are never sampled. A NULL
    source is treated as a regular source, and a NULL or negative weight as 0. Duplicate rows each count and
    are sampled identically, which can leave a target short by one word per duplicate. Other columns are not
    modified. Empty input returns no rows. Counting a text's words takes about ten times its size in memory.
    """

    weigher: WeightFunction
    share: float = 1.0
    max_epochs: int = 3
    seed: int = 0

    def allocate(self, docs: DataFrame) -> DataFrame:
        """Return each row's ``doc_id``, ``size``, ``source_size``, source ``target``, words ``taken`` and ``source``."""
        doc_sizes = self._sized(docs)
        with_plan = join_group_stats(doc_sizes, self._plan(doc_sizes), ["source"])
        taken_sql = "size * (epochs + int(ticket < last_ticket)) + if(ticket = last_ticket, last_words, 0) AS taken"
        return with_plan.selectExpr(
            "doc_id", "size", "source_size", "target", taken_sql, "source"
        )

    def sample(self, docs: DataFrame) -> DataFrame:
        """Return each row of ``docs`` once for every time it is sampled, with a zero-based ``epoch``.

        Any existing ``epoch`` column is overwritten. ``text`` is truncated for partially sampled documents.
        """
        rows = docs.select(struct("*").alias("row"), "source", self._ticket()).filter(
            col("row.text").rlike(WORD_PATTERN)
        )
        with_plan = join_group_stats(rows, self._plan(self._sized(docs)), ["source"])
        num_copies_sql = "int(epochs) + int(ticket < last_ticket OR ticket = last_ticket AND last_words > 0)"
        copies = with_plan.selectExpr(
            "*", f"posexplode(array_repeat(0, {num_copies_sql})) AS (epoch, unused)"
        )
        words_sql = r"split(row.text, r'(?<=[^\x20\x09-\x0D])(?=[\x20\x09-\x0D])')"
        text_sql = f"if(epoch = epochs AND ticket = last_ticket, array_join(slice({words_sql}, 1, last_words), ''), row.text)"
        row = (
            col("row")
            .withField("text", expr(text_sql))
            .withField("epoch", col("epoch"))
        )
        return copies.select(row.alias("row")).select("row.*")

    def _ticket(self) -> Column:
        return xxhash64(lit(self.seed), "doc_id", "text").alias("ticket")

    def _sized(self, docs: DataFrame) -> DataFrame:
        word_count = regexp_count(coalesce("text", lit("")), lit(WORD_PATTERN)).cast(
            "long"
        )
        return save(
            docs.select("doc_id", "source", word_count.alias("size"), self._ticket())
        )

    def _plan(self, doc_sizes: DataFrame) -> DataFrame:
        """Compute each source's target, full ``epochs``, and the cutoff hash and word count that end its partial epoch."""
        sources = doc_sizes.groupBy("source").agg(
            F.sum("size").alias("source_size"), count("*").alias(GROUP_ROWS)
        )
        sources = save(
            self.weigher(sources).withColumn(
                "weight", expr("greatest(double(weight), 0D)")
            )
        )
        budget = self.share * (sources.selectExpr("sum(source_size)").first()[0] or 0)
        targets = allocate_capped_budget(
            sources.withColumn("cap", col("source_size") * float(self.max_epochs)),
            budget,
        )
        quotas = targets.selectExpr(
            "source",
            "source_size",
            "target",
            GROUP_ROWS,
            "bigint(round(target)) DIV greatest(source_size, 1) AS epochs",
            "bigint(round(target)) % greatest(source_size, 1) AS wanted",
        )
        cutoffs = _find_sampling_cutoffs(
            join_group_stats(
                doc_sizes, quotas.select("source", "wanted", GROUP_ROWS), ["source"]
            )
        )
        limits = cutoffs.selectExpr(
            "source",
            "ticket AS last_ticket",
            f"int(wanted DIV {GROUP_ROWS}) AS last_words",
        )
        return join_null_safe(quotas.drop("wanted"), limits, ["source"], "left").fillna(
            0, ["last_ticket", "last_words"]
        )


def _find_sampling_cutoffs(docs: DataFrame) -> DataFrame:
    """Find the hash at which each source's word quota (``wanted``) is filled, narrowing hash ranges to avoid a full sort."""
    join_keys = ["source", "range"]
    for shift in range(64 - _RANGE_BITS, 0, -_RANGE_BITS):
        with_range = docs.withColumn("range", shiftright("ticket", shift))
        cutoff_ranges = save(
            _find_cutoff_range(with_range, "range").select(
                *join_keys, "wanted", GROUP_ROWS
            )
        )
        docs = join_group_stats(with_range.drop("wanted"), cutoff_ranges, join_keys)
        if cutoff_ranges.filter(
            col(GROUP_ROWS) > max_group_rows(docs.sparkSession)
        ).isEmpty():
            break
    return _find_cutoff_range(docs, "ticket")


def _find_cutoff_range(docs: DataFrame, range_col: str) -> DataFrame:
    """Return the range containing each source's cutoff, with ``wanted`` reduced to the quota left for that range."""
    ranges = docs.groupBy("source", "wanted", range_col).agg(
        F.sum("size").alias("size"), count("*").alias(GROUP_ROWS)
    )
    preceding_words = expr(
        f"sum(size) OVER (PARTITION BY source ORDER BY {range_col}) - size"
    )
    return ranges.withColumn("wanted", col("wanted") - preceding_words).filter(
        "wanted >= 0 AND wanted < size"
    )
