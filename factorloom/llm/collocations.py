"""Collocation mining: find phrases whose words co-occur far more often than expected by chance.

Frequent phrases are found with Toivonen's algorithm (1996). A sample of the clauses is mined at a lowered support
threshold to generate candidates. One pass over all clauses then counts the candidates and their negative border:
the non-candidates whose subphrases are all candidates. If no border phrase is frequent, the result is complete.
Otherwise the frequent border phrases become candidates, and further passes count the new border until none of it is
frequent. Those passes read only the clauses with new phrases to count. The sample affects cost, but never the result.
"""

import math
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import btrim, coalesce, col, desc, explode, expr, lit, split

from factorloom.llm.bloom import BloomFilter
from factorloom.llm.frames import map_partitions, valid_utf8_text, save, union
from factorloom.llm.phrase_counts import (
    PHRASE_COUNTS_SCHEMA,
    PARTIAL_COUNTS_SCHEMA,
    CountingPass,
)
from factorloom.operators.groups import GROUP_ROWS, Groups, join_group_stats
from factorloom.operators.ranking import top_n_per_group
from factorloom.scratch import scratch_scope

# Language code for documents whose language is NULL.
UNDETERMINED = "und"

_CLAUSE_END = r"[.,;:!?\x0A-\x0D]"
# Approximate amount of input text per bucket of counts.
_BYTES_PER_BUCKET = 4 * 2**20
# The full pass is by far the largest shuffle. It runs in waves, each freeing its disk space before the next starts.
_NUM_PASSES = 2
# Allocate one filter byte per (this value * sample threshold) bytes of sampled text, which is ample for prose.
_BYTES_PER_FILTER_BYTE = 6


@dataclass(frozen=True)
class PhraseMining:
    """Finds, for each ``lang``, all phrases of up to ``max_words`` words that occur at least ``min_count`` times.

    Texts are lowercased (A-Z only), split into clauses at ``.,;:!?`` and line breaks, and tokenized on spaces and
    tabs. Phrases never cross a clause boundary, and overlapping occurrences are all counted.

    Candidates are mined from a ``sample_share`` fraction of the clauses, which misses a phrase at the threshold with
    probability at most ``miss_rate``. Tasks receive the candidates as a Bloom filter of at most ``max_filter_bytes``.
    A saturated filter causes more rare phrases to be counted, but does not change the result.

    NULL text is treated as empty and a NULL language as ``und``. Empty input returns no rows. Duplicate rows are each
    counted, and ids and other columns are ignored. Long texts are processed clause by clause.
    """

    min_count: int = 100
    max_words: int = 5
    sample_share: float = 0.1
    miss_rate: float = 0.01
    max_filter_bytes: int = 32 * 2**20
    seed: int = 0

    def __post_init__(self) -> None:
        if self.min_count < 1 or self.max_words < 2 or self.max_filter_bytes < 8:
            raise ValueError(
                "Expected a count of at least 1, at least 2 words and a filter of at least 8 bytes"
            )
        if not (0 < self.sample_share <= 1 and 0 < self.miss_rate < 1):
            raise ValueError("Expected a sample share and a miss rate between 0 and 1")

    @property
    def sample_count(self) -> int:
        """The sample's support threshold: a Poisson quantile of the sampled count of a phrase at ``min_count``."""
        mean = self.min_count * self.sample_share
        count = -1
        cdf = 0.0
        while cdf <= self.miss_rate:
            count += 1
            cdf += math.exp(count * math.log(mean) - mean - math.lgamma(count + 1))
        return max(count, 1)

    def frequent_phrases(self, docs: DataFrame) -> DataFrame:
        """Return each frequent ``phrase`` per ``lang``, its exact ``count``, and the 1-based ``pass`` that emitted it.

        The result includes single words and the empty phrase, whose count is the language's total word count.
        """
        clauses = _split_clauses(docs)
        with scratch_scope() as retain:
            counting_pass = self._first_pass(clauses)
            pass_results = [
                union(
                    _run_counting_pass(
                        replace(counting_pass, wave=wave, waves=_NUM_PASSES), clauses
                    )
                    for wave in range(_NUM_PASSES)
                )
            ]
            while counting_pass := _plan_next_pass(counting_pass, pass_results[-1]):
                if len(pass_results) == 1:
                    clauses = save(
                        map_partitions(
                            clauses,
                            counting_pass.unsettled,
                            "lang string, clause string",
                        )
                    )
                pass_results.append(_run_counting_pass(counting_pass, clauses))
            counts = union(
                pass_counts.withColumn("pass", lit(pass_number))
                for pass_number, pass_counts in enumerate(pass_results, 1)
            )
            totals = (
                counts.dropna(subset="phrase")
                .groupBy("lang", "phrase", "pass")
                .agg(F.sum("count").alias("count"))
            )
            return retain(totals.filter(col("count") >= self.min_count))

    def collocations(self, docs: DataFrame, absorbed_percent: int = 100) -> DataFrame:
        """Score frequent multi-word phrases, returning ``lang``, ``phrase``, ``a``, ``l``, ``r``, ``n`` and ``score``.

        ``a`` is the phrase count and ``n`` the language's word count. Each two-way split has part counts ``l`` and
        ``r`` and the exact score ``floor(1000 * a * n / (l * r))``. The lowest-scoring split is used, the earliest on
        ties. A phrase is dropped if a longer frequent phrase accounts for at least ``absorbed_percent`` of its count.
        """
        frequent = self.frequent_phrases(docs)
        phrases = frequent.filter("contains(phrase, ' ')").selectExpr(
            "lang", "phrase", "count AS a", "size(split(phrase, ' ')) AS words"
        )
        # Extending a phrase never increases its count, so only one-word extensions need to be checked.
        subphrases_sql = "array(substring_index(phrase, ' ', words - 1), substring_index(phrase, ' ', 1 - words))"
        subphrases = phrases.filter("words > 2").selectExpr(
            "lang", f"explode({subphrases_sql}) AS phrase", "a"
        )
        max_extension_counts = subphrases.groupBy("lang", "phrase").agg(
            F.max("a").alias("longer")
        )
        candidates = phrases.join(max_extension_counts, ["lang", "phrase"], "left")
        candidates = candidates.filter(
            f"longer IS NULL OR 100 * longer < {absorbed_percent} * a"
        )

        splits = candidates.selectExpr(
            "lang", "phrase", "a", "words", "explode(sequence(1, words - 1)) AS cut"
        )
        parts_sql = "array('', substring_index(phrase, ' ', cut), substring_index(phrase, ' ', cut - words))"
        split_parts = save(
            splits.selectExpr(
                "lang", "phrase", "a", "cut", f"posexplode({parts_sql}) AS (side, part)"
            )
        )
        group_sizes = split_parts.groupBy("lang", "part").agg(
            F.count("*").alias(GROUP_ROWS)
        )
        part_counts = group_sizes.join(
            frequent.selectExpr("lang", "phrase AS part", "count"), ["lang", "part"]
        )
        pivot_exprs = (
            expr(f"max(count) FILTER (WHERE side = {side}) AS {name}")
            for side, name in enumerate("nlr")
        )
        split_counts = join_group_stats(
            split_parts, part_counts, ["lang", "part"]
        ).repartition("lang", "phrase")
        split_counts = split_counts.groupBy("lang", "phrase", "a", "cut").agg(
            *pivot_exprs
        )

        min_score_split = expr(
            f"min(struct({exact_score('a', 'n', 'l', 'r')} AS score, cut, l, r)) AS weakest"
        )
        scored = split_counts.groupBy("lang", "phrase", "a", "n").agg(min_score_split)
        return scored.select(
            "lang", "phrase", "a", "weakest.l", "weakest.r", "n", "weakest.score"
        )

    def _first_pass(self, clauses: DataFrame) -> CountingPass:
        """Plan the first full pass from candidates mined in a sample. Each pass over the sample adds longer phrases."""
        with scratch_scope():
            sample = save(clauses.sample(float(self.sample_share), self.seed))
            sample_bytes = (
                sample.selectExpr("sum(octet_length(clause))").first()[0] or 0
            )
            empty_filter = BloomFilter.empty(
                min(
                    sample_bytes // self.sample_count // _BYTES_PER_FILTER_BYTE,
                    self.max_filter_bytes,
                )
            )
            sample_pass = CountingPass(
                empty_filter,
                None,
                self.max_words,
                self.sample_count,
                _num_buckets(sample, sample_bytes),
                True,
            )
            for _ in range(self.max_words):
                if not (
                    next_pass := _plan_next_pass(
                        sample_pass, _run_counting_pass(sample_pass, sample)
                    )
                ):
                    break
                sample_pass = next_pass
        num_buckets = _num_buckets(clauses, sample_bytes / self.sample_share)
        return CountingPass(
            sample_pass.now, None, self.max_words, self.min_count, num_buckets
        )


def exact_score(
    phrase_count: str, total_words: str, left_count: str, right_count: str
) -> str:
    """Return SQL for ``floor(1000 * phrase_count * total_words / (left_count * right_count))``.

    Uses decimal arithmetic so that the products cannot overflow for realistic counts.
    """
    return f"(cast({phrase_count} AS decimal(19)) * {total_words} * 1000) DIV (cast({left_count} AS decimal(19)) * {right_count})"


def top_collocations(collocations: DataFrame, per_lang: int) -> DataFrame:
    """Return the top ``per_lang`` rows per language, with a 1-based ``rank`` by score, count, then byte order."""
    scored = save(collocations)
    order_by = [desc("score"), desc("a"), col("phrase")]
    ranked = top_n_per_group(scored, Groups(("lang",)), order_by, per_lang, "rank")
    return ranked.select("lang", "rank", *scored.drop("lang").columns)


def _split_clauses(docs: DataFrame) -> DataFrame:
    lang = coalesce(col("lang").cast("string"), lit(UNDETERMINED)).alias("lang")
    clauses = docs.select(
        lang, explode(split(valid_utf8_text(), _CLAUSE_END)).alias("clause")
    )
    return clauses.filter(btrim("clause", lit(" \t")) != "")


def _num_shuffle_partitions(clauses: DataFrame) -> int:
    return int(clauses.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _num_buckets(clauses: DataFrame, size_bytes: float) -> int:
    """Return the bucket count for ``size_bytes`` of text, rounded up to a multiple of the shuffle partition count."""
    return _num_shuffle_partitions(clauses) * (
        int(size_bytes / _BYTES_PER_BUCKET / _num_shuffle_partitions(clauses)) + 1
    )


def _run_counting_pass(counting_pass: CountingPass, clauses: DataFrame) -> DataFrame:
    partial_counts = map_partitions(
        clauses, counting_pass.parcels, PARTIAL_COUNTS_SCHEMA
    )
    partitioned = partial_counts.repartitionById(
        _num_shuffle_partitions(clauses), col("bucket").cast("int")
    ).sortWithinPartitions("bucket")
    return save(
        map_partitions(partitioned, counting_pass.findings, PHRASE_COUNTS_SCHEMA)
    )


def _plan_next_pass(
    counting_pass: CountingPass, pass_counts: DataFrame
) -> CountingPass | None:
    """Return the next pass with the frequent border phrases added as candidates, or None if there are none."""
    frequent_border = pass_counts.filter("hash IS NOT NULL")
    return (
        None
        if frequent_border.isEmpty()
        else replace(
            counting_pass,
            now=counting_pass.now.including(frequent_border),
            before=counting_pass.now,
        )
    )
