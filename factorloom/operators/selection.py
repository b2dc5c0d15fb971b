"""Select and rank holdings from scored rows. Each group is a separate portfolio."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, lit

from factorloom.operators.columns import with_sql
from factorloom.operators.groups import Groups
from factorloom.operators.ranking import first_per_key, top_n_per_group, with_row_number
from factorloom.operators.scoring import score_order, with_sector_key


def sector_top_k(scored: DataFrame, groups: Groups, quota: int | str) -> DataFrame:
    """Return the top ``quota`` rows per sector, ranked in ``sector_rank``."""
    return top_n_per_group(
        _ensure_sector_key(scored, groups),
        groups.within("sector_key"),
        score_order(),
        quota,
        "sector_rank",
    )


def unpicked_candidates(
    scored: DataFrame, groups: Groups, quota: int | str
) -> DataFrame:
    """Return the rows outside the sector quota, ranked across sectors in ``reserve_rank``."""
    unselected = (
        _with_quota_flag(scored, groups, quota).filter("NOT in_quota").drop("in_quota")
    )
    return with_row_number(unselected, groups, score_order(), "reserve_rank")


def top_n(
    scored: DataFrame, groups: Groups, size: int, strict: bool = False
) -> DataFrame:
    """Return the top ``size`` rows across sectors with their ``rank``. If ``strict``, raise when a group has fewer."""
    top_rows = top_n_per_group(scored, groups, score_order(), size, "rank")
    if (
        strict
        and (
            min_count := top_rows.groupBy(*groups.keys)
            .count()
            .agg(F.min("count"))
            .first()[0]
            or 0
        )
        < size
    ):
        raise ValueError(f"Only {min_count} candidates for {size} places")
    return top_rows


def top_n_with_backfill(
    scored: DataFrame, groups: Groups, size: int | str, quota: int | str
) -> DataFrame:
    """Select ``size`` holdings from each sector's top rows, then backfill with the highest-scoring remaining rows.

    The quota sets selection priority, recorded in ``in_quota``, and is not a sector cap. The final
    ``rank`` is based on score alone.
    """
    if groups.small or isinstance(size, str) or isinstance(quota, str):
        flagged = _with_quota_flag(scored, groups, quota)
    else:
        flagged = _prefilter_candidates(scored, groups, size, quota)
    selected = top_n_per_group(
        flagged, groups, [desc("in_quota"), *score_order()], size, "rank"
    )
    return rank_holdings(selected, groups)


def cap_per_sector(holdings: DataFrame, groups: Groups, cap: int) -> DataFrame:
    """Keep at most ``cap`` holdings per sector and re-rank them. Dropped holdings are not replaced."""
    return rank_holdings(
        sector_top_k(holdings, Groups.bounded(*groups.keys), cap).drop("sector_rank"),
        groups,
    )


def rank_holdings(holdings: DataFrame, groups: Groups) -> DataFrame:
    """Rank holdings by score, starting at 1. Each portfolio must already be limited to its target size."""
    return with_row_number(
        holdings, Groups.bounded(*groups.keys), score_order(), "rank"
    )


def _ensure_sector_key(scored: DataFrame, groups: Groups) -> DataFrame:
    return scored if "sector_key" in scored.columns else with_sector_key(scored, groups)


def _prefilter_candidates(
    scored: DataFrame, groups: Groups, size: int, quota: int
) -> DataFrame:
    """Keep only selectable rows: the top rows within sector quotas and overall, with an ``in_quota`` flag.

    Both limits apply before the shuffle, which avoids a full sort of large groups.
    """
    scored = _ensure_sector_key(scored, groups)
    within_quota = sector_top_k(scored, groups, quota).drop("sector_rank")
    top_in_quota = top_n(within_quota, groups, size).withColumn("in_quota", lit(True))
    top_overall = top_n(scored, groups, size).withColumn("in_quota", lit(False))
    return first_per_key(
        top_in_quota.unionByName(top_overall),
        [*groups.keys, "symbol"],
        [desc("in_quota")],
    ).drop("rank")


def _with_quota_flag(scored: DataFrame, groups: Groups, quota: int | str) -> DataFrame:
    ranked = with_row_number(
        _ensure_sector_key(scored, groups),
        groups.within("sector_key"),
        score_order(),
        "_place",
    )
    return with_sql(ranked, {"in_quota": f"_place <= {quota}"}).drop("_place")
