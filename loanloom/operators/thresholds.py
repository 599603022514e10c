"""Score direction inference and approval threshold search under a bad-rate cap.

The bad rate is not necessarily monotonic in the target, which rules out binary search: the first candidate
that meets the cap must be chosen. All candidates are evaluated together from one set of exact quantiles.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanloom.config import ThresholdSearch
from loanloom.functions.decisions import APPROVE, decide_with_review, decision_counts
from loanloom.functions.numbers import finite_or_null, finite_or_null_sql
from loanloom.functions.sql import literal, literal_array, named, quoted
from loanloom.operators.lookup import attach_thresholds
from loanloom.operators.quantiles import value_at_point_sql, exact_quantiles

_TAIL_QUANTILES = {"low_tail": 0.1, "high_tail": 0.9}
_LOW_TAIL_RATE_SQL = value_at_point_sql("low_tail", "upto_bad / upto_n")
_HIGH_TAIL_RATE_SQL = value_at_point_sql("high_tail", "from_bad / from_n")
_HIGHER_IS_RISKIER_SQL = f"nvl({_HIGH_TAIL_RATE_SQL} >= {_LOW_TAIL_RATE_SQL}, true)"


def infer_score_direction(
    df: DataFrame, score_col: str, label_col: str, by: Sequence[str] = ()
) -> DataFrame:
    """Infer the score direction from the bad rates of the bottom and top deciles, including ties."""
    agg_exprs = named(
        n="max(total_n)",
        q_low=value_at_point_sql("low_tail"),
        q_high=value_at_point_sql("high_tail"),
        bad_rate_low=_LOW_TAIL_RATE_SQL,
        bad_rate_high=_HIGH_TAIL_RATE_SQL,
        higher_is_riskier=_HIGHER_IS_RISKIER_SQL,
    )
    return (
        _compute_score_quantiles(df, score_col, label_col, _TAIL_QUANTILES, by)
        .groupBy(*by)
        .agg(*agg_exprs)
    )


def pick_threshold(
    df: DataFrame,
    score_col: str,
    label_col: str,
    search: ThresholdSearch = ThresholdSearch(),
    by: Sequence[str] = (),
) -> DataFrame:
    """Return the approval threshold and review band boundary for each group that has scores.

    The columns are ``n_scored``, ``higher_is_riskier``, ``target_pct``, ``thr_approve``,
    ``n_selected``, ``selected_bad_rate``, ``cap_met`` and ``review_edge``. A group whose labels are
    all null defaults to higher-is-riskier and uses the first candidate, with a null ``cap_met``.
    """
    targets = list(range(search.target_pct, search.lowest_pct - 1, -1))
    lower_tail_pcts = [search.share.selected_pct(target) for target in targets]
    upper_tail_pcts = [100 - pct for pct in lower_tail_pcts]
    points = {
        **_TAIL_QUANTILES,
        "review_top": (100 + search.review_width_pct) / 200,
        "review_bottom": (100 - search.review_width_pct) / 200,
        **{str(pct): pct / 100 for pct in lower_tail_pcts + upper_tail_pcts},
    }

    def build_search_sql(pcts: Sequence[int], prefix: str) -> str:
        """Build a SQL aggregate for one tail that picks the first candidate meeting the cap, or else the last."""
        target_sql = f"map_from_arrays({literal_array(map(str, pcts))}, {literal_array(targets)})[point]"
        bad_rate_sql = f"{prefix}_bad / {prefix}_n"
        cap_met_sql = f"{bad_rate_sql} <= {literal(float(search.max_bad_rate))}"
        candidate_sql = f"""struct({target_sql} AS target_pct, quantile AS thr_approve, {prefix}_n AS n_selected,
                          {bad_rate_sql} AS selected_bad_rate, {cap_met_sql} AS cap_met)"""
        return f"max_by({candidate_sql}, IF(nvl({cap_met_sql}, true) OR {target_sql} = {search.lowest_pct}, {target_sql}, NULL))"

    agg_exprs = named(
        n_scored="max(total_n)",
        higher_is_riskier=_HIGHER_IS_RISKIER_SQL,
        if_riskier=build_search_sql(lower_tail_pcts, "upto"),
        if_safer=build_search_sql(upper_tail_pcts, "from"),
        review_edge=f"IF({_HIGHER_IS_RISKIER_SQL}, {value_at_point_sql('review_top')}, {value_at_point_sql('review_bottom')})",
    )
    return (
        _compute_score_quantiles(df, score_col, label_col, points, by)
        .groupBy(*by)
        .agg(*agg_exprs)
        .withColumn("stop", F.expr("IF(higher_is_riskier, if_riskier, if_safer)"))
        .select(*by, "n_scored", "higher_is_riskier", "stop.*", "review_edge")
    )


def decide_by_search(
    df: DataFrame,
    score_col: str,
    label_col: str,
    search: ThresholdSearch = ThresholdSearch(),
    by: Sequence[str] = (),
) -> DataFrame:
    """Add ``decision``, ``score_direction`` and the group's ``pick_threshold`` columns to every row."""
    joined_df = attach_thresholds(
        df, pick_threshold(df, score_col, label_col, search, by), by
    )
    higher_is_riskier = F.expr("nvl(higher_is_riskier, true)")
    return joined_df.withColumns(
        {
            "decision": decide_with_review(
                finite_or_null(score_col),
                F.col("thr_approve"),
                F.col("review_edge"),
                higher_is_riskier,
            ),
            "score_direction": F.when(higher_is_riskier, "higher_is_riskier").otherwise(
                "higher_is_safer"
            ),
            "higher_is_riskier": higher_is_riskier,
            "cap_met": F.expr("thr_approve IS NOT NULL AND cap_met"),
        }
    )


def summarize_search(decisions_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Aggregate ``decide_by_search`` output into the search result and decision counts for each group."""
    return decisions_df.groupBy(*by).agg(
        *named(
            higher_is_riskier="max(higher_is_riskier)",
            thr_approve="max(thr_approve)",
            cap_met="max(cap_met)",
            approved_bad_rate="max(selected_bad_rate)",
            approval_rate=f"avg(int(decision <=> '{APPROVE}'))",
        ),
        *decision_counts(),
        *named(n_undecided="count_if(decision IS NULL)"),
    )


def _compute_score_quantiles(
    df: DataFrame,
    score_col: str,
    label_col: str,
    points: dict[str, float],
    by: Sequence[str],
) -> DataFrame:
    outcomes_df = df.selectExpr(
        *by,
        f"double({finite_or_null_sql(quoted(score_col))}) AS score",
        f"{quoted(label_col)} AS bad",
    )
    return exact_quantiles(outcomes_df, "score", points, ["bad"], by)
