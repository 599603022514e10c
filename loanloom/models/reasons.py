"""Adverse action reasons: the features that raise an applicant's risk score, used to explain a decline."""

from pyspark.sql import DataFrame

from loanloom.functions.sql import literal_array, quoted
from loanloom.models.stumps import StumpModel


def get_top_risk_reasons(
    model: StumpModel, reference_df: DataFrame, applicants_df: DataFrame, top_n: int = 3
) -> DataFrame:
    """Return up to ``top_n`` rows per applicant, one for each of the features that increase their risk most.

    The model is additive, so ``log_odds_added`` is exact: the feature's contribution to the
    applicant's score minus its mean contribution in ``reference_df``. ``reason_no`` is 1-based.
    """
    slots = range(len(model.input_names))
    (mean_contributions,) = (
        model.encode(reference_df)
        .selectExpr(f"array({', '.join(f'avg(inputs[{slot}])' for slot in slots)})")
        .first()
    )
    deviations_sql = f"transform(inputs, (part, slot) -> struct({literal_array(mean_contributions)}[slot] - part AS below, slot))"
    top_reasons_sql = f"slice(sort_array(filter({deviations_sql}, part -> part.below < 0)), 1, {top_n})"
    return (
        model.encode(applicants_df)
        .selectExpr("*", f"posexplode({top_reasons_sql}) AS (_place, _part)")
        .selectExpr(
            *map(quoted, applicants_df.columns),
            "_place + 1 AS reason_no",
            f"{literal_array(model.input_names)}[_part.slot] AS feature",
            "-_part.below AS log_odds_added",
        )
    )
