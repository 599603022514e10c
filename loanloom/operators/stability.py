"""Feature drift between new applications and the model's reference population."""

from collections.abc import Sequence
from statistics import NormalDist

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanloom.functions.sql import literal, literal_array, named
from loanloom.operators.lookup import lookup_join
from loanloom.operators.quantiles import column_quantiles, stack_columns
from loanloom.schema import CATEGORICAL_FEATURES
from loanloom.session import checkpoint, collect_bounded

# Conventional thresholds for the population stability index (PSI).
MODERATE_SHIFT_THRESHOLD = 0.10
MAJOR_SHIFT_THRESHOLD = 0.25

# Cardinality above this limit indicates that the columns are not categorical.
MAX_LEVELS = 5_000


def population_stability(
    reference_df: DataFrame,
    current_df: DataFrame,
    columns: Sequence[str],
    by: Sequence[str] = (),
    n_bins: int = 10,
    categorical_features: Sequence[str] = CATEGORICAL_FEATURES,
    significance_level: float = 0.01,
) -> DataFrame:
    """Compute the population stability index of each ``feature`` in ``columns``, per group of ``current_df``.

    Numeric columns are binned at the exact quantiles of ``reference_df``. Columns in ``categorical_features``
    get one bin per reference level and one for all unseen levels. Missing values have their own bin. ``psi``
    sums ``(actual - expected) * ln(actual / expected)`` over the bin proportions. To keep empty bins finite,
    each sample is smoothed with a pseudocount of 0.5 per occupied bin, allocated by the pooled distribution.

    Sampling noise inflates PSI for small groups. ``critical_psi`` is the critical value at
    ``significance_level`` for the two sample sizes, and ``shift`` is moderate or major only above it.
    Only the bin counts are shuffled.
    """
    bin_sql = _bin_sql(reference_df, columns, n_bins, categorical_features)
    reference_counts_df = _bin_counts(reference_df, columns, bin_sql, ()).selectExpr(
        "column_no", "n AS m", "counts AS known_counts"
    )
    joined_df = lookup_join(
        _bin_counts(current_df, columns, bin_sql, by),
        checkpoint(reference_counts_df),
        ["column_no"],
        "inner",
    )
    count_pairs_sql = "map_values(map_zip_with(counts, known_counts, (bin, a, b) -> struct(nvl(a, 0) AS a, nvl(b, 0) AS b)))"

    total_pseudocount = "size(cells) / 2"
    bin_pseudocount = f"{total_pseudocount} * (c.a + c.b) / (n + m)"
    actual = f"((c.a + {bin_pseudocount}) / (n + {total_pseudocount}))"
    expected = f"((c.b + {bin_pseudocount}) / (m + {total_pseudocount}))"
    # With no drift, PSI is chi-squared scaled by 1/n + 1/m. Use the Wilson-Hilferty approximation of its quantile.
    dof = "greatest(size(cells) - 1, 1)"
    z = literal(NormalDist().inv_cdf(1 - significance_level))
    chi_squared = f"{dof} * pow(1 - 2 / (9 * {dof}) + {z} * sqrt(2 / (9 * {dof})), 3)"
    psi_df = joined_df.withColumn("cells", F.expr(count_pairs_sql)).selectExpr(
        *by,
        f"{literal_array(columns)}[column_no] AS feature",
        "n",
        f"aggregate(cells, 0D, (total, c) -> total + ({actual} - {expected}) * ln({actual} / {expected})) AS psi",
        f"{chi_squared} * (1 / n + 1 / m) AS critical_psi",
    )
    significant_psi = F.when(F.col("psi") > F.col("critical_psi"), F.col("psi"))
    shift = (
        F.when(significant_psi >= MAJOR_SHIFT_THRESHOLD, "major")
        .when(significant_psi >= MODERATE_SHIFT_THRESHOLD, "moderate")
        .otherwise("stable")
    )
    return psi_df.withColumn("shift", shift)


def _bin_sql(
    reference_df: DataFrame,
    columns: Sequence[str],
    n_bins: int,
    categorical_features: Sequence[str],
) -> str:
    """Build SQL that bins each unpivoted value, using -1 for missing values and 0 for unseen categories."""
    numeric_cols = [name for name in columns if name not in categorical_features]
    categorical_cols = [name for name in columns if name in categorical_features]
    bin_exprs = {}
    if numeric_cols:
        points = {f"cut{i}": i / n_bins for i in range(1, n_bins)}
        for row in collect_bounded(
            column_quantiles(reference_df, numeric_cols, points),
            len(numeric_cols),
            "columns",
        ):
            bin_exprs[row.feature] = " + ".join(
                f"IF({literal(row[point])} < value, 1, 0)" for point in points
            )
    if categorical_cols:
        levels = collect_bounded(
            stack_columns(reference_df, categorical_cols).dropna().distinct(),
            MAX_LEVELS,
            "category levels",
        )
        for index, name in enumerate(categorical_cols):
            levels_sql = literal_array(
                sorted(value for column_no, value in levels if column_no == index)
            )
            bin_exprs[name] = (
                f"array_position(cast({levels_sql} AS array<double>), value)"
            )
    when_clauses = " ".join(
        f"WHEN column_no = {index} THEN {bin_exprs[name]}"
        for index, name in enumerate(columns)
    )
    return f"CASE WHEN value IS NULL THEN -1 {when_clauses} END"


def _bin_counts(
    df: DataFrame, columns: Sequence[str], bin_sql: str, by: Sequence[str]
) -> DataFrame:
    counts_df = (
        stack_columns(df, columns, keep=by)
        .groupBy(*by, "column_no", F.expr(bin_sql).alias("bin"))
        .count()
    )
    counts_map_sql = "map_from_entries(sort_array(collect_list(struct(bin, count))))"
    return counts_df.groupBy(*by, "column_no").agg(
        *named(n="sum(count)", counts=counts_map_sql)
    )
