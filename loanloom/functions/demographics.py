"""Sex labels, the two age band schemes, and the report dimensions built from them."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from loanloom.functions.sql import ColumnOrName, literal_array, to_column

SEX_LABELS = {1: "Male", 2: "Female"}


@dataclass(frozen=True)
class Bands:
    """Labelled bins defined by ascending edges. The first bin always includes the lowest edge."""

    edges: tuple[int, ...]
    labels: tuple[str, ...]
    closed_right: bool

    def number(self, value: ColumnOrName) -> Column:
        """Return the zero-based bin index, or null if the value is out of range."""
        value = to_column(value)
        case_expr = F.when(value < self.edges[0], None)
        for index, upper in enumerate(self.edges[1:]):
            case_expr = case_expr.when(
                value <= upper if self.closed_right else value < upper, index
            )
        return case_expr

    def label(self, index: Column) -> Column:
        """Return the label of the bin at ``index``."""
        return F.get(F.expr(literal_array(self.labels)), index)


# Cohort readouts and batch reports bin ages differently: age 25 falls in the first band only in a readout.
COHORT_AGE_BANDS = Bands(
    edges=(0, 25, 35, 45, 55, 65, 200),
    labels=("<=25", "26-35", "36-45", "46-55", "56-65", "65+"),
    closed_right=True,
)
BATCH_AGE_BANDS = Bands(
    edges=(18, 25, 35, 45, 55, 65, 200),
    labels=("[18, 25)", "[25, 35)", "[35, 45)", "[45, 55)", "[55, 65)", "[65, 200)"),
    closed_right=False,
)


def age_band_cohort(age: ColumnOrName) -> Column:
    """Return the age band used in cohort readouts."""
    return COHORT_AGE_BANDS.label(COHORT_AGE_BANDS.number(age))


def age_band_batch(age: ColumnOrName) -> Column:
    """Return the age band used in batch and fairness reports."""
    return BATCH_AGE_BANDS.label(BATCH_AGE_BANDS.number(age))


def whole_code(code: ColumnOrName) -> Column:
    """Cast a category code to an integer, since cleaning or CSV parsing may have made it a double."""
    return to_column(code).try_cast("int")


def label_codes(code: ColumnOrName, labels: Mapping[int, str] = SEX_LABELS) -> Column:
    """Map a code to its label, falling back to the code as a string."""
    code = whole_code(code)
    return F.coalesce(
        *[F.when(code == key, label) for key, label in labels.items()],
        code.cast("string")
    )


@dataclass(frozen=True)
class Dimension:
    """A dimension for grouping accounts in a report.

    ``key`` maps the ``source`` column to an integer grouping and sort key, or to null for rows in no group.
    ``label`` maps that key to a string, and is evaluated once per group instead of once per account.
    """

    name: str
    source: str | None
    key: Callable[[str], Column]
    label: Callable[[Column], Column]


OVERALL_DIMENSION = Dimension("all", None, lambda _: F.lit(0), lambda _: F.lit("all"))
BATCH_DIMENSIONS = (
    Dimension("sex", "sex", whole_code, lambda code: code.cast("string")),
    Dimension("age_band", "age", BATCH_AGE_BANDS.number, BATCH_AGE_BANDS.label),
)
COHORT_DIMENSIONS = (
    Dimension("sex", "sex", whole_code, label_codes),
    Dimension("age_band", "age", COHORT_AGE_BANDS.number, COHORT_AGE_BANDS.label),
)
