"""Column expressions used across the jobs.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation; none is a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Sentinel written into missing model features.
MISSING_FEATURE = -9999999.0

# Values that count as missing in the customer table's text columns.
NULL_TOKENS = ("", "null", "None")

# Freshness weight of each campaign freshness group; any other value,
# null included, weighs 0.004.
FRESHNESS_WEIGHTS = {"G1": 0.066, "G2": 0.028, "G3": 0.022, "G4": 0.008}
FRESHNESS_DEFAULT = 0.004

# A missing value multiplier is replaced by this before scoring.
VALUE_DEFAULT = 1e-6

# Drift flag cut points of the population stability index.
PSI_WARN = 0.10
PSI_ALERT = 0.25


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c: str | Column) -> Column:
    """NaN becomes SQL NULL; every other value, null included, is kept."""
    c = col(c)
    return F.when(~F.isnan(c), c)


def is_missing(c: str | Column, numeric: bool = True) -> Column:
    """True when the value is null, or NaN for floating-point columns."""
    c = col(c)
    return (c.isNull() | F.isnan(c)) if numeric else c.isNull()


def round_half_even(c: str | Column, decimals: int = 4) -> Column:
    """Round by scaling, rounding half to even, and scaling back.

    ``0.00015`` becomes ``0.0001`` because ``0.00015 * 1e4`` is just below
    1.5 in binary floating point; this is the rounding NumPy applies.
    """
    scale = float(10 ** decimals)
    return F.rint(col(c).cast("double") * F.lit(scale)) / F.lit(scale)


def narrow_to_float32(c: str | Column) -> Column:
    """Round-trip through a 32-bit float (16777217 becomes 16777216)."""
    return col(c).cast("float").cast("double")


def feature_value(c: str | Column, decimals: int = 4,
                  fill: float = MISSING_FEATURE) -> Column:
    """Model-ready value of one feature column.

    Null or NaN becomes the sentinel, booleans 1 and 0, then the value is
    narrowed to 32 bits and rounded half to even.
    """
    c = col(c).cast("double")
    filled = F.when(c.isNull() | F.isnan(c), F.lit(fill)).otherwise(c)
    return round_half_even(narrow_to_float32(filled), decimals)


def clean_measure(c: str | Column, decimals: int = 4) -> Column:
    """Non-feature numeric: NaN to null, then rounded without narrowing."""
    return round_half_even(nan_to_null(col(c).cast("double")), decimals)


def null_token_to_null(c: str | Column, tokens=NULL_TOKENS) -> Column:
    """A value exactly equal to a token becomes null (no trimming or folding)."""
    c = col(c)
    return F.when(~c.isin(*tokens), c)


def freshness_weight(group: str | Column) -> Column:
    g = col(group)
    expr = None
    for name, weight in FRESHNESS_WEIGHTS.items():
        expr = (F.when(g == name, F.lit(weight)) if expr is None
                else expr.when(g == name, F.lit(weight)))
    return expr.otherwise(F.lit(FRESHNESS_DEFAULT))


def value_multiplier(prob_value: str | Column, decimals: int = 4) -> Column:
    """Rounded value multiplier with missing values replaced by 1e-6."""
    return F.coalesce(clean_measure(prob_value, decimals), F.lit(VALUE_DEFAULT))


def tlv_score(prob: str | Column, prob_value: str | Column, monto: str | Column,
              freshness: str | Column) -> Column:
    """Lifetime-value score: prob x value x ln(amount + 1) x freshness.

    Null when prob or amount is null or the amount is at most -1, where the
    logarithm is undefined.
    """
    m = col(monto)
    log_amount = F.when(m > -1, F.log(m + F.lit(1.0)))
    return col(prob) * col(prob_value) * log_amount * col(freshness)


def psi_flag(psi: str | Column) -> Column:
    """'OK' below 0.10, 'WARN' below 0.25, otherwise 'ALERT'; null for null."""
    p = col(psi)
    return (F.when(p.isNull(), F.lit(None).cast("string"))
            .when(p < PSI_WARN, F.lit("OK"))
            .when(p < PSI_ALERT, F.lit("WARN"))
            .otherwise(F.lit("ALERT")))


def decay_percent(auc_train: str | Column, auc_test: str | Column) -> Column:
    """Generalisation decay in percent of the train AUC.

    Positive infinity when the train AUC is not above 0, null without a test AUC.
    """
    tr, te = col(auc_train), col(auc_test)
    return (F.when(te.isNull(), F.lit(None).cast("double"))
            .when(tr > 0, (tr - te) / tr * F.lit(100.0))
            .otherwise(F.lit(float("inf"))))


def period_label(period: str | Column) -> Column:
    """201912.0 becomes '201912'."""
    return col(period).cast("long").cast("string")
