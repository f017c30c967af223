"""Distribution tails as JVM-side column expressions.

Spark ships Apache Commons Math; ``try_reflect`` calls its static special
functions on executors (null in, null out), so p-values stay inside the plan with
no Python round trip. Arguments are cast to double to match the Java signatures.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_GAMMA = "org.apache.commons.math3.special.Gamma"
_BETA = "org.apache.commons.math3.special.Beta"
_ERF = "org.apache.commons.math3.special.Erf"


def _call(cls: str, method: str, *args: F.Column) -> F.Column:
    return F.try_reflect(F.lit(cls), F.lit(method), *[a.cast("double") for a in args]).cast("double")


def normal_two_sided(z: F.Column) -> F.Column:
    """P(|Z| >= |z|) for a standard normal Z."""
    return _call(_ERF, "erfc", F.abs(z) / F.lit(math.sqrt(2.0)))


def normal_upper(z: F.Column) -> F.Column:
    """P(Z >= z)."""
    return _call(_ERF, "erfc", z / F.lit(math.sqrt(2.0))) / 2.0


def normal_quantile(p: F.Column) -> F.Column:
    """The value that a standard normal Z stays below with probability ``p``."""
    return F.lit(math.sqrt(2.0)) * _call(_ERF, "erfInv", 2.0 * p - 1.0)


def chi2_upper(x: F.Column, df: F.Column) -> F.Column:
    """Upper tail of the chi-square distribution; 0 for an infinite statistic."""
    p = _call(_GAMMA, "regularizedGammaQ", df / 2.0, x / 2.0)
    return F.when(x == float("inf"), F.lit(0.0)).when(x.isNotNull() & (df > 0), p)


def t_two_sided(t: F.Column, df: F.Column) -> F.Column:
    """Two-sided Student t tail: I_{df/(df+t^2)}(df/2, 1/2)."""
    p = _call(_BETA, "regularizedBeta", df / (df + t * t), df / 2.0, F.lit(0.5))
    return F.when(F.abs(t) == float("inf"), F.lit(0.0)).when(t.isNotNull() & (df > 0), p)


def f_upper(f: F.Column, d1: F.Column, d2: F.Column) -> F.Column:
    """Upper tail of the F distribution: I_{d2/(d2+d1 f)}(d2/2, d1/2)."""
    p = _call(_BETA, "regularizedBeta", d2 / (d2 + d1 * f), d2 / 2.0, d1 / 2.0)
    return F.when(f == float("inf"), F.lit(0.0)).when(f.isNotNull() & (d1 > 0) & (d2 > 0), p)


def log_gamma(x: F.Column) -> F.Column:
    return _call(_GAMMA, "logGamma", x)


def with_t_quantile(frame: DataFrame, p: float, df_col: str, name: str, iterations: int = 10) -> DataFrame:
    """Add the Student t quantile at probability ``p`` (p > 0.5) for ``df_col`` degrees of freedom.

    Starts from the normal quantile with the Cornish-Fisher correction, then takes
    Newton steps with the t density and the regularized-beta tail. Each step is its
    own projection so the expression does not grow with the number of steps.
    """
    df = F.col(df_col)
    z = F.lit(math.sqrt(2.0)) * _call(_ERF, "erfInv", F.lit(2.0 * p - 1.0))
    g1 = (z**3 + z) / 4.0
    g2 = (5 * z**5 + 16 * z**3 + 3 * z) / 96.0
    out = frame.withColumn(name, z + g1 / df + g2 / (df * df))
    target = 2.0 * (1.0 - p)
    half_log_pi = 0.5 * math.log(math.pi)
    log_c = log_gamma((df + 1.0) / 2.0) - log_gamma(df / 2.0) - 0.5 * F.log(df) - F.lit(half_log_pi)
    out = out.withColumn(f"{name}__c", log_c)
    for _ in range(iterations):
        x = F.col(name)
        dens = F.exp(F.col(f"{name}__c") - (df + 1.0) / 2.0 * F.log(1.0 + x * x / df))
        out = out.withColumn(name, x + (t_two_sided(x, df) - F.lit(target)) / (2.0 * dens))
    return out.drop(f"{name}__c")
