"""The standard normal distribution as SQL expressions, accurate to about double precision."""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

# Numerator and denominator of the quantile function, constant term first (Wichura 1988, algorithm AS 241).
CENTRAL_QUANTILE_COEFFS = (
    (
        3.3871328727963666080,
        133.14166789178437745,
        1971.5909503065514427,
        13731.693765509461125,
        45921.953931549871457,
        67265.770927008700853,
        33430.575583588128105,
        2509.0809287301226727,
    ),
    (
        1.0,
        42.313330701600911252,
        687.18700749205790830,
        5394.1960214247511077,
        21213.794301586595867,
        39307.895800092710610,
        28729.085735721942674,
        5226.4952788528545610,
    ),
)
TAIL_QUANTILE_COEFFS = (
    (
        1.42343711074968357734,
        4.63033784615654529590,
        5.76949722146069140550,
        3.64784832476320460504,
        1.27045825245236838258,
        2.41780725177450611770e-1,
        2.27238449892691845833e-2,
        7.74545014278341407640e-4,
    ),
    (
        1.0,
        2.05319162663775882187,
        1.67638483018380384940,
        6.89767334985100004550e-1,
        1.48103976427480074590e-1,
        1.51986665636164571966e-2,
        5.47593808499534494600e-4,
        1.05075007164441684324e-9,
    ),
)
FAR_TAIL_QUANTILE_COEFFS = (
    (
        6.65790464350110377720,
        5.46378491116411436990,
        1.78482653991729133580,
        2.96560571828504891230e-1,
        2.65321895265761230930e-2,
        1.24266094738807843860e-3,
        2.71155556874348757815e-5,
        2.01033439929228813265e-7,
    ),
    (
        1.0,
        5.99832206555887937690e-1,
        1.36929880922735805310e-1,
        1.48753612908506148525e-2,
        7.86869131145613259100e-4,
        1.84631831751005468180e-5,
        1.42151175831644588870e-7,
        2.04426310338993978564e-15,
    ),
)

# Numerator and denominator of the upper tail area divided by exp(-z^2 / 2), constant term first (Hart 1968).
TAIL_AREA_COEFFS = (
    (
        220.206867912376,
        221.213596169931,
        112.079291497871,
        33.912866078383,
        6.37396220353165,
        0.700383064443688,
        3.52624965998911e-2,
    ),
    (
        440.413735824752,
        793.826512519948,
        637.333633378831,
        296.564248779674,
        86.7807322029461,
        16.064177579207,
        1.75566716318264,
        8.83883476483184e-2,
    ),
)


def _rational_function_sql(x: str, polynomials: Sequence[Sequence[float]]) -> str:
    numerator, denominator = (
        reduce(
            lambda acc, coeff: f"({acc} * {x} + {coeff})",
            (f"{coeff!r}D" for coeff in reversed(coeffs)),
        )
        for coeffs in polynomials
    )
    return f"{numerator} / {denominator}"


def normal_quantile(probability: str) -> Column:
    """Return the standard normal quantile (inverse CDF) for a column of probabilities strictly between 0 and 1."""
    p = f"`{probability}`"
    offset = f"({p} - 0.5D)"
    r_central = f"(0.180625D - {offset} * {offset})"
    r_tail = f"sqrt(-ln(least({p}, 1D - {p})))"
    return F.expr(f"""CASE
            WHEN abs({offset}) <= 0.425D THEN {offset} * {_rational_function_sql(r_central, CENTRAL_QUANTILE_COEFFS)}
            WHEN {r_tail} <= 5D THEN signum({offset}) * {_rational_function_sql(f"({r_tail} - 1.6D)", TAIL_QUANTILE_COEFFS)}
            ELSE signum({offset}) * {_rational_function_sql(f"({r_tail} - 5D)", FAR_TAIL_QUANTILE_COEFFS)}
        END""")


def normal_cdf(z_score: str) -> Column:
    """Return the standard normal CDF for a column of z-scores."""
    z = f"`{z_score}`"
    underflow_limit = math.sqrt(-2 * math.log(math.ulp(0.0)))
    tail = f"IF(abs({z}) > {underflow_limit}D, 0D, exp(-{z} * {z} / 2D) * {_rational_function_sql(f'abs({z})', TAIL_AREA_COEFFS)})"
    return F.expr(f"IF({z} > 0D, 1D - {tail}, {tail})")


def kolmogorov_sf(x: Column) -> Column:
    """Return the Kolmogorov distribution's survival function, using whichever of its two series converges faster."""
    odd_series = sum(F.exp(-((k * math.pi) ** 2) / 8 / (x * x)) for k in (1, 3, 5))
    alternating_series = sum(
        (-1) ** (k - 1) * F.exp(-2 * k * k * x * x) for k in range(1, 6)
    )
    return (
        F.when(x >= 1, 2 * alternating_series)
        .when(x > 0, 1 - math.sqrt(2 * math.pi) / x * odd_series)
        .when(x <= 0, 1.0)
    )
