"""Display text for numbers, percents and p-values, as native column expressions.

Values are rounded half-to-even (``bround``) before being printed, so the text
agrees with rounding of the decimal value.
"""

from __future__ import annotations

from pyspark.sql import functions as F


def format_number(x: F.Column, digits: int = 1) -> F.Column:
    """Fixed notation with ``digits`` decimals when 10^-d <= |x| <= 10^(d+2); "0" for zero;
    otherwise scientific with ``digits`` decimals in the mantissa (1234.5 -> 1.2e+03)."""
    fixed = F.format_string(f"%.{digits}f", F.bround(x, digits))
    sci = F.format_string(f"%.{digits}e", x)
    a = F.abs(x)
    return (
        F.when(x.isNull(), F.lit(None).cast("string"))
        .when(x == 0, F.lit("0"))
        .when((a >= 10.0 ** (-digits)) & (a <= 10.0 ** (digits + 2)), fixed)
        .otherwise(sci)
    )


def format_quantile(x: F.Column, digits: int = 1) -> F.Column:
    """A number formatted as above and read back, so 3.0 prints as 3 and 1234.5 as 1200."""
    back = format_number(x, digits).cast("double")
    whole = back == F.floor(back)
    return F.when(back.isNull(), F.lit(None).cast("string")).when(whole, back.cast("long").cast("string")).otherwise(
        F.regexp_replace(F.format_string("%.10f", back), r"\.?0+$", "")
    )


def format_percent(p: F.Column, digits: int = 0) -> F.Column:
    """Exactly 0 or 100 as is; below 10^-d shows "<1" style, above 100 - 10^-d shows ">99" style."""
    step = 10.0 ** (-digits)
    low = f"<{step:g}"
    high = f">{100 - step:g}"
    body = F.format_string(f"%.{digits}f", F.bround(p, digits))
    return (
        F.when(p.isNull(), F.lit(None).cast("string"))
        .when(p == 0, F.lit("0"))
        .when(p == 100, F.lit("100"))
        .when(p < step, F.lit(low))
        .when(p > 100 - step, F.lit(high))
        .otherwise(body)
    )


def format_pvalue(p: F.Column) -> F.Column:
    """"<0.001"; three decimals up to and including 0.1; two decimals up to 0.99; then ">0.99".
    Plain numbers carry a leading space so that the column lines up."""
    return (
        F.when(p.isNull(), F.lit(None).cast("string"))
        .when(p < 0.001, F.lit("<0.001"))
        .when(p <= 0.1, F.concat(F.lit(" "), F.format_string("%.3f", F.bround(p, 3))))
        .when(p <= 0.99, F.concat(F.lit(" "), F.format_string("%.2f", F.bround(p, 2))))
        .otherwise(F.lit(">0.99"))
    )
