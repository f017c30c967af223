"""Calendar arithmetic as native column expressions."""

from __future__ import annotations

from pyspark.sql import functions as F

# Days in a year and in a month, as used for ages and enrollment rates.
DAYS_PER_YEAR = 365.25
DAYS_PER_MONTH = 365.25 / 12


def calendar_age(birth: F.Column, on: F.Column) -> F.Column:
    """Age in years: whole years + remaining whole months / 12 + remaining days / 365.25.

    A whole month ends on the same day of the month, or on the month's last day when
    the month is shorter (``add_months`` clamps the same way). Null when either date
    is null or ``on`` precedes ``birth``.
    """
    guess = (F.year(on) - F.year(birth)) * 12 + (F.month(on) - F.month(birth))
    months = F.when(F.add_months(birth, guess) > on, guess - 1).otherwise(guess)
    days = F.datediff(on, F.add_months(birth, months))
    age = F.floor(months / 12) + (months % 12) / 12.0 + days / DAYS_PER_YEAR
    return F.when(birth.isNotNull() & on.isNotNull() & (on >= birth), age.cast("double"))


def parse_date(text: F.Column) -> F.Column:
    """``yyyy-MM-dd`` text to a date; blank or invalid text gives null.

    A cast takes a fraction of the time of parsing by a pattern, but also accepts other text, so it gets plain dates only.
    """
    plain = text.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z")
    return F.when(plain, text.try_cast("date")).otherwise(F.try_to_date(F.nullif(text, F.lit("")), "yyyy-MM-dd"))
