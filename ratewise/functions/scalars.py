"""Column expressions shared by the jobs: text cleaning, date parts, bands, tariffs.

All are built-in Spark SQL expressions, so they run inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Year at which insured, driver and car ages are measured (the policy year of the data).
AS_OF_YEAR = 2016

# Matches text made only of white space, Unicode spaces included.
_BLANK = r"^[\p{IsWhite_Space}]*$"
_MONTH_YEAR = r"^(0[1-9]|1[0-2])/[0-9]{4}\z"
_YEAR_MONTH = r"^[0-9]{4}/(0[1-9]|1[0-2])\z"

# Main coverage groups: liability, damage, theft.
COVERAGE_GROUPS = {"liability": "車責", "damage": "車損", "theft": "竊盜"}


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def blank_to_null(c: str | Column) -> Column:
    """Empty or white-space-only text becomes null; other text is kept as is."""
    c = col(c)
    return F.when(~c.rlike(_BLANK), c)


def trimmed(c: str | Column) -> Column:
    """Text with leading and trailing white space (Unicode included) removed."""
    return F.regexp_replace(col(c), r"^[\p{IsWhite_Space}]+|[\p{IsWhite_Space}]+$", "")


def strip_all_space(c: str | Column) -> Column:
    """Text with every white-space character removed; empty becomes null."""
    stripped = F.regexp_replace(col(c), r"[\p{IsWhite_Space}]+", "")
    return F.when(stripped != "", stripped)


def nan_to_null(c: str | Column) -> Column:
    c = col(c)
    return F.when(~F.isnan(c), c)


def month_year_parts(c: str | Column, min_year: int = 1, max_year: int = AS_OF_YEAR) -> tuple[Column, Column]:
    """(month, year) of ``MM/yyyy`` text, both null unless month 01-12 and year in range."""
    c = col(c)
    year = F.substring(c, 4, 4).try_cast("int")
    ok = c.rlike(_MONTH_YEAR) & year.between(min_year, max_year)
    return F.when(ok, F.substring(c, 1, 2).try_cast("int")), F.when(ok, year)


def valid_month_year(c: str | Column, min_year: int = 1, max_year: int = AS_OF_YEAR) -> Column:
    """The text itself when it reads ``MM/yyyy`` with a valid month and year in range, else null."""
    _, year = month_year_parts(c, min_year, max_year)
    return F.when(year.isNotNull(), col(c))


def year_month_parts(c: str | Column) -> tuple[Column, Column]:
    """(year, month) of ``yyyy/MM`` text, null unless the month is 01-12."""
    c = col(c)
    ok = c.rlike(_YEAR_MONTH)
    return F.when(ok, F.substring(c, 1, 4).try_cast("int")), F.when(ok, F.substring(c, 6, 2).try_cast("int"))


def age_from_birth(c: str | Column) -> Column:
    """Age in the as-of year from ``MM/yyyy`` birth text (year 1-2016), else null."""
    _, year = month_year_parts(c)
    return F.lit(AS_OF_YEAR) - year


def age_class(age: Column) -> Column:
    """Six age bands: <20, <25, <30, <60, <70, >=70 -> 0..5; null stays null."""
    return (
        F.when(age < 20, 0)
        .when(age < 25, 1)
        .when(age < 30, 2)
        .when(age < 60, 3)
        .when(age < 70, 4)
        .when(age >= 70, 5)
    )


def age_group_label(age: Column) -> Column:
    """Labelled age bands; a missing age falls in the 30-60 band."""
    return (
        F.when(age.isNull(), "bt3060")
        .when(age < 20, "le20")
        .when(age < 25, "bt2025")
        .when(age < 30, "bt2530")
        .when(age < 60, "bt3060")
        .when(age < 70, "bt6070")
        .otherwise("mr70")
    )


# Engine size classes: upper edges of bands 1..10 in cc; above the last edge is 11.
ENGINE_CLASS_EDGES = [500, 600, 1200, 1800, 2400, 3000, 4200, 5400, 6600, 7800]


def engine_class(e: Column) -> Column:
    expr = None
    for i, edge in enumerate(ENGINE_CLASS_EDGES, start=1):
        expr = F.when(e <= edge, i) if expr is None else expr.when(e <= edge, i)
    return expr.when(e > ENGINE_CLASS_EDGES[-1], len(ENGINE_CLASS_EDGES) + 1)


def motor_car_truck(q: Column) -> Column:
    """1 motorcycle (2 <= seats < 3), 2 car (3-9), 3 truck (> 9); below 2 or null -> null."""
    return F.when((q >= 2) & (q < 3), 1).when((q >= 3) & (q <= 9), 2).when(q > 9, 3)


def motorcycle_type(q: Column, e: Column) -> Column:
    """0 light motorcycle (seats <= 2, engine <= 50), 2 heavy (engine > 250); else null."""
    return F.when((q <= 2) & (e <= 50), 0).when((q <= 2) & (e > 250), 2)


def car_mgf_group(car_age: Column) -> Column:
    return (
        F.when(car_age.isNull() | (car_age < 0), None)
        .when(car_age == 0, "yr0")
        .when(car_age == 1, "yr1")
        .when(car_age == 2, "yr2")
        .when(car_age == 3, "yr3")
        .otherwise("yr4+")
    )


def car_age_group(car_age: Column) -> Column:
    return (
        F.when(car_age.isNull() | (car_age < 0), None)
        .when(car_age == 0, "yr0")
        .when(car_age == 1, "yr1")
        .when(car_age == 2, "yr2")
        .otherwise("yr3+")
    )


def seat_group(q: Column) -> Column:
    return F.when(q.isNull(), None).when(q <= 2, "1-2").when(q <= 3, "3").when(q <= 9, "4-9").otherwise("10+")


def displacement_group(e: Column) -> Column:
    return (
        F.when(e.isNull(), None)
        .when(e < 1000, "1-L")
        .when(e <= 1400, "1-1.4L")
        .when(e <= 1800, "1.4-1.8L")
        .when(e <= 2000, "1.8-2L")
        .when(e <= 2500, "2-2.5L")
        .when(e <= 3000, "2.5L-3L")
        .when(e <= 4000, "3-4L")
        .otherwise("4+L")
    )


# Sex-by-age tariff coefficients, age classes 0..5 (see age_class).
THIRD_HUMAN_COEFFICIENT = {
    "1": [1.89, 1.74, 1.15, 1, 1.07, 1.07],
    "2": [1.7, 1.57, 1.04, 0.9, 0.96, 0.96],
}
HUMAN_COEFFICIENT = {
    "1": [2.5, 2.3, 1.47, 1, 1.05, 1.05],
    "2": [1.66, 1.53, 1.06, 0.92, 0.79, 0.79],
}


def tariff(table: dict[str, list[float]], sex: Column, cls: Column) -> Column:
    """Look up a sex x age-class tariff; unknown sex or null class gives null."""
    expr = None
    for s, values in table.items():
        for k, v in enumerate(values):
            cond = (sex == s) & (cls == k)
            expr = F.when(cond, F.lit(float(v))) if expr is None else expr.when(cond, F.lit(float(v)))
    return expr


def flag(cond: Column) -> Column:
    """1 when the condition holds, else 0 (null counts as false)."""
    return F.when(cond, 1).otherwise(0)
