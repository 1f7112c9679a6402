"""Birth texts that aren't dates, and the signs of hashed characters."""

from __future__ import annotations

from ratewise.functions.scalars import month_year_parts, valid_month_year, year_month_parts


def test_malformed_births_become_null(spark):
    # Made-up texts in the birth column's place.
    texts = ["05/1970", " ", "", "ab/cdef", "1970-05", "05/1970\n", "13/1970", "00/0000", "05/2099", None]
    df = spark.createDataFrame([(t,) for t in texts], "birth string")
    month, year = month_year_parts("birth")
    found = df.select(month.alias("m"), year.alias("y"), valid_month_year("birth").alias("v")).collect()
    assert [tuple(r) for r in found] == [(5, 1970, "05/1970"), *[(None, None, None)] * 9]


def test_malformed_accident_months_become_null(spark):
    df = spark.createDataFrame([("2016/03",), ("2016/13",), ("x",), ("2016/03\n",), (None,)], "month string")
    year, month = year_month_parts("month")
    assert [tuple(r) for r in df.select(year.alias("y"), month.alias("m")).collect()] == [(2016, 3), *[(None, None)] * 4]
