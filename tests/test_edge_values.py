"""Hand-written cases at the edges of text and group handling."""

from __future__ import annotations

from aerolag.functions.columns import well_formed_airport


def test_a_line_break_is_not_part_of_an_airport_code(spark):
    codes = spark.createDataFrame([("ABC",), ("ABC\n",)], "code string")
    assert [r[0] for r in codes.select(well_formed_airport("code")).collect()] == [True, False]
