"""Half-up rates, means and deviations against exact rational arithmetic."""

from fractions import Fraction
from decimal import ROUND_HALF_UP, Decimal, localcontext

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from orderlens.functions.numbers import exact_decimal, exact_mean, is_total, pct, population_stddev, times_price


def half_up(value: Fraction, places: int) -> float:
    q = Decimal(value.numerator) / Decimal(value.denominator)
    return float(q.quantize(Decimal(1).scaleb(-places), rounding=ROUND_HALF_UP))


@settings(max_examples=25, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 5000), st.integers(1, 5000)).map(lambda t: (min(t), max(t[1], 1))), min_size=1, max_size=40))
def test_pct_rounds_half_up_exactly(spark, pairs):
    df = spark.createDataFrame(pairs, "a long, b long")
    got = [r[0] for r in df.select(pct(F.col("a"), F.col("b"))).collect()]
    assert got == [half_up(Fraction(a * 100, b), 2) for a, b in pairs]


@settings(max_examples=25, deadline=None)
@given(st.lists(st.lists(st.integers(-90, 90), min_size=1, max_size=30), min_size=1, max_size=10))
def test_mean_and_deviation_match_exact_values(spark, groups):
    rows = [(g, x) for g, values in enumerate(groups) for x in values]
    df = spark.createDataFrame(rows, "g int, x int")
    summary = df.groupBy("g").agg(
        exact_mean(F.sum("x"), F.count("x")).alias("mean"),
        population_stddev(F.count("x"), F.sum("x"), F.sum(F.col("x").cast("long") * F.col("x"))).alias("sd"),
    )
    got = {r.g: (r.mean, r.sd) for r in summary.collect()}
    for g, values in enumerate(groups):
        mean = Fraction(sum(values), len(values))
        # Half away from zero, as decimals round.
        expected_mean = half_up(abs(mean), 2) * (1 if mean >= 0 else -1)
        variance = Fraction(sum(v * v for v in values), len(values)) - mean * mean
        assert got[g][0] == expected_mean
        assert abs(got[g][1] - float(variance) ** 0.5) <= 0.005 + 1e-9


def test_rate_of_nothing_is_null(spark):
    df = spark.createDataFrame([(0, 0)], "a long, b long")
    assert df.select(pct(F.col("a"), F.col("b"))).first()[0] is None


def test_decimals_of_any_length_are_compared_and_rounded_exactly(spark):
    rows = [
        (3, "0.000000000001", "0.000000000003"),
        (3, "0.000000000001", "0.000000000004"),
        (1, "1.004999999999", "1.004999999999"),
        (-7, "+12.3456789012345678901", "-86.4197523086419752307"),
        (-7, " -0012.34567890123456789010 ", "86.4197523086419752307"),
        (2, "5", "10.0000000000000"),
        (2, "5", "10.0000000000001"),
        (0, "-1.123456789", "0"),
        (334, "0.0149999999999", "5.0099999999666"),
        (2, "1.5", "3"),
        (2, "1.5e1", "30"),
        (2147483647, "999999.999999999", "2147483646999997.852516353"),
    ]
    df = spark.createDataFrame(rows, "q int, p string, t string")
    got = df.select(is_total(F.col("q"), F.col("p"), F.col("t")), F.round(times_price(F.col("q"), F.col("p")), 2), F.round(exact_decimal(F.col("t")), 2)).collect()
    for (q, p, t), (same, product, total) in zip(rows, got):
        with localcontext(prec=60):
            assert same == (q * Decimal(p.strip()) == Decimal(t)), (q, p, t)
            assert product == (q * Decimal(p.strip())).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
            assert total == Decimal(t).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
