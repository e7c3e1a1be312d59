"""Properties that must hold whatever the data or its partitioning."""

from __future__ import annotations

import random
from fractions import Fraction

from pyspark.sql import functions as F

from tarmac.functions.rounding import rounded_ratio
from tarmac.operators import cleaning
from tarmac.plans import reports
from tarmac.sources import tables as sources


def half_up_hundredths(total: int, count: int) -> float:
    """Exact reference: total / count hundredths rounded half away from zero."""
    exact = Fraction(abs(total), count)
    whole = int(exact)
    if exact - whole >= Fraction(1, 2):
        whole += 1
    return (whole if total >= 0 else -whole) / 100


def test_rounded_ratio_is_exact(spark):
    rng = random.Random(11)
    pairs = [(201, 200), (-201, 200), (-1, 10), (0, 7), (5, 10), (-5, 10)]
    for _ in range(300):
        count = rng.choice([1, 2, 3, 7, 200, 10**6, 8 * 10**10, rng.randint(1, 10**12)])
        pairs.append((rng.randint(-10**15, 10**15), count))
        # Near ties: totals within one of an exact half.
        base = count * rng.randint(-10**4, 10**4) + count // 2
        pairs.append((base + rng.choice([-1, 0, 1]), count))
    df = spark.createDataFrame(pairs, "t long, n long")
    exact = df.withColumn("minutes", F.expr("cast(t AS DECIMAL(20,0)) * 0.01").cast("decimal(38,16)"))
    got = [(r["t"], r["n"], r["m"]) for r in exact.select("t", "n", rounded_ratio("minutes", "n").alias("m"))
           .collect()]
    for total, count, value in got:
        assert value == half_up_hundredths(total, count), (total, count, value)
        assert str(value) != "-0.0"


def test_reports_do_not_depend_on_partitioning(spark, sf0001):
    lines = sources.flight_lines(spark, sf0001)
    for build in (reports.top_airports, reports.best_carriers, reports.origin_carrier_delay,
                  reports.route_carrier_delay, reports.punctual_legs):
        one = build(cleaning.refine_flights(lines.coalesce(1))).collect()
        many = build(cleaning.refine_flights(lines.repartition(7, F.col("line_id")))).collect()
        assert sorted(map(tuple, one), key=str) == sorted(map(tuple, many), key=str)
