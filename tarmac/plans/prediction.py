"""Predict arrival delays at departure.

A flight usually arrives about as late as it left, give or take what it makes up
on the way.  The model learns that part from earlier flights: its median over
all of them, then how far the medians of each carrier, airport and departure
hour are from what is already explained.  Medians suit delays, which have long
tails.  Values with few flights are drawn towards zero.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac.session import fresh_path

log = logging.getLogger(__name__)

# What sets flights apart, and how it follows from a flight's columns.
FACTORS = {"carrier": "carrier", "origin": "origin", "dest": "dest", "hour": "dep_time div 100"}


@dataclass
class ArrivalModel:
    """Minutes gained or lost on the way: for all flights, and by value of each factor."""

    overall: float
    effects: dict[str, DataFrame]

    def expected(self, flights: DataFrame) -> DataFrame:
        """Add ``expected``, the minutes that flights with the columns in ``FACTORS`` gain or lose.

        A factor value that is NULL or was never seen counts as usual.
        """
        total: Column = F.lit(self.overall)
        for factor, effect in self.effects.items():
            flights = flights.join(effect, factor, "left")
            total = total + F.coalesce(F.col(f"{factor}_effect"), F.lit(0.0))
        return flights.withColumn("expected", total).drop(*[f"{factor}_effect" for factor in self.effects])


def _median(rows: DataFrame, *keys: str) -> DataFrame:
    """Exact median of ``rest`` and number of rows per key, from counts of equal values."""
    counts = rows.groupBy(*keys, "rest").agg(F.count("*").alias("n"))
    return counts.groupBy(*keys).agg(F.percentile("rest", 0.5, F.col("n")).alias("median"), F.sum("n").alias("n"))


def fit_arrivals(flights: DataFrame, prior_flights: int = 1000) -> ArrivalModel:
    """Learn from ``flights`` that have both delays; without any, nothing is expected.

    ``prior_flights`` is how many flights a factor's value needs before half of
    its own difference counts.  Only tables with a row per carrier, airport or
    hour come out of it.
    """
    spark = flights.sparkSession
    path = fresh_path(spark, "known-arrivals")
    rest = F.round(F.col("arr_delay") - F.col("dep_delay"), 2)
    flights.select(*[F.expr(rule).alias(name) for name, rule in FACTORS.items()], rest.alias("rest")).dropna(subset=["rest"]).write.parquet(path)
    known = spark.read.parquet(path)
    model = ArrivalModel(float(_median(known).first()["median"] or 0.0), {})
    for factor in FACTORS:
        left = model.expected(known).withColumn("rest", F.round(F.col("rest") - F.col("expected"), 2))
        effect = _median(left.dropna(subset=[factor]), factor).select(
            factor, (F.col("median") * F.col("n") / (F.col("n") + prior_flights)).alias(f"{factor}_effect"))
        path = fresh_path(spark, f"{factor}-effect")
        effect.write.parquet(path)
        model.effects[factor] = spark.read.parquet(path)
    return model


def predict_arrivals(flights: DataFrame, cutoff: str) -> DataFrame:
    """Predict the arrival delay of every flight from ``cutoff`` on: ``line_id, arr_delay, predicted_arr_delay``.

    The model learns from flights before that date.  A prediction uses the
    departure delay, the carrier, the airports and the departure time, never the
    arrival.  The log gets its mean absolute error beside that of the departure delay.
    """
    dated = flights.dropna(subset=["flight_date", "dep_delay"])
    model = fit_arrivals(dated.where(F.col("flight_date") < F.lit(cutoff).cast("date")))
    later = dated.where(F.col("flight_date") >= F.lit(cutoff).cast("date")).select(
        "line_id", "dep_delay", "arr_delay", *[F.expr(rule).alias(name) for name, rule in FACTORS.items()])
    guess = F.col("dep_delay") + F.col("expected")
    guess = F.when(F.abs(guess) < float("inf"), guess).otherwise(model.overall)  # a delay too long for a DOUBLE
    path = fresh_path(flights.sparkSession, "predicted-arrivals")
    model.expected(later).select("line_id", "dep_delay", "arr_delay", guess.alias("predicted_arr_delay")).write.parquet(path)
    predicted = flights.sparkSession.read.parquet(path)
    error = predicted.agg(*[F.avg(F.abs(F.col("arr_delay") - F.col(c))) for c in ("predicted_arr_delay", "dep_delay")]).first()
    log.info("mean absolute error of predicted arrival delays: %s minutes; of the departure delay: %s", *error)
    return predicted.drop("dep_delay")
