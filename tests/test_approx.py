"""Approximate reports stay within their stated error of the exact answer."""

import os

from tarmac.plans import jobs


def test_quantiles_within_rank_bound(spark, sf01):
    approx = jobs.approx_delay_quantiles_by_origin(spark, sf01).toPandas().set_index("Origin")
    rows = jobs.modelling_table(spark, sf01).select("Origin", "ArrDelay").toPandas()
    for origin, group in rows.groupby("Origin"):
        values = sorted(group.ArrDelay)
        n = len(values)
        assert approx.loc[origin, "flights"] == n
        for col, q in (("p50", 0.5), ("p90", 0.9)):
            v = approx.loc[origin, col]
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks, (origin, col)
            assert min(abs(r - q * n) for r in ranks) <= 0.01 * n + 1


def test_distinct_counts_within_five_percent(spark, sf01):
    flights = spark.read.parquet(os.path.join(sf01, "flight_records.parquet")).toPandas()
    tails = jobs.approx_distinct_tails_by_carrier(spark, sf01).toPandas()
    exact = flights.groupby(["UniqueCarrier", "Year"]).TailNum.nunique()
    for r in tails.itertuples():
        assert abs(r.tails - exact[(r.UniqueCarrier, r.Year)]) <= 0.05 * exact[(r.UniqueCarrier, r.Year)]
    months = jobs.approx_distinct_origins_by_month(spark, sf01).toPandas()
    exact = flights.groupby(["Year", "Month"]).Origin.nunique()
    for r in months.itertuples():
        assert abs(r.origins - exact[(r.Year, r.Month)]) <= 0.05 * exact[(r.Year, r.Month)]
