"""Exact quartiles agree with numpy's linear interpolation on random columns, including the
narrowing path (small bracket limit), ties and NaN."""

import math

import numpy as np
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from martkit.operators.stats import exact_quantiles, long_values

values = st.lists(st.one_of(st.integers(-50, 50).map(float), st.floats(-1e6, 1e6, allow_nan=False),
                            st.just(float("nan"))), min_size=1, max_size=300)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(values)
def test_matches_numpy(spark, xs):
    df = spark.createDataFrame([(x,) for x in xs], "v double").repartition(3)
    probs = (0.0, 0.25, 0.5, 0.75, 1.0)
    rows = exact_quantiles(long_values(df, ["v"]), probs, accuracy=50, grid=10, max_bracket_rows=8).collect()
    clean = [x for x in xs if not math.isnan(x)]
    if not clean:
        assert rows == []
        return
    got = rows[0]
    for p in probs:
        assert math.isclose(got[f"q{int(p * 100)}"], float(np.quantile(clean, p)), rel_tol=1e-9, abs_tol=1e-9)
