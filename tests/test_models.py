import numpy as np
import pandas as pd

from meterflow.operators import regression as rg


def test_linear_fit_recovers_planted_weights_and_skips_dependent_series(spark):
    rng = np.random.default_rng(5)
    # Made-up series: "a" follows known weights, "b" has a constant feature.
    n = 200
    x = rng.normal(size=(n, 3))
    y = 1.5 + x @ np.array([2.0, -1.0, 0.5]) + rng.normal(scale=1e-3, size=n)
    a = pd.DataFrame({"k": "a", "t": x[:, 0], "h": x[:, 1], "w": x[:, 2], "y": y})
    b = a.assign(k="b", w=3.0)
    df = spark.createDataFrame(pd.concat([a, b]))
    coefs = {r["k"]: r for r in rg.fit_linear_per_key(df, ["k"], ["t", "h", "w"], "y").collect()}
    assert set(coefs) == {"a"}
    got = [coefs["a"][c] for c in ["intercept", "b_t", "b_h", "b_w"]]
    assert np.allclose(got, [1.5, 2.0, -1.0, 0.5], atol=1e-2)
