"""The network trainer: its gradient, and a small rule to learn."""

import numpy as np
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F
from slatewise.ml.network import Shape, fit_network, gradient


def test_gradient_is_the_slope_of_the_loss():
    draw, shape = np.random.default_rng(1), Shape(3, 4, indicators=False)
    flat, x, y = draw.normal(size=shape.size), draw.normal(size=(20, 3)), draw.integers(0, 2, 20).astype(float)
    loss = lambda w: gradient(shape, w, x, y)[1] / len(y)
    slopes = [(loss(flat + step) - loss(flat - step)) / 2e-5 for step in 1e-5 * np.eye(shape.size)]
    assert np.allclose(gradient(shape, flat, x, y)[0], slopes, atol=1e-5)


def test_network_learns_when_both_inputs_are_on(spark):
    rows = spark.range(20000).selectExpr("array(cast(id % 2 as int), cast(2 + shiftright(id, 1) % 2 as int)) as inputs", "cast(id % 4 = 3 as int) as y")
    model = fit_network(rows.repartition(2), "inputs", "y", Shape(4, 8, indicators=True), seed=7, passes=40, least_gain=-1)
    scored = model.transform(rows).select("y", vector_to_array("probability")[1].alias("p"))
    assert scored.where((F.col("p") > 0.5) != (F.col("y") == 1)).count() == 0
