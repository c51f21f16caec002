"""Running totals over ranges, and the inequality figures built on them."""

import math
import random

from cohortline.operators.enrich import percent_rank_by_histogram, percent_rank_window
from cohortline.operators.inequality import inequality


def test_rank_of_a_continuous_measure_equals_the_window(spark):
    rng = random.Random(2)
    rows = [(i, rng.choice(["a", "a", "a", "b", None]), rng.choice([None, rng.random(), 0.5])) for i in range(4000)]
    df = spark.createDataFrame(rows, "i int, g string, v double")
    exact = percent_rank_window(df, ["g"], "v", "p", places=None).collect()
    ranged = percent_rank_by_histogram(df, ["g"], "v", "p", places=None, max_broadcast_rows=100).collect()
    assert sorted(map(repr, exact)) == sorted(map(repr, ranged))


def plain_inequality(values):
    n, top = len(values), -(-len(values) // 10)
    gini = math.fsum(abs(x - y) for x in values for y in values) / (2 * n * math.fsum(values))
    return n, gini, math.fsum(sorted(values)[n - top :]) / math.fsum(values)


def test_inequality_equals_all_pairs(spark):
    rng = random.Random(4)
    groups = {
        "most": [round(rng.lognormvariate(10, 1), rng.choice([-3, 2])) + 1 for _ in range(900)],
        None: [float(rng.randint(1, 9)) for _ in range(41)],
        "equal": [7.0] * 12,
        "one": [3.5],
        "huge": [1e308, 1e308, 5e307],
        "tenth": [1.0] * 9 + [11.0],
    }
    df = spark.createDataFrame([(g, v) for g, values in groups.items() for v in values], "race string, income double")
    found = {r.race: (r.rows, r.gini, r.top_tenth_share) for r in inequality(df, "race", "income").collect()}
    assert found.keys() == groups.keys()
    for group, values in groups.items():
        n, gini, share = plain_inequality([v / max(values) for v in values])
        assert found[group][0] == n
        assert abs(found[group][1] - gini) < 5.1e-5 and abs(found[group][2] - share) < 5.1e-5
    assert inequality(df.limit(0), "race", "income").isEmpty()
