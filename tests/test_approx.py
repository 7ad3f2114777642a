import collections
import random


from meterflow.functions.readings import decode_readings
from meterflow.operators.approx import distinct_per_window, frequent_tokens, quantiles_per_window


def test_frequent_tokens_guarantees(spark):
    rng = random.Random(3)
    vocab = [f"w{i}" for i in range(5000)]
    words = []
    for _ in range(60000):
        r = rng.random()
        if r < 0.3:
            words.append("hot")  # one token a third of all
        elif r < 0.34:
            words.append(rng.choice(["warm1", "warm2", "warm3"]))
        elif r < 0.3406:
            words.append("edge")  # about 0.06 %
        else:
            words.append(rng.choice(vocab))
    words += ["", " lo", "lo", "LO"]
    df = spark.createDataFrame([(w,) for w in words], "word string").repartition(6)
    got = {r.word: r.est_total for r in frequent_tokens(df, 0.001, 0.0005).collect()}
    n = len(words)
    true = collections.Counter(words)
    for w, c in true.items():
        if c >= 0.001 * n:
            assert w in got, w
    for w, est in got.items():
        assert true[w] >= 0.0005 * n, w
        assert abs(est - true[w]) <= 0.0005 * n
    assert got["hot"] <= true["hot"]


def test_distinct_hosts_within_five_percent(spark):
    rows = []
    for minute in range(3):
        for h in range(50 * (minute + 1)):
            rows.append((f'{{"name":"a","score":1,"time":{minute * 60000 + h},"tags":{{"host":"h{h}"}}}}',))
    rows.append(('{"name":"a","score":1,"time":200000}',))  # a window without hosts
    r = decode_readings(spark.createDataFrame(rows, "value string"))
    got = {x.start.minute: x.hosts for x in distinct_per_window(r).collect()}
    assert got[3] == 0
    for m, exact in ((0, 50), (1, 100), (2, 150)):
        assert abs(got[m] - exact) <= 0.05 * exact


def test_quantile_ranks(spark):
    rng = random.Random(5)
    scores = [rng.randint(0, 129) for _ in range(5000)] + [None] * 10
    rows = [(f'{{"name":"a","score":{"null" if s is None else s},"time":1000}}',) for s in scores]
    r = decode_readings(spark.createDataFrame(rows, "value string"))
    out = quantiles_per_window(r).first()
    vals = sorted(s for s in scores if s is not None)
    n = len(vals)
    assert out.n == n
    for q, v in ((0.5, out.p50), (0.95, out.p95)):
        assert v in vals
        lo = vals.index(v) + 1
        hi = n - vals[::-1].index(v)
        assert lo <= (q + 0.01) * n and hi >= (q - 0.01) * n
