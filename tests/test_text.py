import pytest

from meterflow.functions.text import lowercase, tokenize

TOKENS = [
    ("a,b", ["a", "b"]),
    ("a,,b", ["a", "", "b"]),
    ("a,b,,", ["a", "b"]),
    (",a", ["", "a"]),
    ("a, b", ["a", " b"]),
    ("a,\n", ["a", "\n"]),
    ("", [""]),
    (",,,", []),
    ("a,b,,\n", ["a", "b", "", "\n"]),
    ("Lo, lo ,LO", ["Lo", " lo ", "LO"]),
    ("é,ß,,", ["é", "ß"]),
    ("a\r\n,b", ["a\r\n", "b"]),
    (",", []),
    (" ", [" "]),
]


@pytest.mark.parametrize("text,expected", TOKENS)
def test_split_rules(spark, text, expected):
    df = spark.createDataFrame([(text,)], "value string")
    rows = tokenize(df, "value").orderBy("pos").collect()
    assert [r.word for r in rows] == expected
    assert [r.pos for r in rows] == list(range(1, len(expected) + 1))


def test_lowercase_keeps_spaces(spark):
    df = spark.createDataFrame([("CPU_User",), (" cpu_user",), ("ÄB",)], "n string")
    assert [r.l for r in df.select(lowercase("n").alias("l")).collect()] == ["cpu_user", " cpu_user", "äb"]
