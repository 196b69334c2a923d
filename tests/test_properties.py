"""Properties: parsers against plain Python versions, partition independence, history intervals."""

import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from appmart.functions import installs_digits, installs_strict, price_from_text
from appmart.operators import history as h
from appmart.plans import serving
from appmart.sources.tables import read_table

TEXT = st.one_of(
    st.none(),
    st.text(alphabet="0123456789+,.-$€ MkFre", max_size=12),
    st.sampled_from(["1,000,000+", "10M+", "1000.0", "-5", "", "Free", "4,99 €", "$4.99", "1.2.3"]),
)


def _strict(text):
    if text is None:
        return 0
    rest = text.replace("+", "").replace(",", "")
    if re.fullmatch(r"-?[0-9]+", rest) and -(2 ** 63) <= int(rest) < 2 ** 63:
        return int(rest)
    return 0


def _digits(text):
    if text is None:
        return None
    kept = re.sub(r"[^0-9]", "", text)
    return int(kept) if kept and int(kept) < 2 ** 63 else None


def _price(text):
    if text is None:
        return 0.0
    kept = re.sub(r"[^0-9.]", "", text)
    return float(kept) if re.fullmatch(r"[0-9]+(\.[0-9]*)?|\.[0-9]+", kept) else 0.0


@settings(max_examples=5, deadline=None)
@given(st.lists(TEXT, min_size=1, max_size=40))
def test_install_and_price_parsers_match_plain_python(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "x string")
    rows = df.select(installs_strict("x"), installs_digits("x"), price_from_text("x")).collect()
    for value, row in zip(values, rows):
        assert tuple(row) == (_strict(value), _digits(value), _price(value)), value


def test_kpis_do_not_depend_on_partition_count(spark, small):
    results = []
    for partitions in ("1", "7"):
        spark.conf.set("spark.sql.shuffle.partitions", partitions)
        results.append(sorted(map(tuple, serving._kpis(spark, small).collect()), key=repr))
    spark.conf.set("spark.sql.shuffle.partitions", "4")
    assert results[0] == results[1]


def test_history_intervals_never_overlap(spark, sf001):
    history = h.history_from_runs(h.developer_names_by_run(read_table(spark, sf001, "app_records")))
    a, b = history.alias("a"), history.alias("b")
    overlaps = a.join(
        b,
        (F.col("a.developer_name") == F.col("b.developer_name"))
        & (F.col("a.valid_from") < F.col("b.valid_from"))
        & (F.col("a.valid_to").isNull() | (F.col("a.valid_to") > F.col("b.valid_from"))),
    )
    assert overlaps.count() == 0
    assert history.where(F.col("valid_to").isNull()).groupBy("developer_name").count() \
        .where(F.col("count") > 1).count() == 0


def test_dedup_and_top_n_with_a_key_holding_a_third_of_rows(spark):
    from appmart.operators.dedup import keep_first, keep_top_n

    # Made-up rows: key "hot" and the NULL key each hold about a third of all rows.
    rows = [("hot" if i % 3 == 0 else (None if i % 3 == 1 else f"k{i % 50}"), (i * 7919) % 10007, i)
            for i in range(3000)]
    df = spark.createDataFrame(rows, "k string, v bigint, i bigint").repartition(6)
    first = {r.k: (r.v, r.i) for r in keep_first(df, ["k"], ["v", "i"]).collect()}
    expected = {}
    for k, v, i in rows:
        if k not in expected or (v, i) < expected[k]:
            expected[k] = (v, i)
    assert first == expected
    top = keep_top_n(df, ["k"], [F.desc("v"), "i"], 5).where(F.col("k") == "hot").orderBy("rank").collect()
    want = sorted(((v, i) for k, v, i in rows if k == "hot"), key=lambda t: (-t[0], t[1]))[:5]
    assert [(r.v, r.i) for r in top] == want and [r.rank for r in top] == [1, 2, 3, 4, 5]
