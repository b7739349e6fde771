"""Property checks over generated values; each example runs as one small Spark job."""

from __future__ import annotations

import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from borrowlens import spec
from borrowlens.functions.casts import lenient_float
from borrowlens.functions.codes import encode
from borrowlens.functions.messages import decoded_fields, message_json
from borrowlens.operators.repair import order_key, repair, sentinel_repair

SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
texts = st.one_of(st.none(), st.text(max_size=12), st.sampled_from(list(spec.OCCUPATION_CODES) + ["_______", ""]))


@SETTINGS
@given(values=st.lists(texts, min_size=1, max_size=30))
def test_encoders_never_return_null(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "s string")
    got = [r[0] for r in df.select(encode(F.col("s"), spec.OCCUPATION_CODES, spec.OCCUPATION_DEFAULT)).collect()]
    assert got == [spec.OCCUPATION_CODES.get(v, spec.OCCUPATION_DEFAULT) if v is not None else -1 for v in values]


@SETTINGS
@given(rows=st.lists(st.tuples(texts, texts), min_size=1, max_size=20))
def test_decoding_undoes_encoding(spark, rows):
    fields = ["id", "age"]
    df = spark.createDataFrame(rows, "id string, age string")
    back = df.select(*decoded_fields(F.encode(message_json(fields), "UTF-8"), fields)).collect()
    assert [tuple(r) for r in back] == [tuple("" if v is None else v for v in row) for row in rows]


decimals = st.builds(
    lambda sign, whole, frac, exp: f"{sign}{whole}{frac}{exp}",
    st.sampled_from(["", "+", "-"]),
    st.integers(min_value=0, max_value=10**9).map(str),
    st.one_of(st.just(""), st.integers(min_value=0, max_value=10**6).map(lambda x: f".{x}")),
    st.one_of(st.just(""), st.integers(min_value=-30, max_value=30).map(lambda x: f"e{x}")),
)


@SETTINGS
@given(values=st.lists(decimals, min_size=1, max_size=30))
def test_lenient_float_reads_decimals_like_python(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "s string")
    got = [r[0] for r in df.select(lenient_float(F.col("s"), "double")).collect()]
    for text, value in zip(values, got):
        assert value is not None and math.isclose(value, float(text), rel_tol=1e-15), text


@SETTINGS
@given(
    rows=st.lists(
        st.tuples(st.one_of(st.none(), st.integers(min_value=10, max_value=90)), st.sampled_from(["Doctor", "Lawyer", "_______", None])),
        min_size=1,
        max_size=25,
    )
)
def test_repair_equals_whole_frame_window(spark, rows):
    data = [(f"r{i:03d}", None if a is None else str(a), occ) for i, (a, occ) in enumerate(rows)]
    df = spark.createDataFrame(data, "id string, age string, occupation string")
    got = repair(df, [sentinel_repair()], order_key(age_is_text=True)).orderBy("id").collect()
    # The literal whole-frame window the repair replaces; (age, id) makes the order unique.
    frame = Window.orderBy(F.col("age").cast("float").asc_nulls_first(), "id").rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    last = F.last("occupation", ignorenulls=True).over(frame)
    want = df.withColumn("occupation", F.coalesce(F.when(F.col("occupation") == "_______", last), "occupation")).orderBy("id").collect()
    assert [r["occupation"] for r in got] == [r["occupation"] for r in want]
