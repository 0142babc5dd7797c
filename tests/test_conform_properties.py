"""Property test of the conform operator: no landed value is lost.

Schemas and rows are generated (made up for the test): every non-NULL value of
a file column ends up either in its typed target column or in the rescue JSON.
"""

from __future__ import annotations

import json

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import types as T

from tripflow.operators.rescue import conform_to_target, keeps_value, match_columns

TYPES = {"int": T.IntegerType(), "bigint": T.LongType(), "double": T.DoubleType(), "string": T.StringType()}
TARGET = T.StructType(
    [
        T.StructField("VendorID", T.IntegerType()),
        T.StructField("passenger_count", T.LongType()),
        T.StructField("total_amount", T.DoubleType()),
        T.StructField("flag", T.StringType()),
    ]
)
NAMES = ["VendorID", "vendorid", "passenger_count", "total_amount", "flag", "extra_fee"]


def value_for(dtype: str, n: int):
    return {"int": n, "bigint": n * 1000, "double": n + 0.25, "string": f"v{n}"}[dtype]


@st.composite
def landed(draw):
    names = draw(st.lists(st.sampled_from(NAMES), min_size=1, max_size=4, unique_by=str.lower))
    types = [draw(st.sampled_from(sorted(TYPES))) for _ in names]
    rows = draw(
        st.lists(
            st.lists(st.one_of(st.none(), st.integers(min_value=-5, max_value=5)), min_size=len(names),
                     max_size=len(names)),
            min_size=1, max_size=4,
        )
    )
    data = [tuple(None if v is None else value_for(t, v) for v, t in zip(r, types)) for r in rows]
    schema = T.StructType([T.StructField(n, TYPES[t]) for n, t in zip(names, types)])
    return schema, data


@settings(max_examples=25, deadline=None)
@given(landed())
def test_no_value_is_lost(spark, case):
    schema, data = case
    out = conform_to_target(spark.createDataFrame(data, schema), TARGET).collect()
    pairs, extras = match_columns(schema, TARGET)
    source_of = {t.name: f for t, f in pairs if f is not None}
    for row_in, row_out in zip(data, out):
        rescued = json.loads(row_out["_rescued_data"]) if row_out["_rescued_data"] else {}
        values = dict(zip(schema.fieldNames(), row_in))
        expected_rescue = {}
        for t in TARGET.fields:
            f = source_of.get(t.name)
            if f is None:
                assert row_out[t.name] is None
            elif keeps_value(f.dataType, t.dataType):
                assert row_out[t.name] == values[f.name]
            else:
                assert row_out[t.name] is None
                if values[f.name] is not None:
                    expected_rescue[t.name] = values[f.name]
        for f in extras:
            if values[f.name] is not None:
                expected_rescue[f.name] = values[f.name]
        assert rescued == expected_rescue
        assert (row_out["_rescued_data"] is None) == (not expected_rescue)
