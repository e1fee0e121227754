"""Log payload decoding: one reason per payload, values exactly as sent."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from eventlens.functions.payload import decode_log_payload

# Payloads made up for the test, covering each rule of the decoder.
CASES = [
    (b'{"ip":"10.0.0.1","name":"login","occurTime":1000}', None, "10.0.0.1", "login", 1000),
    (b'{ "occurTime" : 12, "name" : "x", "ip" : "y" }', None, "y", "x", 12),
    (b'{"ip":"a","name":"b","occurTime":"12"}', None, "a", "b", 12),
    (b'{"ip":"a","name":"b","occurTime":" -7 "}', None, "a", "b", -7),
    (b'{"ip":"a","name":"b","occurTime":"+0012"}', None, "a", "b", 12),
    (b'{"occurTime":-9223372036854775808}', None, None, None, -(2**63)),
    (b'{"occurTime":9223372036854775807,"extra":[1,2]}', None, None, None, 2**63 - 1),
    (b'{"ip":5,"name":null,"occurTime":1}', None, None, None, 1),
    (b'{"ip":"caf\\u00e9 ","name":"  ","occurTime":1}', None, "café ", "  ", 1),
    (b'  {"occurTime":1}\n', None, None, None, 1),
    (None, "no_payload", None, None, None),
    (b"", "no_payload", None, None, None),
    (b"{bad", "not_json", None, None, None),
    (b'{"ip":"a","occurTime":12', "not_json", None, None, None),
    (b'["a","b",12]', "not_json", None, None, None),
    (b'[{"occurTime":12}]', "not_json", None, None, None),
    (b"null", "not_json", None, None, None),
    (b'{"occurTime":12} x', "not_json", None, None, None),
    (b'{"occurTime":12}{"a":1}', "not_json", None, None, None),
    (b'{"occurTime":12},{"a":1}', "not_json", None, None, None),
    (b'{"occurTime":12}]{}', "not_json", None, None, None),
    (b'{"name":"a\tb","occurTime":1}', "not_json", None, None, None),
    (b"{'occurTime':1}", "not_json", None, None, None),
    (b'{"occurTime":012}', "not_json", None, None, None),
    (b'{"occurTime":NaN}', "not_json", None, None, None),
    (b'\xff\xfe{"occurTime":1}', "not_json", None, None, None),
    (b"{}", "no_time", None, None, None),
    (b'{"ip":"a","name":"b"}', "no_time", None, None, None),
    (b'{"occurTime":null}', "no_time", None, None, None),
    (b'{"OccurTime":1}', "no_time", None, None, None),
    (b'{"occurTime":1.0}', "bad_time", None, None, None),
    (b'{"occurTime":1e3}', "bad_time", None, None, None),
    (b'{"occurTime":"n/a"}', "bad_time", None, None, None),
    (b'{"occurTime":"12.5"}', "bad_time", None, None, None),
    (b'{"occurTime":9223372036854775808}', "bad_time", None, None, None),
    (b'{"occurTime":"99999999999999999999"}', "bad_time", None, None, None),
    (b'{"occurTime":true}', "bad_time", None, None, None),
    (b'{"occurTime":{"ms":1}}', "bad_time", None, None, None),
]


@pytest.fixture(scope="module")
def decoded(spark):
    df = spark.createDataFrame([(i, c[0]) for i, c in enumerate(CASES)], "i int, value binary")
    rows = decode_log_payload(df).orderBy("i").collect()
    return {r["i"]: r for r in rows}


@pytest.mark.parametrize("i", range(len(CASES)))
def test_payload_case(decoded, i):
    _, reason, ip, name, occur = CASES[i]
    r = decoded[i]
    assert (r["reason"], r["ip"], r["name"], r["occur_ms"]) == (reason, ip, name, occur)


def test_decoder_stays_in_the_jvm(spark):
    df = spark.createDataFrame([(b'{"occurTime":1}',)], "value binary")
    plan = decode_log_payload(df).select(F.col("reason"))._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan
