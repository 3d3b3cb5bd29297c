"""Which texts count as JSON arrays; the broken ones are made up for the test."""

from __future__ import annotations

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from marquee.functions.json_lists import is_array_of_objects, parse_list

GOOD = ['[]', ' [ ] ', '[{"id":1}]', '\n[{"id":1},\n{"id":"2"}]\r\n', '[{"id":1,"x":[1,{"y":"]"}]}]', '[{"id":"a, b}] c"}]']
BROKEN = ['', ' ', 'x', '{"id":1}', '[{"id":1}', '[{"id":1}]x', '[{"id":1}] [2]', '[{"id":1}]]', "[{'id':1}]", '"text"', 'null', '7',
          '[{"id":1}],[{"id":2}]', '[{"id":1}],"x":2', '[{"id":1}],"end":1,"v":[]']


def test_validation(spark):
    texts = GOOD + BROKEN + ['[1]', '["a"]', '[null]', '[{"id":1},2]', '[[]]']
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select("t", is_array_of_objects("t")).collect()
    assert {t for t, ok in rows if ok} == set(GOOD)


def test_parsing_takes_whole_arrays(spark):
    df = spark.createDataFrame([(t,) for t in [*GOOD, None]], "t string")
    rows = df.select("t", parse_list("t", "array<struct<id:string>>", "t").alias("v")).collect()
    assert [None if v is None else len(v) for _, v in rows] == [0, 0, 1, 2, 1, 1, None]


@pytest.mark.parametrize("text", BROKEN)
def test_parsing_fails_on_anything_else(spark, text):
    df = spark.createDataFrame([(text,)], "t string")
    with pytest.raises((PySparkException, Py4JJavaError)):
        df.select(parse_list("t", "array<struct<id:string>>", "t")).collect()
