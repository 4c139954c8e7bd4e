"""The history of feed fields.  All records are made up for the tests."""

import datetime as dt

from pyspark.sql import types as T

from lakeledger.sources.landing import MERCHANT_LANDING_SCHEMA, USER_LANDING_SCHEMA
from lakeledger.sources.schema_history import SIGHTINGS, extend_history, schema_history
from lakeledger.sources.tables import AppendTable

T1, T2, T3 = (dt.datetime(2024, 1, day) for day in (1, 2, 3))


def found(history, columns):
    return {(r.field_name, r.field_type): tuple(r)[2:] for r in schema_history(history, columns).collect()}


def test_new_keys_and_types_come_with_their_first_file(spark, tmp_path):
    history = AppendTable(spark, str(tmp_path), T.StructType.fromDDL(SIGHTINGS))
    first = [("b.json", 0, T1, '{"id": "1", "n": 1.5}'), ("a.json", 0, T1, '{"id": "2", "o": {"x": 1}, "l": []}')]
    second = [("c.json", 0, T2, '{"id": null, "n": "7", "Id": true}'), ("c.json", 0, T2, '{"id": null}'),
              ("d.json", 0, T3, "no json")]
    extend_history(history, spark.createDataFrame(first, MERCHANT_LANDING_SCHEMA))
    for _ in range(2):
        extend_history(history, spark.createDataFrame([*first, *second], MERCHANT_LANDING_SCHEMA))
    expected = {
        ("id", "string"): (True, "a.json", T1, T1, 2), ("n", "number"): (False, "b.json", T1, T1, 1),
        ("o", "object"): (False, "a.json", T1, T1, 1), ("l", "array"): (False, "a.json", T1, T1, 1),
        ("id", "null"): (True, "c.json", T2, T2, 1), ("n", "string"): (False, "c.json", T2, T2, 1),
        ("Id", "boolean"): (False, "c.json", T2, T2, 1)}
    assert found(history, ["id"]) == expected
    extend_history(history, spark.createDataFrame([], MERCHANT_LANDING_SCHEMA))
    assert found(history, ["id"]) == expected


def test_header_lines_name_the_fields_of_text_files(spark, tmp_path):
    history = AppendTable(spark, str(tmp_path), T.StructType.fromDDL(SIGHTINGS))
    lines = [("u1", 0, T2, "id|name"), ("u1", 1, T2, "x|y|z"), ("u0", 0, T1, "name|id|")]
    extend_history(history, spark.createDataFrame(lines, USER_LANDING_SCHEMA))
    assert found(history, ["id", "name"]) == {
        ("id", "string"): (True, "u0", T1, T2, 2), ("name", "string"): (True, "u0", T1, T2, 2),
        ("", "string"): (False, "u0", T1, T1, 1)}
