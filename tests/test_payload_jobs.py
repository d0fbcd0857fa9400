"""Payload jobs against plain-Python versions computed with pyarrow."""

import pytest

import bruteforce
import compare
from batchferry.streaming import jobs


@pytest.fixture(params=["sf0.01", "odd"])
def data_dir(request, data_root):
    return f"{data_root}/{request.param}"


def test_payloads_decode_in_any_sql(spark, odd):
    from batchferry.operators.sql_functions import register
    from batchferry.plans.tables import load

    register(spark)
    received = load(spark, odd, "payloads").join(load(spark, odd, "datasets").select("dataset_id", "schema_ddl"), "dataset_id", "left")
    counts = "SELECT payload_id, count(*) FROM decode_payloads(TABLE({received})) GROUP BY payload_id"
    ddls = {d["dataset_id"]: d["schema_ddl"] for d in bruteforce.table(odd, "datasets")}
    valid = ((p, n) for p, _, n in bruteforce.parsed_payloads(odd) if n and p["dataset_id"] in ddls)
    expected = [(p["payload_id"], n) for p, n in valid if bruteforce.status(p, ddls[p["dataset_id"]])[0] == "valid"]
    assert not compare.diff(spark.sql(counts, received=received), expected)


#: Tables and datasets in them that have streams with invalid batches.
WITH_FAILURES = [("sf0.1", 1007), ("odd", 1012)]
