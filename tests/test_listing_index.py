"""The listing index against a scan of all listings."""

import random

import pytest
from pyspark.sql import functions as F

from ledgerflow.plans import listing_index, listings

SCHEMA = ("res_id string, price decimal(18,2), city_code string, kind string, "
          "area_name string, residential_name string, orientation string")
FIELDS = ["area_name", "residential_name", "orientation"]


@pytest.fixture(scope="module")
def stored(spark, tmp_path_factory):
    from decimal import Decimal

    rng = random.Random(3)
    words = ["small", "ring", "lake", "garden", "北苑", "tower", "1", "2", ""]
    rows = [(f"r{i}", Decimal(rng.randrange(1000, 9000)), rng.choice(["hz", "sh"]), "he", rng.choice(["Brand#1", "Brand#2 new", None, "brand 2 2"]),
             " ".join(rng.choices(words, k=rng.randrange(6))), rng.choice(["南", "北", None])) for i in range(6000)]
    root = str(tmp_path_factory.mktemp("index"))
    for part in (rows[:4000], rows[4000:]):  # the second ingest repeats nothing and is searched with the first
        listings.store(spark, spark.createDataFrame(part, SCHEMA), f"{root}/stored",
                       add_to_index=lambda new: listing_index.add_to_index(new, f"{root}/index", FIELDS, block=64))
    return root


@pytest.mark.parametrize("must,must_not,k", [
    ({"area_name": "Brand#2", "residential_name": "small ring"}, {"orientation": "南"}, 100),
    ({"residential_name": "small small 北"}, None, 10), ({"residential_name": "lake"}, {"area_name": "brand"}, 5000),
    ({"area_name": "nowhere"}, None, 5), ({"area_name": "#"}, None, 5)])
def test_index_and_scan_agree(spark, stored, must, must_not, k):
    scan = listings.search(spark.read.parquet(f"{stored}/stored"), "hz", "he", 2900, must, must_not, k)
    found = listing_index.search_index(spark, f"{stored}/index", "hz", "he", 2900, must, must_not, k)
    assert found.orderBy("rank").collect() == scan.orderBy("rank").collect()


def test_a_search_reads_its_own_tokens_only(spark, stored):
    found = listing_index.search_index(spark, f"{stored}/index", "hz", "he", 2900, {"residential_name": "tower"}, k=3)
    folders = {f.split("/postings/")[1].rsplit("/", 1)[0] for f in found.inputFiles() if "/postings/" in f}
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert len(folders) > 2 and "EqualTo(token,tower)" in plan and "bucket#" in plan.split("PartitionFilters")[1]


def test_a_stopped_ingest_is_not_searched(spark, stored, scratch):
    rows = spark.read.parquet(f"{stored}/stored").limit(50)
    listing_index.add_to_index(rows.where("city_code = 'hz'"), scratch, FIELDS)
    before = listing_index.search_index(spark, scratch, "hz", "he", 0, {"area_name": "brand"}, k=100).count()
    lost = spark.read.parquet(f"{scratch}/postings").withColumn("batch", F.lit("stopped"))
    lost.write.mode("append").partitionBy("city_code", "kind", "bucket").parquet(f"{scratch}/postings")
    assert listing_index.search_index(spark, scratch, "hz", "he", 0, {"area_name": "brand"}, k=100).count() == before > 0
