"""Cluster sizing settings."""

from ledgerflow.session import apply_conf, scale_conf


def test_scale_conf_sizes_partitions_from_input():
    big = scale_conf(100 * 2**40, cores=8000)
    assert big["spark.sql.shuffle.partitions"] == "65536"      # capped: 100 TB / 256 MB is 409,600
    mid = scale_conf(1 * 2**40, cores=800)
    assert mid["spark.sql.shuffle.partitions"] == "4096"        # 1 TB / 256 MB
    small = scale_conf(10 * 2**20, cores=64)
    assert small["spark.sql.shuffle.partitions"] == "128"       # two waves over the cores
    assert big["spark.sql.adaptive.skewJoin.enabled"] == "true"


def test_apply_conf_sets_runtime_settings(spark):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        apply_conf(spark, {"spark.sql.shuffle.partitions": "13"})
        assert spark.conf.get("spark.sql.shuffle.partitions") == "13"
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
