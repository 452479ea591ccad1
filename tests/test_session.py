from lakekit.session import TARGET_PARTITION_BYTES, sizing_conf


def test_sizing_grows_with_input_and_keeps_a_floor():
    big = sizing_conf(100 * 2**40, 8000)
    assert int(big["spark.sql.shuffle.partitions"]) == 100 * 2**40 // TARGET_PARTITION_BYTES
    small = sizing_conf(10**6, 8)
    assert small["spark.sql.shuffle.partitions"] == "16"
    assert small["spark.sql.files.maxPartitionBytes"] == str(TARGET_PARTITION_BYTES)
