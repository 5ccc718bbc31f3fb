"""Session helpers: shared folder, workspaces and cluster settings."""

from orderlens.session import cluster_conf, shared_dir, workspace


def test_cluster_conf_scales_with_cores():
    conf = cluster_conf(4000)
    assert conf["spark.sql.shuffle.partitions"] == "12000"
    assert conf["spark.sql.adaptive.enabled"] == "true"
    assert conf["spark.sql.files.maxPartitionBytes"] == conf["spark.sql.adaptive.advisoryPartitionSizeInBytes"] == "256m"
    assert cluster_conf(8)["spark.sql.shuffle.partitions"] == "200"


def test_workspace_is_under_the_shared_folder_and_per_source(spark):
    root = shared_dir(spark)
    a, b = workspace(spark, "/data/a", "silver"), workspace(spark, "/data/b", "silver")
    assert a.startswith(root) and b.startswith(root) and a != b
    assert workspace(spark, "/data/a", "silver") == a
