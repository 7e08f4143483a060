from streamtally.session import cluster_conf, join_path, local_path, new_run_dir, shared_root


def test_shared_root_uses_the_checkpoint_folder(spark):
    root = shared_root(spark)
    assert root == spark.sparkContext.getCheckpointDir()
    run = new_run_dir(spark, "job")
    assert run.startswith(root.rstrip("/") + "/job-")
    assert new_run_dir(spark, "job") != run


def test_paths_and_cluster_settings():
    assert join_path("hdfs://nn/base/", "a", "/b/") == "hdfs://nn/base/a/b"
    assert local_path("file:///tmp/x") == "/tmp/x"
    conf = cluster_conf(1000, 4)
    assert conf["spark.sql.shuffle.partitions"] == "12000"
    assert conf["spark.sql.streaming.stateStore.providerClass"].endswith("RocksDBStateStoreProvider")
