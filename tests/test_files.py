"""Versioned tables, stream source paths and run folders."""

import os

from clickpulse.session import new_run_dir, scratch_root
from clickpulse.sources.files import committed_versions, current_version, stream_source_path, version_path


def test_readers_skip_unfinished_versions(spark, tmp_path):
    root = str(tmp_path / "table")
    df = spark.createDataFrame([(1,)], "x int")
    df.write.parquet(version_path(root, "0001"))
    df.write.parquet(version_path(root, "0002"))
    # A rewrite that died before its commit: files but no _SUCCESS marker.
    os.makedirs(version_path(root, "0003"))
    open(os.path.join(version_path(root, "0003"), "part-00000.parquet"), "w").close()
    assert committed_versions(spark, root) == ["0001", "0002"]
    assert current_version(spark, root) == version_path(root, "0002")
    assert current_version(spark, root, before="0002") == version_path(root, "0001")
    assert current_version(spark, str(tmp_path / "missing")) is None


def test_stream_source_paths(spark, tmp_path):
    folder = str(tmp_path / "dump")
    spark.createDataFrame([(1,)], "x int").coalesce(1).write.parquet(folder)
    assert stream_source_path(spark, folder) == folder
    (name,) = [n for n in os.listdir(folder) if n.endswith(".parquet")]
    single = f"{folder}/{name}"
    glob = stream_source_path(spark, single)
    assert glob != single and glob.startswith(folder)
    assert spark.read.parquet(glob).count() == 1


def test_run_folders_are_fresh_and_under_the_shared_root(spark):
    root = scratch_root(spark)
    assert root == spark.conf.get("spark.checkpoint.dir").rstrip("/")
    a, b = new_run_dir(spark, "job"), new_run_dir(spark, "job")
    assert a != b and a.startswith(root) and b.startswith(root)


def test_local_fallback_without_a_gateway(tmp_path):
    from clickpulse.sources import files

    class NoGateway:
        """Stands in for a session without a JVM gateway."""

    root = tmp_path / "t"
    (root / "v=0001").mkdir(parents=True)
    (root / "v=0001" / "_SUCCESS").write_text("")
    (root / "v=0002").mkdir()
    session = NoGateway()
    assert files.path_exists(session, str(root)) and not files.is_file(session, str(root))
    assert files.child_dirs(session, f"file://{root}") == ["v=0001", "v=0002"]
    assert files.current_version(session, str(root)) == files.version_path(str(root), "0001")
