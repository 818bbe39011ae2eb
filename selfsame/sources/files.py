"""Path utilities for any Hadoop-compatible file system. All direct JVM calls are in this module."""

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession


def resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )


def path_exists(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def has_unpartitioned_files(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a data file, or a directory with a data file outside its partition directories."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    if not file_system.exists(hadoop_path):
        return False
    files = file_system.listFiles(hadoop_path, False)
    while files.hasNext():
        if not files.next().getPath().getName().startswith(("_", ".")):
            return True
    return False


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Recursively delete a directory. Use only on directories that the caller wrote during this run."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    file_system.delete(hadoop_path, True)


def list_committed_folders(spark: SparkSession, path: str) -> list[str]:
    """Return the sorted names of the subdirectories of ``path`` that contain a ``_SUCCESS`` marker."""
    file_system, marker_glob = resolve_hadoop_path(spark, f"{path}/*/_SUCCESS")
    return sorted(
        marker.getPath().getParent().getName()
        for marker in file_system.globStatus(marker_glob) or []
    )


def get_checkpoint_path(checkpointed_df: DataFrame) -> str:
    """Return the directory backing a DataFrame returned by ``DataFrame.checkpoint``."""
    return (
        checkpointed_df._jdf.queryExecution().logical().rdd().getCheckpointFile().get()
    )
