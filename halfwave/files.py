"""File system operations missing from Spark's API, for any Hadoop-compatible storage."""

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    file_system, hadoop_path = resolve_path(spark, path)
    return file_system.exists(hadoop_path)


def require_path_absent(spark: SparkSession, path: str) -> None:
    """Raise ``FileExistsError`` if ``path`` already exists."""
    if exists(spark, path):
        raise FileExistsError(f"{path} already exists")


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` exists and is a file."""
    file_system, hadoop_path = resolve_path(spark, path)
    return (
        file_system.exists(hadoop_path)
        and file_system.getFileStatus(hadoop_path).isFile()
    )


def list_names(spark: SparkSession, directory: str) -> list[str]:
    """Return sorted entry names, excluding those Spark hides. Empty if the directory is missing."""
    file_system, hadoop_path = resolve_path(spark, directory)
    if not file_system.exists(hadoop_path):
        return []
    names = (entry.getPath().getName() for entry in file_system.listStatus(hadoop_path))
    return sorted(name for name in names if not name.startswith(("_", ".")))


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty file if it does not already exist."""
    file_system, hadoop_path = resolve_path(spark, path)
    file_system.createNewFile(hadoop_path)


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Rename the ``source`` directory to ``target``, which must not already exist."""
    require_path_absent(spark, target)
    file_system, target_path = resolve_path(spark, target)
    if not file_system.rename(resolve_path(spark, source)[1], target_path):
        raise OSError(f"could not rename {source} to {target}")


def resolve_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )
