"""File-system access through Hadoop's FileSystem API.

Going through the JVM's Hadoop client means the same code lists a local
folder, HDFS or an object store, whatever the cluster's paths point at.
"""

from __future__ import annotations

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs_and_path(spark, path)
    return bool(fs.exists(hpath))


def list_files(spark: SparkSession, folder: str) -> list[tuple[str, str]]:
    """(file name, full path) of the plain files directly inside ``folder``, hidden ones too."""
    fs, hpath = _fs_and_path(spark, folder)
    if not fs.exists(hpath):
        raise FileNotFoundError(folder)
    out = []
    for status in fs.listStatus(hpath):
        if status.isFile():
            p = status.getPath()
            out.append((p.getName(), p.toString()))
    return out


def make_dirs(spark: SparkSession, path: str) -> None:
    fs, hpath = _fs_and_path(spark, path)
    fs.mkdirs(hpath)


def rename(spark: SparkSession, source: str, target: str) -> bool:
    """Move ``source`` to ``target``; False if the target exists, which then stays as it is.

    On HDFS that is one atomic step: of several writers that want the same
    target, one succeeds.
    """
    sc = spark.sparkContext
    hadoop = sc._jvm.org.apache.hadoop.fs
    fs, src = _fs_and_path(spark, source)
    options = sc._gateway.new_array(hadoop.Options.Rename, 1)
    options[0] = hadoop.Options.Rename.NONE
    try:
        hadoop.FileContext.getFileContext(fs.getUri(), sc._jsc.hadoopConfiguration()).rename(
            src, hadoop.Path(target), options)
    except Py4JJavaError as error:
        if error.java_exception.getClass().getSimpleName() == "FileAlreadyExistsException":
            return False
        raise
    return True


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Create (or overwrite) a small text file, such as a commit marker."""
    fs, hpath = _fs_and_path(spark, path)
    stream = fs.create(hpath, True)
    try:
        stream.write(bytearray(text.encode("utf-8")))
    finally:
        stream.close()


def read_text(spark: SparkSession, path: str) -> str:
    fs, hpath = _fs_and_path(spark, path)
    jvm = spark.sparkContext._jvm
    stream = fs.open(hpath)
    try:
        return jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def first_line(spark: SparkSession, path: str) -> str:
    """The first line of a text file, without reading on; empty when the file is."""
    fs, hpath = _fs_and_path(spark, path)
    io = spark.sparkContext._jvm.java.io
    reader = io.BufferedReader(io.InputStreamReader(fs.open(hpath), "UTF-8"))
    try:
        return reader.readLine() or ""
    finally:
        reader.close()


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Names of all entries (files and folders) in ``folder``; empty when it does not exist."""
    fs, hpath = _fs_and_path(spark, folder)
    if not fs.exists(hpath):
        return []
    return [s.getPath().getName() for s in fs.listStatus(hpath)]


def copy_file(spark: SparkSession, source: str, target: str) -> None:
    """Copy one file (any file system Hadoop can reach)."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    src_fs, src = _fs_and_path(spark, source)
    dst_fs, dst = _fs_and_path(spark, target)
    if not jvm.org.apache.hadoop.fs.FileUtil.copy(src_fs, src, dst_fs, dst, False, True, conf):
        raise OSError(f"could not copy {source} to {target}")


def is_hidden_name(name: str) -> bool:
    """Spark's file listing skips names starting with '_' or '.', even when given explicitly."""
    return name.startswith("_") or name.startswith(".")
