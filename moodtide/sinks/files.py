"""Small files on the cluster's file system (Hadoop API, so any shared store works)."""

from __future__ import annotations

from pyspark.sql import SparkSession


class Files:
    def __init__(self, spark: SparkSession):
        self._jvm = spark.sparkContext._jvm
        self._conf = spark.sparkContext._jsc.hadoopConfiguration()

    def _fs(self, path: str):
        p = self._jvm.org.apache.hadoop.fs.Path(path)
        return p, p.getFileSystem(self._conf)

    def exists(self, path: str) -> bool:
        p, fs = self._fs(path)
        return bool(fs.exists(p))

    def make_folder(self, path: str) -> None:
        p, fs = self._fs(path)
        fs.mkdirs(p)

    def write_text(self, path: str, text: str) -> None:
        p, fs = self._fs(path)
        out = fs.create(p, True)
        try:
            out.write(bytearray(text.encode("utf-8")))
        finally:
            out.close()

    def read_text(self, path: str) -> str:
        p, fs = self._fs(path)
        source = fs.open(p)
        try:
            return bytes(source.readAllBytes()).decode("utf-8")
        finally:
            source.close()

    def rename(self, path: str, to: str) -> None:
        p, fs = self._fs(path)
        if not fs.rename(p, self._jvm.org.apache.hadoop.fs.Path(to)):
            raise OSError(f"could not rename {path} to {to}")

    def list_names(self, path: str) -> list[str]:
        p, fs = self._fs(path)
        if not fs.exists(p):
            return []
        return sorted(s.getPath().getName() for s in fs.listStatus(p))
