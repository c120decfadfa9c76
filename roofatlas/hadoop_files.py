"""File access through Spark's Hadoop FileSystem client. Driver only: it needs the SparkSession, which tasks cannot use."""

import io

from py4j.java_gateway import JavaObject
from pyarrow import fs
from pyspark.sql import SparkSession


def _resolve_hadoop_path(location: str) -> tuple[JavaObject, JavaObject]:
    spark = SparkSession.active()
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def exists(location: str) -> bool:
    hadoop_fs, path = _resolve_hadoop_path(location)
    return hadoop_fs.exists(path)


def _to_file_info(status: JavaObject) -> fs.FileInfo:
    file_type = fs.FileType.Directory if status.isDirectory() else fs.FileType.File
    mtime_ns = status.getModificationTime() * 1_000_000
    return fs.FileInfo(
        status.getPath().toUri().getPath(),
        file_type,
        size=status.getLen(),
        mtime_ns=mtime_ns,
    )


class _HadoopStream(io.RawIOBase):
    def __init__(self, stream: JavaObject, is_input: bool) -> None:
        self._stream, self._is_input = stream, is_input

    def readable(self) -> bool:
        return self._is_input

    def writable(self) -> bool:
        return not self._is_input

    def readinto(self, buffer: memoryview) -> int:
        data = self._stream.readNBytes(len(buffer))
        buffer[: len(data)] = data
        return len(data)

    def write(self, data: memoryview) -> int:
        self._stream.write(bytes(data))
        return len(data)

    def close(self) -> None:
        if not self.closed:
            super().close()
            self._stream.close()


class HadoopFileSystem:
    """Adapter for the subset of the PyArrow file system API that `roofatlas.storage` uses. Paths are full locations."""

    def get_file_info(
        self, path_or_selector: str | fs.FileSelector
    ) -> fs.FileInfo | list[fs.FileInfo]:
        is_selector = isinstance(path_or_selector, fs.FileSelector)
        hadoop_fs, path = _resolve_hadoop_path(
            path_or_selector.base_dir if is_selector else path_or_selector
        )
        if not hadoop_fs.exists(path):
            return (
                []
                if is_selector
                else fs.FileInfo(path_or_selector, fs.FileType.NotFound)
            )
        return (
            list(map(_to_file_info, hadoop_fs.listStatus(path)))
            if is_selector
            else _to_file_info(hadoop_fs.getFileStatus(path))
        )

    def open_input_stream(
        self, location: str, compression: str | None = "detect"
    ) -> io.BufferedReader:
        hadoop_fs, path = _resolve_hadoop_path(location)
        codec_factory = (
            SparkSession.active()._jvm.org.apache.hadoop.io.compress.CompressionCodecFactory
        )
        codec = compression and codec_factory(hadoop_fs.getConf()).getCodec(path)
        stream = hadoop_fs.open(path)
        return io.BufferedReader(
            _HadoopStream(
                codec.createInputStream(stream) if codec else stream, is_input=True
            )
        )

    def open_output_stream(
        self, location: str, compression: None, buffer_size: int
    ) -> io.BufferedWriter:
        hadoop_fs, path = _resolve_hadoop_path(location)
        return io.BufferedWriter(
            _HadoopStream(hadoop_fs.create(path), is_input=False), buffer_size
        )

    def create_dir(self, location: str) -> None:
        hadoop_fs, path = _resolve_hadoop_path(location)
        hadoop_fs.mkdirs(path)

    def delete_dir(self, location: str) -> None:
        hadoop_fs, path = _resolve_hadoop_path(location)
        hadoop_fs.delete(path, True)

    def move(self, source: str, target: str) -> None:
        (hadoop_fs, source_path), (_, target_path) = _resolve_hadoop_path(
            source
        ), _resolve_hadoop_path(target)
        if not hadoop_fs.exists(target_path):
            if not hadoop_fs.rename(source_path, target_path):
                raise OSError(f"{source} could not be moved to {target}")
            return
        # Only Hadoop's FileContext API can overwrite an existing file in a single rename.
        gateway = SparkSession.active().sparkContext._gateway
        fs_package = gateway.jvm.org.apache.hadoop.fs
        options = gateway.new_array(fs_package.Options.Rename, 1)
        options[0] = fs_package.Options.Rename.OVERWRITE
        fs_package.FileContext.getFileContext(
            hadoop_fs.getUri(), hadoop_fs.getConf()
        ).rename(source_path, target_path, options)
