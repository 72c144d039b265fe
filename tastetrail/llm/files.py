"""Byte-level access to shared storage from executors, for formats that Spark cannot split or write."""

import os
import re

from pyarrow import fs


def resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Spark-style location (a plain path, or a file, HDFS, S3 or GCS URI) to an Arrow filesystem and path."""
    if uri.startswith("file:") or "://" not in uri:
        return fs.LocalFileSystem(), os.path.abspath(re.sub(r"^file:/+", "/", uri))
    return fs.FileSystem.from_uri(re.sub(r"^s3[an]://", "s3://", uri))
