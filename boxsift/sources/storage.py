"""File-system access for paths that Spark also reads: local paths, ``file:``
URIs and shared-storage URIs (``hdfs://``, ``s3://``, ...) via ``pyarrow.fs``."""

from __future__ import annotations


def filesystem(path: str):
    """``(filesystem, path inside it)`` for a local path or a URI."""
    import pyarrow.fs as pafs

    if path.startswith("file:"):
        local = path[len("file:"):]
        while local.startswith("//"):
            local = local[1:]
        return pafs.LocalFileSystem(), local
    if "://" in path:
        return pafs.FileSystem.from_uri(path)
    return pafs.LocalFileSystem(), path


def uri_prefix(path: str, inner: str) -> str:
    """The scheme part to put back in front of ``inner`` paths listed under ``path``."""
    if path.startswith("file:"):
        return "file:"
    if "://" in path:
        return path[: len(path) - len(inner)] if path.endswith(inner) else path.split("://")[0] + "://"
    return ""
