"""Shared storage for intermediate tables and files of the text operators."""

from __future__ import annotations

from pyarrow import fs

from ..sources.shared import new_folder, stored

__all__ = ["free_name", "new_folder", "open_folder", "stored"]


def open_folder(uri: str) -> tuple[fs.FileSystem, str]:
    """File system and path of a folder given as a URI or plain path, for use in tasks.

    Hadoop's names for S3 (``s3a``, ``s3n``) and its short form of local URIs (``file:/path``) are understood too.
    """
    scheme, colon, rest = uri.partition(":")
    if not colon or "/" in scheme:
        return fs.LocalFileSystem(), uri
    if scheme == "file":
        return fs.LocalFileSystem(), "/" + rest.lstrip("/")
    return fs.FileSystem.from_uri(f"{'s3' if scheme in ('s3a', 's3n') else scheme}:{rest}")


def free_name(wanted: str, taken: list[str]) -> str:
    """``wanted``, with underscores added until no column in ``taken`` has that name."""
    names = {name.lower() for name in taken}
    while wanted.lower() in names:
        wanted += "_"
    return wanted
