"""Arrays on shared cluster storage, written by one task and read in place by many."""

import re
from collections.abc import Sequence

import pyarrow as pa
from pyarrow import fs

# Map Hadoop URI schemes to their Arrow equivalents.
_SCHEMES = {"s3a": "s3", "s3n": "s3"}


def write_arrays(uri: str, arrays: Sequence[bytes]) -> None:
    """Write ``arrays`` to a new Arrow IPC file."""
    filesystem, path = _located(uri)
    filesystem.create_dir(path.rpartition("/")[0])
    columns = [pa.array([values], pa.large_binary()) for values in arrays]
    batch = pa.record_batch(columns, names=list(map(str, range(len(arrays)))))
    with filesystem.open_output_stream(path) as sink, pa.ipc.new_file(
        sink, batch.schema
    ) as writer:
        writer.write_batch(batch)


def read_arrays(uri: str) -> tuple[list[pa.Buffer], int]:
    """Return the stored arrays and the bytes of private process memory they use.

    Files on a mounted filesystem are memory-mapped and count as zero: only accessed pages are read,
    and all workers on a machine share them. Other files are read fully into memory.
    """
    filesystem, path = _located(uri)
    is_local = isinstance(filesystem, fs.LocalFileSystem)
    with (
        pa.memory_map(path) if is_local else filesystem.open_input_file(path)
    ) as source:
        batch = pa.ipc.open_file(source).get_batch(0)
    return [values[0].as_buffer() for values in batch.columns], (
        0 if is_local else batch.nbytes
    )


def _located(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve ``uri`` to an Arrow filesystem and path.

    Hadoop does not percent-encode paths, so only the scheme and host are parsed as a URI.
    """
    scheme, host, path = re.fullmatch(
        r"(\w+):(?://([^/]*))?(/.*)", uri, re.DOTALL
    ).groups("")
    if scheme == "file":
        return fs.LocalFileSystem(), path
    filesystem, root = fs.FileSystem.from_uri(
        f"{_SCHEMES.get(scheme, scheme)}://{host}/"
    )
    return filesystem, root.rstrip("/") + path
