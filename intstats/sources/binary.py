"""``uint32be``: a splittable Spark data source and sink for 4-byte big-endian records.

The format is a plain concatenation of unsigned 32-bit big-endian records with
no header, footer or delimiter.  A *sequence* is one such file, or a folder of
part files concatenated in order (the order of the folder's ``_manifest.json``
when present, else file-name order; names starting with ``_`` or ``.`` are
hidden).

Reading::

    spark.read.format("uint32be").option("withPosition", True).load(path)

Columns: ``source STRING`` (with ``withSource``), ``pos BIGINT`` (with
``withPosition``: the record index within its sequence) and ``value BIGINT``.
Options:

* ``paths``: JSON list of sequences, instead of one ``path``.
* ``perChild``: each direct child of ``path`` is its own sequence; ``source``
  is the child's name.
* ``start`` / ``end``: read only records starting in the half-open byte range
  ``[start, end)`` of each sequence.  A record starting before ``end`` is read
  whole; ranges past the end stop there.  ``start`` must be a non-negative
  multiple of 4.
* ``plain``: ignore the manifest and join all visible files in name order, as a
  program that knows only the record format does.
* ``mode``: ``FAILFAST`` (default) refuses a file whose size is not a whole
  number of records, naming it; ``DROPMALFORMED`` drops its 1 to 3 stray bytes.
* ``splitBytes``: bytes per input partition (default 128 MiB, rounded to 4);
  consecutive small files share a partition.
* ``openCostBytes``: what opening one file counts for when packing (4 MiB).
* ``batchRecords``: records per Arrow batch (default 2^20).

Only partitions that overlap the requested range are created, so a range read
opens only the bytes it needs.  Each task reads large blocks with ``pyarrow``
file systems and decodes them with one ``numpy`` view per batch.

Writing::

    df.write.format("uint32be").mode("overwrite").save(path)

writes column ``value`` (or ``valueColumn``) in partition order, one part file
per task.  ``partitionColumn`` routes rows to ``path/<col>=<value>/`` and
``targetColumn`` to the folder named in that column.  A null or out-of-range
value fails the write.

``overwrite`` replaces a sequence in place.  Each task writes to a hidden
temporary file; the commit moves these over the earlier parts, which have the
same names, and empties the parts that the new sequence no longer needs.  All
files found in the folder, joined in name order, are then exactly the new
records.  While this goes on, and if it breaks off, the manifest says so and
this reader refuses the folder; writing again repairs it.  With
``partitionColumn``, folders of values without rows are emptied too.
"""

from __future__ import annotations

import json
import posixpath
import uuid
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql.datasource import (
    DataSource,
    DataSourceArrowWriter,
    DataSourceReader,
    InputPartition,
    WriterCommitMessage,
)
from pyspark.sql.types import LongType, StringType, StructField, StructType

FORMAT_NAME = "uint32be"
MANIFEST = "_manifest.json"
TEMP_DIR = "_temporary"
RECORD_BYTES = 4
UINT32_MAX = 4294967295
DEFAULT_SPLIT_BYTES = 128 * 1024 * 1024
DEFAULT_BATCH_RECORDS = 1 << 20
DEFAULT_OPEN_COST_BYTES = 4 * 1024 * 1024


def _truthy(v) -> bool:
    return str(v).lower() in ("1", "true", "yes")


def filesystem(path: str):
    """``(pyarrow FileSystem, path inside it)`` for a local path or a URI."""
    from pyarrow import fs as pafs

    if path.startswith("file:"):
        local = path[len("file://") :] if path.startswith("file://") else path[len("file:") :]
        return pafs.LocalFileSystem(), posixpath.abspath(local)
    if "://" in path:
        return pafs.FileSystem.from_uri(path)
    return pafs.LocalFileSystem(), posixpath.abspath(path)


def _hidden(name: str) -> bool:
    return name.startswith("_") or name.startswith(".")


def _read_manifest(fs, folder: str):
    from pyarrow import fs as pafs

    info = fs.get_file_info(posixpath.join(folder, MANIFEST))
    if info.type != pafs.FileType.File:
        return None
    with fs.open_input_stream(info.path) as f:
        return json.loads(f.read().decode("utf-8"))


def sequence_files(path: str, plain: bool = False) -> list[tuple[str, int]]:
    """``(file path, size)`` of a sequence in concatenation order; ``plain`` ignores the manifest.

    Raises ``FileNotFoundError`` naming the path when it does not exist.
    """
    from pyarrow import fs as pafs

    fs, p = filesystem(path)
    info = fs.get_file_info(p)
    if info.type == pafs.FileType.NotFound:
        raise FileNotFoundError(f"uint32be: no such file or folder: {path}")
    if info.type == pafs.FileType.File:
        return [(p, info.size)]
    manifest = None if plain else _read_manifest(fs, p)
    if manifest is not None:
        if manifest.get("replacing"):
            raise RuntimeError(f"uint32be: {path} is being replaced, or a write to it broke off; write it again")
        names = list(manifest["parts"])
        infos = fs.get_file_info([posixpath.join(p, n) for n in names])
        missing = [i.path for i in infos if i.type != pafs.FileType.File]
        if missing:
            raise FileNotFoundError(f"uint32be: parts listed in the manifest of {path} are missing: {missing[:3]}")
        return [(i.path, i.size) for i in infos]
    children = fs.get_file_info(pafs.FileSelector(p, recursive=False))
    files = [c for c in children if c.type == pafs.FileType.File and not _hidden(c.base_name)]
    return [(c.path, c.size) for c in sorted(files, key=lambda c: c.base_name)]


def children(path: str) -> list[tuple[str, str]]:
    """``(name, path)`` of the visible direct children of a folder, by name."""
    return _children(path)


def _children(path: str) -> list[tuple[str, str]]:
    from pyarrow import fs as pafs

    fs, p = filesystem(path)
    info = fs.get_file_info(p)
    if info.type != pafs.FileType.Directory:
        raise FileNotFoundError(f"uint32be: no such folder: {path}")
    kids = fs.get_file_info(pafs.FileSelector(p, recursive=False))
    kids = [k for k in kids if not _hidden(k.base_name) and k.type in (pafs.FileType.File, pafs.FileType.Directory)]
    return [(k.base_name, _as_uri(path, k.path)) for k in sorted(kids, key=lambda k: k.base_name)]


def _as_uri(like: str, inner: str) -> str:
    """Give a file-system-internal path the scheme of ``like`` again."""
    if "://" not in like:
        return inner
    return like.split("://", 1)[0] + "://" + inner.lstrip("/")


@dataclass
class RecordRun:
    """A run of whole records inside one file."""

    source: str
    file: str
    uri: str
    first: int  # first record index within the file
    count: int
    pos_base: int  # sequence position of the first record


class RecordSplit(InputPartition):
    """One input partition: consecutive record runs, possibly from several small files."""

    def __init__(self, runs: list[RecordRun]):
        super().__init__(None)
        self.runs = runs


def plan_splits(
    sequences: list[tuple[str, str]],
    start: int | None,
    end: int | None,
    strict: bool,
    split_bytes: int,
    open_cost_bytes: int = DEFAULT_OPEN_COST_BYTES,
    plain: bool = False,
) -> list[RecordSplit]:
    """Cut the selected records into partitions of about ``split_bytes``.

    A large file is cut into several partitions; runs of consecutive small
    files are packed into one partition, each file counting ``open_cost_bytes``
    extra, as Spark's own file sources do.
    """
    if start is not None and (start < 0 or start % RECORD_BYTES):
        raise ValueError(f"uint32be: start must be a non-negative multiple of 4, got {start}")
    per_split = max(1, split_bytes // RECORD_BYTES)
    runs: list[RecordRun] = []
    for source, path in sequences:
        files = sequence_files(path, plain)
        ks = (start or 0) // RECORD_BYTES
        base = 0
        for fpath, size in files:
            if size % RECORD_BYTES and strict:
                raise ValueError(
                    f"uint32be: {fpath} has {size} bytes, not a whole number of 4-byte records "
                    f"({size % RECORD_BYTES} stray bytes); read with mode DROPMALFORMED to drop them"
                )
            n = size // RECORD_BYTES
            lo = max(ks, base)
            hi = base + n
            if end is not None:
                hi = min(hi, max(0, (end + RECORD_BYTES - 1) // RECORD_BYTES))
            k = lo
            uri = _as_uri(path, fpath)
            while k < hi:
                c = min(per_split, hi - k)
                runs.append(RecordRun(source, fpath, uri, k - base, c, k))
                k += c
            base += n
    out: list[RecordSplit] = []
    current: list[RecordRun] = []
    used = 0
    for r in runs:
        cost = r.count * RECORD_BYTES + open_cost_bytes
        if current and used + cost > split_bytes:
            out.append(RecordSplit(current))
            current, used = [], 0
        current.append(r)
        used += cost
    if current:
        out.append(RecordSplit(current))
    return out


class Uint32Reader(DataSourceReader):
    def __init__(self, options, schema: StructType):
        self.options = options
        self.columns = [f.name for f in schema.fields]

    def _sequences(self) -> list[tuple[str, str]]:
        o = self.options
        if o.get("paths"):
            return [(p, p) for p in json.loads(o["paths"])]
        path = o.get("path")
        if not path:
            raise ValueError("uint32be: a path is required")
        if _truthy(o.get("perChild", "false")):
            return _children(path)
        return [(path, path)]

    def partitions(self):
        o = self.options
        mode = str(o.get("mode", "FAILFAST")).upper()
        if mode not in ("FAILFAST", "DROPMALFORMED"):
            raise ValueError(f"uint32be: mode must be FAILFAST or DROPMALFORMED, not {mode}")
        start = int(o["start"]) if o.get("start") not in (None, "") else None
        end = int(o["end"]) if o.get("end") not in (None, "") else None
        split = int(o.get("splitBytes", DEFAULT_SPLIT_BYTES))
        split = max(RECORD_BYTES, split - split % RECORD_BYTES)
        open_cost = int(o.get("openCostBytes", DEFAULT_OPEN_COST_BYTES))
        return plan_splits(self._sequences(), start, end, mode == "FAILFAST", split, open_cost, _truthy(o.get("plain", "false")))

    def read(self, partition):
        if partition is None:
            return
        batch_records = int(self.options.get("batchRecords", DEFAULT_BATCH_RECORDS))
        for run in partition.runs:
            yield from self._read_run(run, batch_records)

    def _read_run(self, run: RecordRun, batch_records: int):
        fs, p = filesystem(run.uri)
        done = 0
        with fs.open_input_file(p) as f:
            f.seek(run.first * RECORD_BYTES)
            while done < run.count:
                n = min(batch_records, run.count - done)
                raw = f.read(n * RECORD_BYTES)
                if len(raw) != n * RECORD_BYTES:
                    raise IOError(f"uint32be: {run.file} is shorter than when the read was planned")
                values = np.frombuffer(raw, dtype=">u4").astype(np.int64)
                arrays = []
                for c in self.columns:
                    if c == "value":
                        arrays.append(pa.array(values, type=pa.int64()))
                    elif c == "pos":
                        arrays.append(pa.array(np.arange(run.pos_base + done, run.pos_base + done + n, dtype=np.int64)))
                    elif c == "source":
                        arrays.append(pa.array([run.source] * n, type=pa.string()))
                yield pa.RecordBatch.from_arrays(arrays, names=self.columns)
                done += n


@dataclass
class PartFiles(WriterCommitMessage):
    """Temporary part files one task wrote: ``(target folder, temp path, records)``."""

    partition: int
    parts: list = field(default_factory=list)


class Uint32Writer(DataSourceArrowWriter):
    def __init__(self, options, schema: StructType, overwrite: bool):
        self.path = options.get("path")
        self.value_column = options.get("valueColumn", "value")
        self.target_column = options.get("targetColumn")
        self.partition_column = options.get("partitionColumn")
        if not self.path and not self.target_column:
            raise ValueError("uint32be: a path or targetColumn is required")
        names = [f.name for f in schema.fields]
        for c in (self.value_column, self.target_column, self.partition_column):
            if c and c not in names:
                raise ValueError(f"uint32be: column {c!r} not in {names}")
        self.overwrite = overwrite
        self.run_id = uuid.uuid4().hex

    def _target(self, key) -> str:
        if self.target_column:
            return str(key)
        if self.partition_column:
            return posixpath.join(self.path, f"{self.partition_column}={key}")
        return self.path

    def write(self, iterator):
        from pyspark import TaskContext

        ctx = TaskContext.get()
        pid = ctx.partitionId() if ctx else 0
        attempt = ctx.attemptNumber() if ctx else 0
        route = self.target_column or self.partition_column
        open_files: dict[str, tuple] = {}
        try:
            for batch in iterator:
                col = batch.column(batch.schema.get_field_index(self.value_column))
                if col.null_count:
                    raise ValueError("uint32be: refusing to write a null value")
                vals = col.to_numpy(zero_copy_only=False).astype(np.int64, copy=False)
                bad = (vals < 0) | (vals > UINT32_MAX)
                if bad.any():
                    raise ValueError(f"uint32be: refusing to write out-of-range value {int(vals[bad][0])}")
                if route:
                    keys = batch.column(batch.schema.get_field_index(route)).to_pylist()
                    groups = _contiguous_groups(keys)
                else:
                    groups = [(None, 0, len(vals))]
                for key, lo, hi in groups:
                    target = self._target(key)
                    if target not in open_files:
                        fs, tp = filesystem(target)
                        tmp = posixpath.join(tp, TEMP_DIR, self.run_id, f"part-{pid:09d}-{attempt}.bin")
                        fs.create_dir(posixpath.dirname(tmp), recursive=True)
                        open_files[target] = (fs, tmp, fs.open_output_stream(tmp), [0])
                    fs, tmp, out, n = open_files[target]
                    out.write(vals[lo:hi].astype(">u4").tobytes())
                    n[0] += hi - lo
        finally:
            for fs, tmp, out, n in open_files.values():
                out.close()
        parts = [(t, tmp, n[0]) for t, (fs, tmp, out, n) in open_files.items()]
        return PartFiles(partition=pid, parts=parts)

    def commit(self, messages):
        by_target: dict[str, list[tuple[int, str, int]]] = {}
        for m in messages:
            if m is None:
                continue
            for target, tmp, n in m.parts:
                by_target.setdefault(target, []).append((m.partition, tmp, n))
        if self.path and not self.target_column and not self.partition_column:
            by_target.setdefault(self.path, [])
        if self.partition_column and not self.target_column and self.overwrite:
            ensure_folder(self.path)
            earlier = (path for name, path in _children(self.path) if name.startswith(f"{self.partition_column}="))
            written = {filesystem(target)[1] for target in by_target}
            by_target |= {path: [] for path in earlier if filesystem(path)[1] not in written}
        for target, parts in by_target.items():
            publish_parts(target, sorted(parts), self.overwrite, self.run_id)

    def abort(self, messages):
        for m in messages or []:
            if m is None:
                continue
            for target, tmp, n in m.parts:
                fs, _ = filesystem(target)
                try:
                    fs.delete_file(tmp)
                except (FileNotFoundError, OSError):
                    pass
        if self.path and not self.target_column:
            _drop_run_temp(self.path, self.run_id)


def _contiguous_groups(keys: list) -> list[tuple[object, int, int]]:
    groups = []
    lo = 0
    for i in range(1, len(keys) + 1):
        if i == len(keys) or keys[i] != keys[lo]:
            groups.append((keys[lo], lo, i))
            lo = i
    return groups


def _drop_run_temp(target: str, run_id: str) -> None:
    """Remove this write's own temporary folder (never anything else)."""
    if not run_id:
        return
    fs, tp = filesystem(target)
    run_dir = posixpath.join(tp, TEMP_DIR, run_id)
    try:
        fs.delete_dir(run_dir)
    except (FileNotFoundError, OSError):
        pass


def _write_manifest(fs, folder: str, content: dict, run_id: str) -> None:
    temporary = posixpath.join(folder, f"{MANIFEST}.{run_id}.tmp")
    with fs.open_output_stream(temporary) as f:
        f.write(json.dumps({"format": FORMAT_NAME, **content}).encode("utf-8"))
    fs.move(temporary, posixpath.join(folder, MANIFEST))


def publish_parts(target: str, parts: list[tuple[int, str, int]], overwrite: bool, run_id: str) -> None:
    """Move a write's temporary parts into the folder of their sequence, in place of earlier ones or after them.

    Parts are numbered from 0 in order.  In overwrite mode they take the names
    of the earlier parts; those left over become empty files.  A sequence
    without records has one part of no bytes.  Only files that a manifest of
    this format lists are replaced: any other data file in the folder would be
    read as part of the sequence, so it fails an overwrite.
    """
    from pyarrow import fs as pafs

    fs, tp = filesystem(target)
    fs.create_dir(tp, recursive=True)
    old = _read_manifest(fs, tp)
    found = sorted(k.base_name for k in fs.get_file_info(pafs.FileSelector(tp, recursive=False)) if k.type == pafs.FileType.File and not _hidden(k.base_name))
    known = [*old["parts"], *old.get("emptied", [])] if old else []
    foreign = [name for name in found if name not in known]
    if old and old.get("replacing") and not overwrite:
        raise ValueError(f"uint32be: a write to {target} broke off; overwrite it before appending")
    if overwrite and foreign:
        raise ValueError(f"uint32be: {target} holds files that were not written by this format, such as {foreign[0]}")
    kept = [] if overwrite else old["parts"] if old else found
    first = len(kept)
    if kept:
        numbers = [int(name[5:-4]) + 1 for name in kept if name.startswith("part-") and name[5:-4].isdigit()]
        first = max([first, *numbers])
    names = [f"part-{first + i:09d}.bin" for i in range(max(len(parts), 0 if kept else 1))]
    if kept and names and max(kept) > names[0]:
        raise ValueError(f"uint32be: cannot append to {target}: new parts would come before {max(kept)} in name order")
    left_over = [name for name in known if name not in kept and name not in names]
    _write_manifest(fs, tp, {"parts": [*kept, *names], "emptied": left_over, "replacing": True}, run_id)
    for name, (_, temporary, _) in zip(names, parts):
        fs.move(temporary, posixpath.join(tp, name))
    for name in [*names[len(parts) :], *left_over]:
        fs.open_output_stream(posixpath.join(tp, name)).close()
    _write_manifest(fs, tp, {"parts": [*kept, *names], "emptied": left_over}, run_id)
    _drop_run_temp(target, run_id)


def ensure_folder(path: str) -> None:
    """Create ``path`` (and parents) if missing, so an empty result still has a folder."""
    fs, p = filesystem(path)
    fs.create_dir(p, recursive=True)


def write_empty_sequence(target: str) -> None:
    """Publish ``target`` as a sequence of no records (an empty file's equivalent)."""
    publish_parts(target, [], True, uuid.uuid4().hex)


class Uint32Source(DataSource):
    """Spark data source ``uint32be``; see the module documentation."""

    @classmethod
    def name(cls) -> str:
        return FORMAT_NAME

    def schema(self):
        fields = []
        if _truthy(self.options.get("withSource", "false")):
            fields.append(StructField("source", StringType(), False))
        if _truthy(self.options.get("withPosition", "false")):
            fields.append(StructField("pos", LongType(), False))
        fields.append(StructField("value", LongType(), False))
        return StructType(fields)

    def reader(self, schema: StructType):
        return Uint32Reader(self.options, schema)

    def writer(self, schema: StructType, overwrite: bool):
        return Uint32Writer(self.options, schema, overwrite)


def register(spark) -> None:
    """Register the ``uint32be`` format with a session (idempotent).

    Also ships the package to the Python workers that run the reader and writer.
    """
    from intstats.session import ship_package

    ship_package(spark)
    spark.dataSource.register(Uint32Source)
