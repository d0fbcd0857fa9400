"""A dataset store of Arrow IPC stream files on a shared file system.

Layout under a location root (any file system pyarrow can open: local, HDFS,
S3, GCS)::

    <root>/<encoded descriptor>/data/<write_id>/part-<pid>-<attempt>.arrows
    <root>/<encoded descriptor>/_log/<sequence>-<write_id>.json

A descriptor is a single name: it is percent-encoded whole, so '/' inside it
never makes a sub-folder, and case, blanks and Unicode form are kept.  Each
task attempt writes its own file.  A write becomes visible only when the
driver publishes its log entry, listing the one winning file per partition
with its row count; files of failed or duplicate attempts are never listed.
An overwrite entry hides every earlier entry, so readers see the old content
or the new content whole.

The log is compacted as it grows: when more than `compact_every` entries are
visible after a write, a checkpoint entry listing all visible streams is
added, named to sort right after the last entry it covers.  Readers parse the
log backwards only as far as the newest checkpoint or overwrite, so planning
a read costs a listing plus a bounded number of entries, however many
appends (for example streaming micro-batches) came before.
"""

from __future__ import annotations

import json
import time
import uuid
from dataclasses import dataclass, field
from urllib.parse import quote, unquote, urlparse

import pyarrow as pa
import pyarrow.fs as pafs

LOG_DIR = "_log"
DATA_DIR = "data"
CHECKPOINT = "checkpoint"
CHECKPOINT_SUFFIX = "~checkpoint.json"
COMPACT_EVERY = 64


def open_location(location: str) -> tuple[pafs.FileSystem, str]:
    """File system and root path of a location URI (file:///dir, hdfs://, s3://)."""
    parsed = urlparse(location)
    if parsed.scheme in ("", "file"):
        path = parsed.path if parsed.scheme else location
        return pafs.LocalFileSystem(), path.rstrip("/") or "/"
    fs, path = pafs.FileSystem.from_uri(location)
    return fs, path.rstrip("/")


def encode_descriptor(descriptor: str) -> str:
    if descriptor is None or descriptor == "":
        raise ValueError("a descriptor must be a non-empty name")
    return quote(descriptor, safe="").replace(".", "%2E")


@dataclass
class StreamEntry:
    """One published stream (an endpoint): its file and what it holds.  ranges
    gives the least and greatest value of time columns, in microseconds."""

    path: str
    partition_id: int
    n_rows: int
    n_batches: int
    n_bytes: int
    ranges: dict[str, list[int]] = field(default_factory=dict)


@dataclass
class LogEntry:
    write_id: str
    mode: str
    schema: pa.Schema
    streams: list[StreamEntry] = field(default_factory=list)


def schema_to_text(schema: pa.Schema) -> str:
    return schema.serialize().to_pybytes().hex()


def schema_from_text(text: str) -> pa.Schema:
    return pa.ipc.read_schema(pa.py_buffer(bytes.fromhex(text)))


class DatasetStore:
    """Named datasets of Arrow streams under one location."""

    def __init__(self, location: str, compact_every: int = COMPACT_EVERY):
        self.location = location
        self.compact_every = compact_every
        self.fs, self.root = open_location(location)

    def dataset_dir(self, descriptor: str) -> str:
        return f"{self.root}/{encode_descriptor(descriptor)}"

    def new_stream_path(self, descriptor: str, write_id: str, partition_id: int, attempt: int, token: str = "") -> str:
        """A new file name for one task attempt's stream; `token` marks the
        files of one call so that call can later clean up only its own."""
        tag = f"{token}-" if token else ""
        return (
            f"{self.dataset_dir(descriptor)}/{DATA_DIR}/{write_id}/"
            f"part-{partition_id:05d}-{attempt}-{tag}{uuid.uuid4().hex[:8]}.arrows"
        )

    def write_stream(self, path: str, schema: pa.Schema, batches) -> StreamEntry:
        """Write one complete IPC stream file and count what it holds."""
        self.fs.create_dir(path.rsplit("/", 1)[0], recursive=True)
        n_rows = n_batches = 0
        with self.fs.open_output_stream(path) as out:
            with pa.ipc.new_stream(out, schema) as writer:
                for batch in batches:
                    if batch.num_rows == 0:
                        continue
                    writer.write_batch(batch)
                    n_rows += batch.num_rows
                    n_batches += 1
        size = self.fs.get_file_info(path).size
        return StreamEntry(path, -1, n_rows, n_batches, size)

    def open_stream(self, path: str, schema: pa.Schema, max_rows: int) -> "OpenStream":
        """A stream file that is written batch by batch as rows are pushed."""
        return OpenStream(self, path, schema, max_rows)

    def _log_names(self, descriptor: str) -> list[str]:
        log_dir = f"{self.dataset_dir(descriptor)}/{LOG_DIR}"
        infos = self.fs.get_file_info(pafs.FileSelector(log_dir, allow_not_found=True))
        return sorted(i.path for i in infos if i.path.endswith(".json") and i.type == pafs.FileType.File)

    def _read_entry(self, path: str) -> LogEntry:
        with self.fs.open_input_stream(path) as f:
            doc = json.loads(f.read().decode("utf-8"))
        return LogEntry(doc["write_id"], doc["mode"], schema_from_text(doc["schema"]), [StreamEntry(**s) for s in doc["streams"]])

    def _visible(self, descriptor: str) -> tuple[list[LogEntry], str | None]:
        entries, last = [], None
        for path in reversed(self._log_names(descriptor)):
            last = last or path
            entry = self._read_entry(path)
            entries.append(entry)
            if entry.mode in ("overwrite", CHECKPOINT):
                break
        entries.reverse()
        return entries, last

    def visible_entries(self, descriptor: str) -> list[LogEntry]:
        """Log entries a reader sees: from the last overwrite or checkpoint on."""
        return self._visible(descriptor)[0]

    def exists(self, descriptor: str) -> bool:
        return bool(self.visible_entries(descriptor))

    def schema(self, descriptor: str) -> pa.Schema:
        entries = self.visible_entries(descriptor)
        if not entries:
            raise FileNotFoundError(f"no dataset named {descriptor!r} at {self.location}")
        return entries[-1].schema

    def endpoints(self, descriptor: str) -> list[StreamEntry]:
        """All published streams of a dataset, in publication then partition order."""
        streams = [s for e in self.visible_entries(descriptor) for s in e.streams]
        if not streams:
            raise FileNotFoundError(f"dataset {descriptor!r} at {self.location} has no endpoints")
        return streams

    def last_write(self, descriptor: str) -> str:
        """Name of the newest log entry, empty for a dataset without any.  Names
        sort in the order of publication; checkpoints are not counted."""
        writes = [p for p in self._log_names(descriptor) if not p.endswith(CHECKPOINT_SUFFIX)]
        return writes[-1].rsplit("/", 1)[1] if writes else ""

    def streams_between(self, descriptor: str, after: str, upto: str) -> list[StreamEntry]:
        """Streams of the writes published after the entry `after` (empty: from
        the start, as visible at `upto`) and no later than `upto`.  Fails if the
        dataset was overwritten in between, since rows already read are gone."""
        found = []
        for path in self._log_names(descriptor):
            if path.endswith(CHECKPOINT_SUFFIX) or not after < path.rsplit("/", 1)[1] <= upto:
                continue
            entry = self._read_entry(path)
            if entry.mode == "overwrite":
                if after:
                    raise ValueError(f"dataset {descriptor!r} was overwritten after {after}; follow it anew")
                found = []
            found += entry.streams
        return found

    def publish(
        self, descriptor: str, write_id: str, mode: str, schema: pa.Schema, streams: list[StreamEntry], after: str | None = None
    ) -> None:
        """Atomically publish a write: write the entry under a temporary name,
        then rename it into the log.  Appends must keep the dataset's schema.
        With `after`, fails if that is no longer the last write."""
        last = self.last_write(descriptor)
        if after is not None and last != after:
            raise RuntimeError(f"dataset {descriptor!r} was written to meanwhile")
        if mode == "append":
            current = self.visible_entries(descriptor)
            if current and not current[-1].schema.equals(schema):
                raise ValueError(
                    f"schema of the write does not match dataset {descriptor!r}: "
                    f"{schema} vs {current[-1].schema}"
                )
        log_dir = f"{self.dataset_dir(descriptor)}/{LOG_DIR}"
        self.fs.create_dir(log_dir, recursive=True)
        doc = {
            "write_id": write_id,
            "mode": mode,
            "schema": schema_to_text(schema),
            "streams": [s.__dict__ for s in sorted(streams, key=lambda s: s.partition_id)],
        }
        tmp = f"{self.dataset_dir(descriptor)}/.pending-{write_id}.json"
        with self.fs.open_output_stream(tmp) as out:
            out.write(json.dumps(doc).encode("utf-8"))
        # Later writes sort later, even if this machine's clock is behind.
        number = max(time.time_ns(), int(last.split("-")[0] or 0) + 1)
        self.fs.move(tmp, f"{log_dir}/{number:020d}-{write_id}.json")
        if mode == "append":
            self._compact(descriptor)

    def _compact(self, descriptor: str) -> None:
        """Add a checkpoint when more than compact_every entries are visible.
        It is read back from the log (so it includes writes published
        meanwhile) and named to sort right after the newest entry it covers;
        anything published later sorts after it and stays visible."""
        entries, last = self._visible(descriptor)
        if len(entries) <= self.compact_every or last is None:
            return
        doc = {
            "write_id": f"{CHECKPOINT}-{entries[-1].write_id}",
            "mode": CHECKPOINT,
            "schema": schema_to_text(entries[-1].schema),
            "streams": [s.__dict__ for e in entries for s in e.streams],
        }
        tmp = f"{self.dataset_dir(descriptor)}/.pending-{doc['write_id']}.json"
        with self.fs.open_output_stream(tmp) as out:
            out.write(json.dumps(doc).encode("utf-8"))
        self.fs.move(tmp, last[: -len(".json")] + CHECKPOINT_SUFFIX)

    def has_write(self, descriptor: str, write_id: str) -> bool:
        """True when a write with this id was already published (so a replayed
        streaming micro-batch is not appended twice).  Entry names carry the
        write id, so no entry is opened."""
        return any(p.endswith(f"-{write_id}.json") for p in self._log_names(descriptor))

    def descriptors(self) -> list[str]:
        """Names of all datasets under this location."""
        infos = self.fs.get_file_info(pafs.FileSelector(self.root, allow_not_found=True))
        names = []
        for info in infos:
            if info.type == pafs.FileType.Directory and not info.base_name.startswith(("_", ".")):
                name = unquote(info.base_name)
                if self.visible_entries(name):
                    names.append(name)
        return sorted(names)

    def discard_unlisted(self, descriptor: str, write_id: str, keep: set[str], token: str = "") -> None:
        """Remove files of this write's failed or duplicate task attempts.
        With a token, only files carrying it (made by the same call) go."""
        folder = f"{self.dataset_dir(descriptor)}/{DATA_DIR}/{write_id}"
        infos = self.fs.get_file_info(pafs.FileSelector(folder, allow_not_found=True))
        for info in infos:
            if info.type != pafs.FileType.File or info.path in keep:
                continue
            if token and f"-{token}-" not in info.base_name:
                continue
            self.fs.delete_file(info.path)

    def discard_write(self, descriptor: str, write_id: str) -> None:
        """Remove every file this write created (used when the job aborts)."""
        folder = f"{self.dataset_dir(descriptor)}/{DATA_DIR}/{write_id}"
        if self.fs.get_file_info(folder).type == pafs.FileType.Directory:
            self.fs.delete_dir(folder)


class OpenStream:
    """An IPC stream file fed incrementally and cut into batches of exactly
    max_rows rows (the last shorter; 0 keeps everything for one batch at
    close).  Only the rows of one unfinished batch are held in memory."""

    def __init__(self, store: DatasetStore, path: str, schema: pa.Schema, max_rows: int):
        store.fs.create_dir(path.rsplit("/", 1)[0], recursive=True)
        self.store = store
        self.path = path
        self.max_rows = max_rows
        self.sink = store.fs.open_output_stream(path)
        self.writer = pa.ipc.new_stream(self.sink, schema)
        self.pending: list[pa.RecordBatch] = []
        self.held = 0
        self.n_rows = 0
        self.n_batches = 0

    def _emit(self) -> None:
        if not self.held:
            return
        pieces = self.pending
        batch = pieces[0] if len(pieces) == 1 else pa.Table.from_batches(pieces).combine_chunks().to_batches()[0]
        self.writer.write_batch(batch)
        self.n_rows += batch.num_rows
        self.n_batches += 1
        self.pending, self.held = [], 0

    def push(self, batch: pa.RecordBatch) -> None:
        if self.max_rows == 0:
            if batch.num_rows:
                self.pending.append(batch)
                self.held += batch.num_rows
            return
        offset = 0
        while offset < batch.num_rows:
            take = min(self.max_rows - self.held, batch.num_rows - offset)
            self.pending.append(batch.slice(offset, take))
            self.held += take
            offset += take
            if self.held == self.max_rows:
                self._emit()

    def close(self) -> StreamEntry:
        self._emit()
        self.writer.close()
        self.sink.close()
        return StreamEntry(self.path, -1, self.n_rows, self.n_batches, self.store.fs.get_file_info(self.path).size)
