"""A stand-in Flight client for tests.  It opens no port: streams live as
IPC files in a folder, one sub-folder per descriptor.  A service whose URI
contains 'down' is unavailable; a descriptor starting with 'reject' has
every upload refused when it ends; `_locations.json` in a descriptor's
folder lists alternative locations per stream file."""

import json
import os
import uuid
from types import SimpleNamespace
from urllib.parse import quote

import pyarrow as pa
import pyarrow.flight as flight


def connect(uri, root):
    return FakeClient(uri, root)


class _Ack:
    def read(self):
        return None


class _Writer:
    def __init__(self, path, schema, reject):
        self.path = path
        self.tmp = path + ".part"
        self.sink = pa.OSFile(self.tmp, "wb")
        self.writer = pa.ipc.new_stream(self.sink, schema)
        self.reject = reject

    def write_batch(self, batch):
        self.writer.write_batch(batch)

    def done_writing(self):
        self.writer.close()
        self.sink.close()
        if self.reject:
            raise flight.FlightServerError("upload refused by the service")
        os.replace(self.tmp, self.path)

    def close(self):
        return None


class FakeClient:
    def __init__(self, uri, root):
        self.uri = uri
        self.root = root

    def close(self):
        return None

    def _folder(self, descriptor):
        assert len(descriptor.path) == 1
        name = descriptor.path[0].decode()
        return name, os.path.join(self.root, quote(name, safe=""))

    def do_put(self, descriptor, schema):
        name, folder = self._folder(descriptor)
        os.makedirs(folder, exist_ok=True)
        path = os.path.join(folder, f"{uuid.uuid4().hex}.arrows")
        return _Writer(path, schema, name.startswith("reject")), _Ack()

    def get_flight_info(self, descriptor):
        _, folder = self._folder(descriptor)
        if not os.path.isdir(folder):
            raise flight.FlightServerError("unknown descriptor")
        files = sorted(f for f in os.listdir(folder) if f.endswith(".arrows"))
        extra = {}
        if os.path.exists(os.path.join(folder, "_locations.json")):
            with open(os.path.join(folder, "_locations.json")) as f:
                extra = json.load(f)
        schema = pa.schema([])
        if files:
            with pa.OSFile(os.path.join(folder, files[0]), "rb") as f:
                schema = pa.ipc.open_stream(f).schema
        endpoints = [
            SimpleNamespace(
                ticket=flight.Ticket(f"{os.path.basename(folder)}/{name}".encode()),
                locations=[flight.Location(u) for u in extra.get(name, [])],
            )
            for name in files
        ]
        return SimpleNamespace(schema=schema, endpoints=endpoints)

    def do_get(self, ticket):
        if "down" in self.uri:
            raise flight.FlightUnavailableError("service is down")
        folder, name = ticket.ticket.decode().split("/", 1)
        with pa.OSFile(os.path.join(self.root, folder, name), "rb") as f:
            batches = list(pa.ipc.open_stream(f))
        return [SimpleNamespace(data=b) for b in batches]
