"""Arrow Flight transport for the `batchferry` data source.

A location such as `grpc://host:port` names a Flight service that the user
already runs; this library is only its client.  A dataset is the flight of a
path descriptor with exactly one element (the descriptor is never split on
'/').

- Put: every task opens one DoPut stream for its partition, writes its
  batches, and waits for the service's acknowledgement; a rejected upload
  fails the task and so the job.  Flight has no commit or delete, so a
  retried task can leave its first upload behind: writes to Flight are
  at-least-once.  Use a new descriptor per write and no speculation.
- Get: the flight info lists the endpoints; each becomes one input partition
  holding only the ticket bytes and location URIs.  Locations are
  alternatives tried in order (none means the service that was asked); a
  task fails over to the next one only before the first batch arrives, so no
  row is read twice.

The client comes from `pyarrow.flight.connect` unless option
`client_factory` names another callable as `module:attribute`; it is called
as factory(uri, **client_options) with `client_options` given as JSON.
"""

from __future__ import annotations

import importlib
import json

import pyarrow as pa

FLIGHT_SCHEMES = ("grpc", "grpc+tcp", "grpc+tls", "grpc+unix")


def is_flight(location: str) -> bool:
    return location.split("://", 1)[0].lower() in FLIGHT_SCHEMES


def _factory(spec: str | None):
    if not spec:
        import pyarrow.flight as flight

        return flight.connect
    module, _, attr = spec.partition(":")
    return getattr(importlib.import_module(module), attr)


class FlightTransport:
    """Client-side calls used by the data source's reader and writer."""

    def __init__(self, location: str, factory: str | None = None, client_options: str | None = None):
        self.location = location
        self.factory_spec = factory
        self.client_options = json.loads(client_options) if client_options else {}

    def connect(self, uri: str | None = None):
        return _factory(self.factory_spec)(uri or self.location, **self.client_options)

    @staticmethod
    def descriptor(name: str):
        import pyarrow.flight as flight

        if not name:
            raise ValueError("a descriptor must be a non-empty name")
        return flight.FlightDescriptor.for_path(name)

    def put_stream(self, name: str, schema: pa.Schema, batches) -> tuple[int, int]:
        """Upload one stream and wait for the acknowledgement."""
        client = self.connect()
        try:
            writer, ack = client.do_put(self.descriptor(name), schema)
            n_rows = n_batches = 0
            try:
                for batch in batches:
                    if batch.num_rows == 0:
                        continue
                    writer.write_batch(batch)
                    n_rows += batch.num_rows
                    n_batches += 1
                writer.done_writing()
                ack.read()
            finally:
                writer.close()
            return n_rows, n_batches
        finally:
            client.close()

    def flight_info(self, name: str):
        client = self.connect()
        try:
            return client.get_flight_info(self.descriptor(name))
        finally:
            client.close()

    def endpoints(self, name: str) -> tuple[pa.Schema, list[tuple[bytes, list[str]]]]:
        """Schema and (ticket, locations) of every endpoint; none is an error."""
        info = self.flight_info(name)
        found = []
        for e in info.endpoints:
            uris = [loc.uri.decode() if isinstance(loc.uri, bytes) else str(loc.uri) for loc in e.locations]
            found.append((bytes(e.ticket.ticket), uris))
        if not found:
            raise FileNotFoundError(f"flight {name!r} at {self.location} has no endpoints")
        return info.schema, found

    def read_endpoint(self, ticket: bytes, uris: list[str]):
        """Batches of one endpoint, trying its locations in order.  A failure
        after the first batch is not retried elsewhere."""
        import pyarrow.flight as flight

        candidates = uris or [self.location]
        last_error = None
        for uri in candidates:
            client = None
            started = False
            try:
                client = self.connect(uri)
                reader = client.do_get(flight.Ticket(ticket))
                for chunk in reader:
                    started = True
                    yield chunk.data
                return
            except (flight.FlightError, OSError, pa.ArrowException) as exc:
                if started:
                    raise
                last_error = exc
            finally:
                if client is not None:
                    client.close()
        raise ConnectionError(f"no location could serve the endpoint: {last_error}")
