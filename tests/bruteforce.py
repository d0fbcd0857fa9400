"""Plain-Python versions of the payload jobs, computed row by row from the
parquet files with pyarrow, used as the expected results in tests."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

import pyarrow as pa
import pyarrow.parquet as pq

END = b"\xff\xff\xff\xff\x00\x00\x00\x00"
TYPES = {"BIGINT": pa.int64(), "DOUBLE": pa.float64(), "TIMESTAMP": pa.timestamp("us", tz="UTC")}


def table(data_dir, name):
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def parse(buf):
    if buf is None or not buf.endswith(END):
        return None
    try:
        r = pa.ipc.open_stream(buf)
        return r.schema, list(r)
    except Exception:
        return None


def declared(ddl):
    out = {}
    for part in ddl.split(","):
        name, typ = part.split()
        out[name] = TYPES[typ.upper()]
    return out


def status(p, ddl):
    if p["payload"] is None:
        return "null", None
    parsed = parse(p["payload"])
    if parsed is None:
        return "corrupt", None
    schema, _ = parsed
    want = declared(ddl)
    if sorted(schema.names) != sorted(want):
        return "schema", parsed
    for f in schema:
        t, w = f.type, want[f.name]
        ok = t.equals(w) or (pa.types.is_int32(t) and pa.types.is_int64(w)) or (
            pa.types.is_dictionary(t) and pa.types.is_string(w)
        ) or (pa.types.is_timestamp(t) and pa.types.is_timestamp(w) and t.tz is not None)
        if not ok:
            return "schema", parsed
    return "valid", parsed


def kept(payloads):
    best = {}
    for p in payloads:
        key = (p["upload_id"], p["batch_index"])
        rank = (p["received_at"], p["payload_id"])
        if key not in best or rank < (best[key]["received_at"], best[key]["payload_id"]):
            best[key] = p
    return list(best.values())


def payload_validation_report(data_dir):
    ddls = {d["dataset_id"]: d["schema_ddl"] for d in table(data_dir, "datasets")}
    payloads = table(data_dir, "payloads")
    keep = {p["payload_id"] for p in kept(payloads)}
    out = defaultdict(Counter)
    for p in payloads:
        c = out[p["dataset_id"]]
        c["n_payloads"] += 1
        if p["payload_id"] not in keep:
            c["n_copies"] += 1
            continue
        st, parsed = status(p, ddls[p["dataset_id"]])
        if st == "valid":
            rows = sum(b.num_rows for b in parsed[1])
            st = "valid" if rows else "empty"
        c["n_" + st] += 1
    cols = ["n_payloads", "n_copies", "n_null", "n_corrupt", "n_schema", "n_empty", "n_valid"]
    return [(d, *[c[k] for k in cols]) for d, c in out.items()]


def decoded_rows(data_dir):
    ddls = {d["dataset_id"]: d["schema_ddl"] for d in table(data_dir, "datasets")}
    out = []
    for p in kept(table(data_dir, "payloads")):
        st, parsed = status(p, ddls[p["dataset_id"]])
        if st != "valid":
            continue
        for b in parsed[1]:
            for r in b.to_pylist():
                label = r["label"]
                out.append(
                    (p["dataset_id"], p["upload_id"], p["batch_index"], p["payload_id"], r["rec_id"], label, r["data"], r.get("ts"))
                )
    return out


def dataset_info(data_dir):
    payloads = kept(table(data_dir, "payloads"))
    per_upload = defaultdict(lambda: [0, 0])
    for p in payloads:
        parsed = parse(p["payload"])
        if parsed is not None:
            per_upload[p["upload_id"]][0] += sum(b.num_rows for b in parsed[1])
        per_upload[p["upload_id"]][1] += len(p["payload"]) if p["payload"] is not None else 0
    eps = table(data_dir, "endpoints")
    out = []
    for d in table(data_dir, "datasets"):
        mine = [e for e in eps if e["dataset_id"] == d["dataset_id"]]
        ups = {e["upload_id"] for e in mine}
        rows = sum(per_upload[u][0] for u in ups if u in per_upload)
        size = sum(per_upload[u][1] for u in ups if u in per_upload)
        out.append((d["dataset_id"], d["descriptor"], d["schema_ddl"], len(mine), len(ups), rows, size))
    return out


def compacted(data_dir, max_rows=10000):
    ddls = {d["dataset_id"]: d["schema_ddl"] for d in table(data_dir, "datasets")}
    per = defaultdict(lambda: [None, 0, 0])
    for p in kept(table(data_dir, "payloads")):
        st, parsed = status(p, ddls[p["dataset_id"]])
        if st != "valid":
            continue
        e = per[p["upload_id"]]
        e[0] = p["dataset_id"]
        e[1] += 1
        e[2] += sum(b.num_rows for b in parsed[1])
    return [(u, d, n, r, math.ceil(r / max_rows)) for u, (d, n, r) in per.items()]


def quarantined(data_dir):
    ddls = {d["dataset_id"]: d["schema_ddl"] for d in table(data_dir, "datasets")}
    out = []
    for p in kept(table(data_dir, "payloads")):
        st, _ = status(p, ddls[p["dataset_id"]])
        if st != "valid":
            out.append((p["payload_id"], st))
    return out


def streams(data_dir, dataset_id):
    """The distinct uploads of a dataset by first endpoint: (endpoint_id,
    upload_id, valid batches in order as lists of record batches, failures)."""
    ddl = next(d["schema_ddl"] for d in table(data_dir, "datasets") if d["dataset_id"] == dataset_id)
    first = {}
    for e in table(data_dir, "endpoints"):
        if e["dataset_id"] == dataset_id:
            first[e["upload_id"]] = min(e["endpoint_id"], first.get(e["upload_id"], e["endpoint_id"]))
    batches = defaultdict(list)
    for p in kept([p for p in table(data_dir, "payloads") if p["upload_id"] in first]):
        batches[p["upload_id"]].append((p["batch_index"], p["payload_id"], *status(p, ddl)))
    out = []
    for upload_id, endpoint_id in first.items():
        own = sorted(batches[upload_id], key=lambda b: b[0])
        failed = [(upload_id, i, pid, st) for i, pid, st, _ in own if st != "valid"]
        out.append((endpoint_id, upload_id, [] if failed else [(i, parsed[1]) for i, _, _, parsed in own], failed))
    return sorted(out)


def dataset_rows(data_dir, dataset_id):
    return [
        (upload_id, i, r["rec_id"], r["label"], r["data"], r.get("ts"))
        for _, upload_id, batches, _ in streams(data_dir, dataset_id)
        for i, parts in batches
        for b in parts
        for r in b.to_pylist()
    ]


def merged_files(data_dir, dataset_id, k):
    found = streams(data_dir, dataset_id)
    k = min(k, len(found))
    size, extra = divmod(len(found), k)
    out, start = [], 0
    for index in range(k):
        run = found[start : start + size + (index < extra)]
        start += len(run)
        parts = [b for _, _, batches, _ in run for _, bs in batches for b in bs]
        out.append((index, run[0][0], len(run), len(parts), sum(b.num_rows for b in parts)))
    return out


def published(data_dir):
    """Rows of partitions that arrived whole, and (write_id, partition_id) of the others."""
    ddls = {d["dataset_id"]: d["schema_ddl"] for d in table(data_dir, "datasets")}
    best = {}
    for u in table(data_dir, "uploads"):
        if u["status"].strip().lower() == "committed":
            rank = (u["attempt"], u["finished_at"] is None, u["finished_at"], u["upload_id"])
            key = (u["write_id"], u["partition_id"])
            if key not in best or rank < best[key][0]:
                best[key] = (rank, u)
    batches = defaultdict(list)
    for p in kept(table(data_dir, "payloads")):
        batches[p["upload_id"]].append(p)
    rows, left_out = [], []
    for key, (_, u) in best.items():
        own = sorted(batches[u["upload_id"]], key=lambda p: p["batch_index"])
        parsed = [status(p, ddls[u["dataset_id"]]) for p in own]
        if own and [p["batch_index"] for p in own] == list(range(len(own))) and all(st == "valid" for st, _ in parsed):
            rows += [(u["dataset_id"], *key, i, r["rec_id"], r["label"], r["data"], r.get("ts")) for i, (_, (_, bs)) in enumerate(parsed) for b in bs for r in b.to_pylist()]
        else:
            left_out.append(key)
    return rows, left_out


def lost_rows(data_dir):
    """Rows of valid later copies that the first copy of their batch doesn't hold."""
    ddls = {d["dataset_id"]: d["schema_ddl"] for d in table(data_dir, "datasets")}
    payloads = table(data_dir, "payloads")
    first = {(p["upload_id"], p["batch_index"]): p["payload_id"] for p in kept(payloads)}
    holders = defaultdict(set)
    for p in payloads:
        st, parsed = status(p, ddls[p["dataset_id"]]) if p["dataset_id"] in ddls else ("schema", None)
        for batch in parsed[1] if st == "valid" else ():
            for r in batch.to_pylist():
                data = "NaN" if r["data"] != r["data"] else r["data"]
                holders[p["upload_id"], p["batch_index"], r["rec_id"], r["label"], data, r.get("ts")].add(p["payload_id"])
    return [(*k[:2], min(ids), *k[2:4], math.nan if k[4] == "NaN" else k[4], k[5]) for k, ids in holders.items() if first[k[:2]] not in ids]


def parsed_payloads(data_dir):
    """Every payload with its complete streams' schema and number of rows, or None twice."""
    for p in table(data_dir, "payloads"):
        parsed = parse(p["payload"])
        yield p, parsed and parsed[0], parsed and sum(b.num_rows for b in parsed[1])


def endpoint_manifest(data_dir):
    names = {d["dataset_id"]: d["descriptor"] for d in table(data_dir, "datasets")}
    rows, streams_of = {p["payload_id"]: n or 0 for p, _, n in parsed_payloads(data_dir)}, defaultdict(list)
    for p in kept(table(data_dir, "payloads")):
        streams_of[p["upload_id"]].append((rows[p["payload_id"]], len(p["payload"] or b"")))
    out = []
    for e in table(data_dir, "endpoints"):
        own = streams_of[e["upload_id"]]
        out.append((e["endpoint_id"], e["dataset_id"], names.get(e["dataset_id"]), e["locations"], len(own), sum(n for n, _ in own), sum(b for _, b in own)))
    return out


def kind(t):
    names = {pa.int32(): "int32", pa.int64(): "int64", pa.float64(): "double", pa.string(): "string"}
    return "dictionary" if pa.types.is_dictionary(t) else "timestamp" if pa.types.is_timestamp(t) else names.get(t, "other")


def schema_drift(data_dir):
    ddls, out = {d["dataset_id"]: d["schema_ddl"] for d in table(data_dir, "datasets")}, Counter()
    for p, schema, _ in parsed_payloads(data_dir):
        if schema is not None:
            fits = p["dataset_id"] in ddls and status(p, ddls[p["dataset_id"]])[0] == "valid"
            out[p["dataset_id"], tuple(schema.names), tuple(kind(t) for t in schema.types), fits] += 1
    return [(*k[:3], n, k[3]) for k, n in out.items()]


def batch_sizes(data_dir):
    out = defaultdict(list)
    for p, _, n in parsed_payloads(data_dir):
        if n is not None:
            out[p["dataset_id"], math.floor(math.log2(n)) + 1 if n else 0].append(n)
    return [(*k, len(ns), sum(ns)) for k, ns in out.items()]


def false_claims(data_dir):
    found = ((p, n) for p, _, n in parsed_payloads(data_dir) if p["n_rows_claimed"] is not None)
    return [(p["payload_id"], p["upload_id"], p["batch_index"], p["n_rows_claimed"], n) for p, n in found if n != p["n_rows_claimed"]]


def hourly_payloads(data_dir):
    ddls, out = {d["dataset_id"]: d["schema_ddl"] for d in table(data_dir, "datasets")}, defaultdict(lambda: [0, 0, 0])
    for p, _, n in parsed_payloads(data_dir):
        own = out[p["dataset_id"], p["received_at"].replace(minute=0, second=0, microsecond=0)]
        own[0] += 1
        if p["dataset_id"] in ddls and status(p, ddls[p["dataset_id"]])[0] == "valid":
            own[1] += 1
            own[2] += n
    return [(*k, *v) for k, v in out.items()]
