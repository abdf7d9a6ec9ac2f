"""Plain-Python versions of the jobs, used to check the Spark plans.

Everything here runs on the driver with the standard library's ``csv``
module and dicts, straight from the rules each job follows.  It is slow and
simple on purpose: it shares no code with the package, so agreement between
the two is evidence that both follow the rules.
"""

from __future__ import annotations

import csv
import datetime as dt
import json
import re
from collections import Counter, defaultdict

import pyarrow.parquet as pq

csv.field_size_limit(1 << 30)

MARKERS = [
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN",
    "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null",
]
NON_EMPTY = [m for m in MARKERS if m]
PERIOD = "enrollment_year"
UTC = dt.timezone.utc


def _naive(ts):
    if ts is None:
        return None
    if ts.tzinfo is not None:
        ts = ts.astimezone(UTC).replace(tzinfo=None)
    return ts


def load(folder: str) -> dict[str, list[dict]]:
    out = {}
    for name in ("feeds", "file_listing", "export_records", "column_contract", "rename_requests", "job_runs"):
        rows = pq.read_table(f"{folder}/{name}.parquet").to_pylist()
        for r in rows:
            for k, v in r.items():
                if isinstance(v, dt.datetime):
                    r[k] = _naive(v)
        out[name] = rows
    return out


def split_path(path):
    if "/" in path:
        i = path.rindex("/")
        return path[:i], path[i + 1:]
    return "", path


def manifest_rows(listing, as_of=None):
    best = {}
    for r in listing:
        if as_of is not None and r["listed_at"] > as_of:
            continue
        cur = best.get(r["file_id"])
        if cur is None or r["listed_at"] > cur["listed_at"]:
            best[r["file_id"]] = r
    out = {}
    for fid, r in best.items():
        folder, name = split_path(r["path"])
        out[fid] = dict(r, folder=folder, name=name)
    return out


def parse(line: str) -> list[str]:
    return next(csv.reader([line]))


class Files:
    """Per-file view of the records table."""

    def __init__(self, records):
        by_file = defaultdict(list)
        for r in records:
            by_file[r["file_id"]].append((r["record_no"], r["record"]))
        self.info = {}
        for fid, recs in by_file.items():
            recs.sort()
            lines = []
            for no, rec in recs:
                line = rec[:-1] if rec.endswith("\r") else rec
                if line != "":
                    lines.append((no, line))
            if not lines:
                self.info[fid] = None
                continue
            hno, hline = lines[0]
            if hline.startswith("﻿"):
                hline = hline[1:]
            header = parse(hline)
            rows = [(no, parse(line)) for no, line in lines[1:]]
            self.info[fid] = {"header": header, "rows": rows}

    def get(self, fid):
        return self.info.get(fid)


def defective(header):
    return "" in header or len(set(header)) < len(header)


def long_row(info):
    return any(len(f) > len(info["header"]) for _, f in info["rows"])


def nullify(v):
    return None if v is None or v in MARKERS else v


# ---------------------------------------------------------------- files


def file_manifest(t):
    return [
        (fid, r["area"], r["path"], r["folder"], r["name"], r["size_bytes"], r["modified_at"], r["listed_at"])
        for fid, r in manifest_rows(t["file_listing"]).items()
    ]


def _match(t, man, require_time):
    out = []
    for f in t["feeds"]:
        for fid, r in man.items():
            if r["folder"] == f["landing_folder"] and f["report_name"] in r["name"] and r["name"].endswith(".csv"):
                if require_time and r["modified_at"] is None:
                    continue
                out.append((f, fid, r))
    return out


def match_files(t):
    man = manifest_rows(t["file_listing"])
    return [(f["feed_id"], fid, r["path"], r["modified_at"]) for f, fid, r in _match(t, man, False)]


def _latest(t, man):
    best = {}
    for f, fid, r in _match(t, man, True):
        key = (-r["modified_at"].timestamp(), r["path"])
        cur = best.get(f["feed_id"])
        if cur is None or key < cur[0]:
            best[f["feed_id"]] = (key, fid, r)
    return {feed: (fid, r) for feed, (_, fid, r) in best.items()}


def latest_file(t):
    man = manifest_rows(t["file_listing"])
    return [
        (feed, fid, r["path"], r["modified_at"], r["size_bytes"]) for feed, (fid, r) in _latest(t, man).items()
    ]


def expired_files(t, as_of=dt.datetime(2025, 7, 15), days=60):
    cutoff = as_of - dt.timedelta(days=days)
    man = manifest_rows(t["file_listing"])
    return [
        (fid, r["path"], r["modified_at"])
        for fid, r in man.items()
        if r["modified_at"] is not None and r["modified_at"] < cutoff
    ]


def purge_expired_archive(t, as_of=dt.datetime(2025, 7, 15)):
    man = manifest_rows(t["file_listing"])
    out = []
    for f in t["feeds"]:
        days = f["archive_max_days"] if f["archive_max_days"] is not None else 60
        cutoff = as_of - dt.timedelta(days=days)
        for fid, r in man.items():
            if r["folder"] == f["landing_folder"] + "/archive" and r["modified_at"] is not None and r["modified_at"] < cutoff:
                out.append((f["feed_id"], fid, r["path"], r["modified_at"], cutoff))
    return out


def archive_previous_drops(t):
    man = manifest_rows(t["file_listing"])
    return [
        (f["feed_id"], fid, r["path"], f["landing_folder"] + "/archive/" + r["name"])
        for f in t["feeds"]
        for fid, r in man.items()
        if r["folder"] == f["landing_folder"]
    ]


def ready_folders(t, as_of=dt.datetime(2025, 6, 1), settle=30):
    man = manifest_rows(t["file_listing"], as_of)
    out = []
    for f in t["feeds"]:
        files = [r for r in man.values() if r["folder"] == f["landing_folder"]]
        times = [r["modified_at"] for r in files if r["modified_at"] is not None]
        newest = max(times) if times else None
        ready = bool(files) and newest is not None and newest <= as_of - dt.timedelta(seconds=settle)
        out.append((f["feed_id"], len(files), newest, ready))
    return out


def unsettled_files(t):
    man = manifest_rows(t["file_listing"])
    sizes = defaultdict(set)
    late = defaultdict(bool)
    for r in t["file_listing"]:
        if r["size_bytes"] is not None:
            sizes[r["file_id"]].add(r["size_bytes"])
        if r["modified_at"] is not None and r["modified_at"] > r["listed_at"]:
            late[r["file_id"]] = True
    out = []
    for f in t["feeds"]:
        for fid, r in man.items():
            if r["folder"] != f["landing_folder"]:
                continue
            if r["name"].endswith(".tmp"):
                out.append((f["feed_id"], fid, r["path"], "temporary_name"))
            if len(sizes[fid]) >= 2:
                out.append((f["feed_id"], fid, r["path"], "size_changed"))
            if r["size_bytes"] == 0:
                out.append((f["feed_id"], fid, r["path"], "zero_size"))
            if late[fid]:
                out.append((f["feed_id"], fid, r["path"], "modified_after_listing"))
    return out


def storage_inventory(t):
    man = manifest_rows(t["file_listing"])
    out = []
    for f in t["feeds"]:
        places = {
            "landing": f["landing_folder"],
            "archive": f["landing_folder"] + "/archive",
            "current": f["current_folder"],
            "history": f["history_folder"],
        }
        for loc, folder in places.items():
            files = [r for r in man.values() if r["folder"] == folder]
            if not files:
                continue
            sizes = [r["size_bytes"] for r in files if r["size_bytes"] is not None]
            times = [r["modified_at"] for r in files if r["modified_at"] is not None]
            out.append((f["feed_id"], loc, len(files), sum(sizes), max(times) if times else None))
    return out


def _snapshot_path(f, period):
    return f"{f['current_folder']}/{f['snapshot_base']}_{period}.csv"


def _by_path(man):
    return {r["path"]: (fid, r) for fid, r in man.items()}


def stale_snapshots(t, period="2025"):
    man = manifest_rows(t["file_listing"])
    paths = _by_path(man)
    latest = _latest(t, man)
    out = []
    for f in t["feeds"]:
        if f["feed_id"] not in latest:
            continue
        dfid, dr = latest[f["feed_id"]]
        snap = paths.get(_snapshot_path(f, period))
        sfid, smod = (snap[0], snap[1]["modified_at"]) if snap else (None, None)
        needs = snap is None or smod is None or dr["modified_at"] > smod
        out.append((f["feed_id"], dfid, dr["modified_at"], sfid, smod, needs))
    return out


def replay_ingest_runs(t):
    feeds = {f["feed_id"]: f for f in t["feeds"]}
    out = []
    for run in t["job_runs"]:
        if run["mode"] not in ("ingest", "ingest_refresh", "ingest_model_refresh"):
            continue
        f = feeds[run["feed_id"]]
        man = manifest_rows(t["file_listing"], run["requested_at"])
        best = None
        for fid, r in man.items():
            if (
                r["folder"] == f["landing_folder"]
                and f["report_name"] in r["name"]
                and r["name"].endswith(".csv")
                and r["modified_at"] is not None
            ):
                key = (-r["modified_at"].timestamp(), r["path"])
                if best is None or key < best[0]:
                    best = (key, fid, r["path"])
        fid, path = (best[1], best[2]) if best else (None, None)
        out.append((run["run_id"], run["feed_id"], fid, path, _snapshot_path(f, run["school_year"])))
    return out


# ---------------------------------------------------------------- cells


def _csv_manifest(t):
    return {fid: r for fid, r in manifest_rows(t["file_listing"]).items() if r["name"].endswith(".csv")}


def load_audit(t, files):
    out = []
    for fid, r in _csv_manifest(t).items():
        info = files.get(fid)
        out.append((fid, r["path"], len(info["rows"]) if info else 0))
    return out


def empty_exports(t, files):
    man = manifest_rows(t["file_listing"])
    out = []
    for f, fid, r in _match(t, man, False):
        info = files.get(fid)
        if not info or not info["rows"]:
            out.append((f["feed_id"], fid, r["path"], f["reject_empty"]))
    return out


def header_catalog(t, files):
    out = []
    for fid, r in _csv_manifest(t).items():
        info = files.get(fid)
        if info:
            out += [(fid, r["path"], i, n) for i, n in enumerate(info["header"])]
    return out


def header_defects(t, files):
    out = []
    for fid, r in _csv_manifest(t).items():
        info = files.get(fid)
        if not info:
            continue
        h = info["header"]
        if "" in h:
            out.append((fid, r["path"], "blank", ""))
        for n, c in Counter(h).items():
            if c >= 2:
                out.append((fid, r["path"], "repeated", n))
        low = defaultdict(set)
        for n in h:
            low[n.lower()].add(n)
        for k, v in low.items():
            if len(v) >= 2:
                out.append((fid, r["path"], "case_clash", k))
    return out


def scan_export(t, files):
    out = []
    for fid in _csv_manifest(t):
        info = files.get(fid)
        if not info or defective(info["header"]):
            continue
        h = info["header"]
        for no, fields in info["rows"]:
            for i, n in enumerate(h):
                out.append((fid, no, i, n, fields[i] if i < len(fields) else None))
    return out


def marker_census(t, files):
    c = Counter()
    for fid, no, i, n, v in scan_export(t, files):
        if v in NON_EMPTY:
            c[(fid, i, n, v)] += 1
    return [k + (v,) for k, v in c.items()]


def ragged_records(t, files):
    out = []
    for fid in _csv_manifest(t):
        info = files.get(fid)
        if not info:
            continue
        for no, fields in info["rows"]:
            if len(fields) != len(info["header"]):
                out.append((fid, no, len(fields), len(info["header"])))
    return out


# ---------------------------------------------------------------- ingest


def _contracts(t):
    by = defaultdict(list)
    for e in t["column_contract"]:
        by[e["contract_id"]].append(e)
    for v in by.values():
        v.sort(key=lambda e: e["position"])
    return by


def ingest_judgement(t, files, period="2025"):
    """Per feed: (file_id, outcome, info, published names, period position, missing entries)."""
    man = manifest_rows(t["file_listing"])
    latest = _latest(t, man)
    contracts = _contracts(t)
    out = {}
    for f in t["feeds"]:
        feed = f["feed_id"]
        if feed not in latest:
            out[feed] = dict(file_id=None, outcome="no_file", info=None, data_rows=None, missing=[])
            continue
        fid, _ = latest[feed]
        info = files.get(fid)
        res = dict(file_id=fid, info=info, data_rows=len(info["rows"]) if info else 0, missing=[])
        if not info or defective(info["header"]):
            res["outcome"] = "bad_header"
            if info:
                res.update(_renamed(info["header"], contracts[f["contract_id"]]))
            out[feed] = res
            continue
        res.update(_renamed(info["header"], contracts[f["contract_id"]]))
        if long_row(info):
            res["outcome"] = "long_row"
        elif res["missing"]:
            res["outcome"] = "missing_columns"
        elif not info["rows"] and f["reject_empty"]:
            res["outcome"] = "empty"
        else:
            res["outcome"] = "loaded"
        out[feed] = res
    return out


def _renamed(header, contract):
    stamped = list(header)
    if PERIOD in stamped:
        ppos = stamped.index(PERIOD)
    else:
        stamped.append(PERIOD)
        ppos = len(stamped) - 1
    m = {e["source_name"]: e["published_name"] for e in contract}
    published = [m.get(n, n) for n in stamped]
    missing = [e for e in contract if e["published_name"] not in published]
    return dict(published=published, ppos=ppos, missing=missing)


def _ingest_values(j, fields, period):
    return [
        period if i == j["ppos"] else nullify(fields[i] if i < len(fields) else None)
        for i in range(len(j["published"]))
    ]


def ingest_snapshot(t, files, period="2025"):
    out = []
    for feed, j in ingest_judgement(t, files, period).items():
        if j["outcome"] != "loaded":
            continue
        for no, fields in j["info"]["rows"]:
            vals = _ingest_values(j, fields, period)
            out += [(feed, j["file_id"], no, i, n, v) for i, (n, v) in enumerate(zip(j["published"], vals))]
    return out


def ingest_snapshot_contract_order(t, files, period="2025"):
    contracts = _contracts(t)
    feeds = {f["feed_id"]: f for f in t["feeds"]}
    out = []
    for feed, j in ingest_judgement(t, files, period).items():
        if j["outcome"] != "loaded":
            continue
        contract = contracts[feeds[feed]["contract_id"]]
        for no, fields in j["info"]["rows"]:
            vals = _ingest_values(j, fields, period)
            by_name = {}
            for n, v in zip(j["published"], vals):
                by_name.setdefault(n, v)
            for e in contract:
                v = period if e["published_name"] == PERIOD else by_name[e["published_name"]]
                out.append((feed, j["file_id"], no, e["position"], e["published_name"], v))
    return out


def ingest_rejections(t, files):
    out = []
    for feed, j in ingest_judgement(t, files).items():
        missing = len(j["missing"]) if j["outcome"] == "missing_columns" else 0
        out.append((feed, j["file_id"], j["outcome"], j["data_rows"], missing))
    return out


def missing_columns(t, files):
    out = []
    for feed, j in ingest_judgement(t, files).items():
        if j["info"] is None:
            continue
        out += [(feed, j["file_id"], e["position"], e["published_name"]) for e in j["missing"]]
    return out


def unexpected_columns(t, files):
    contracts = _contracts(t)
    out = []
    for f in t["feeds"]:
        j = ingest_judgement(t, files)[f["feed_id"]]
        if j["info"] is None:
            continue
        sources = {e["source_name"] for e in contracts[f["contract_id"]]}
        out += [
            (f["feed_id"], j["file_id"], i, n) for i, n in enumerate(j["info"]["header"]) if n not in sources
        ]
    return out


def _fmt(v):
    if v is None:
        return ""
    if any(c in v for c in ',"\r\n'):
        return '"' + v.replace('"', '""') + '"'
    return v


def snapshot_csv_records(t, files, period="2025"):
    c = Counter()
    for feed, j in ingest_judgement(t, files, period).items():
        if j["outcome"] != "loaded":
            continue
        c[(feed, ",".join(_fmt(n) for n in j["published"]))] += 1
        for no, fields in j["info"]["rows"]:
            c[(feed, ",".join(_fmt(v) for v in _ingest_values(j, fields, period)))] += 1
    return [k + (v,) for k, v in c.items()]


def union_exports(t, files):
    man = manifest_rows(t["file_listing"])
    out = []
    for f in t["feeds"]:
        exports = []
        for fid, r in man.items():
            if r["folder"] in (f["landing_folder"], f["landing_folder"] + "/archive") and f["report_name"] in r["name"] and r["name"].endswith(".csv"):
                info = files.get(fid)
                if not info or defective(info["header"]) or long_row(info):
                    continue
                exports.append((r["modified_at"] is None, r["modified_at"] or dt.datetime.min, r["path"], fid, info))
        exports.sort(key=lambda e: e[:3])
        cols = []
        for *_, info in exports:
            for n in info["header"]:
                if n not in cols:
                    cols.append(n)
        for *_, fid, info in exports:
            pos = {n: i for i, n in enumerate(info["header"])}
            for no, fields in info["rows"]:
                for u, n in enumerate(cols):
                    v = None
                    if n in pos and pos[n] < len(fields):
                        v = nullify(fields[pos[n]])
                    out.append((f["feed_id"], fid, no, u, n, v))
    return out


# ---------------------------------------------------------------- history


def history_datasets(t, files):
    man = manifest_rows(t["file_listing"])
    out = defaultdict(list)
    for f in t["feeds"]:
        for fid, r in man.items():
            if r["folder"] == f["history_folder"] and r["name"].endswith(".csv"):
                out[f["feed_id"]].append((fid, r, files.get(fid)))
    return out


def _target(t, files, f, period="2025"):
    man = manifest_rows(t["file_listing"])
    hit = _by_path(man).get(_snapshot_path(f, period))
    if not hit:
        return None, None
    info = files.get(hit[0])
    return hit[0], (info["header"] if info else None)


def _renamed_info(info, mapping):
    if info is None or not mapping:
        return info
    return dict(info, header=[mapping.get(n, n) for n in info["header"]])


def align(t, files, mapping=None, period="2025"):
    """Per accepted feed: list of (file_id, path, info, target)."""
    ds = history_datasets(t, files)
    out = {}
    for f in t["feeds"]:
        _, target = _target(t, files, f, period)
        if target is None or PERIOD not in target:
            continue
        sets = [(fid, r, _renamed_info(info, mapping)) for fid, r, info in ds.get(f["feed_id"], [])]
        if any(info and (defective(info["header"]) or long_row(info)) for _, _, info in sets):
            continue
        out[f["feed_id"]] = (target, sets)
    return out


def _aligned_cells(accepted):
    out = []
    for feed, (target, sets) in accepted.items():
        for fid, r, info in sets:
            if not info:
                continue
            pos = {n: i for i, n in enumerate(info["header"])}
            for no, fields in info["rows"]:
                for i, n in enumerate(target):
                    v = ""
                    if n in pos:
                        cell = fields[pos[n]] if pos[n] < len(fields) else None
                        v = nullify(cell) or ""
                    out.append((feed, fid, no, i, n, v))
    return out


def align_history(t, files):
    return _aligned_cells(align(t, files))


def history_rewrite_audit(t, files):
    out = []
    for feed, (target, sets) in align(t, files).items():
        for fid, r, info in sets:
            h = info["header"] if info else []
            rows = len(info["rows"]) if info else 0
            added = len([n for n in target if n not in h])
            dropped = len({n for n in h if n not in target})
            out.append((feed, fid, r["path"], rows, rows, len(h), len(target), added, dropped))
    return out


def mappings(t):
    seen = {}
    for r in t["rename_requests"]:
        seen[(r["request_id"], r["pair_no"])] = r
    by = defaultdict(dict)
    for (rid, pno), r in sorted(seen.items()):
        by[rid][r["old_name"]] = r["new_name"]
    return dict(by)


def rename_history(t, files):
    ds = history_datasets(t, files)
    out = []
    for rid, m in sorted(mappings(t).items()):
        rows = []
        rejected = False
        for feed, sets in ds.items():
            for fid, r, info in sets:
                if not info:
                    continue
                new = [m.get(n, n) for n in info["header"]]
                if len(set(new)) < len(new):
                    rejected = True
                rows += [(rid, feed, fid, i, o, n) for i, (o, n) in enumerate(zip(info["header"], new))]
        if not rejected:
            out += rows
    return out


def rename_then_align_history(t, files, request_id=9):
    m = mappings(t).get(request_id, {})
    for sets in history_datasets(t, files).values():
        for fid, r, info in sets:
            if info:
                new = [m.get(n, n) for n in info["header"]]
                if len(set(new)) < len(new):
                    return []
    return _aligned_cells(align(t, files, mapping=m))


def rename_request_check(t, files):
    seen = {}
    for r in t["rename_requests"]:
        seen[(r["request_id"], r["pair_no"])] = r
    pairs = list(seen.values())
    headers = [info["header"] for sets in history_datasets(t, files).values() for _, _, info in sets if info]
    all_names = {n for h in headers for n in h}
    out = []
    for p in pairs:
        same = [q for q in pairs if q["request_id"] == p["request_id"]]
        overridden = lambda x: any(q["old_name"] == x["old_name"] and q["pair_no"] > x["pair_no"] for q in same)
        live_others = [q for q in same if not overridden(q) and q["pair_no"] != p["pair_no"]]
        olds = {q["old_name"] for q in same}
        if overridden(p):
            s = "overridden"
        elif p["new_name"] == p["old_name"]:
            s = "no_op"
        elif p["old_name"] not in all_names:
            s = "absent"
        elif any(q["new_name"] == p["new_name"] for q in live_others) or (
            any(p["old_name"] in h and p["new_name"] in h for h in headers) and p["new_name"] not in olds
        ):
            s = "collision"
        elif any(q["old_name"] == p["new_name"] and q["new_name"] == p["old_name"] for q in live_others):
            s = "swap"
        elif any(q["old_name"] == p["new_name"] for q in live_others):
            s = "chain"
        else:
            s = "ok"
        out.append((p["request_id"], p["pair_no"], p["old_name"], p["new_name"], s))
    return out


def cumulative_rename_map(t, contract_id=1):
    names = [e["published_name"] for e in _contracts(t)[contract_id]]
    cur = list(names)
    changes = [0] * len(names)
    for rid, m in sorted(mappings(t).items()):
        new = [m.get(n, n) for n in cur]
        if len(set(new)) < len(new):
            continue
        changes = [c + (a != b) for c, a, b in zip(changes, cur, new)]
        cur = new
    return list(zip(names, cur, changes))


def history_drift_report(t, files):
    out = []
    for f in t["feeds"]:
        _, target = _target(t, files, f)
        if target is None:
            continue
        for fid, r, info in history_datasets(t, files).get(f["feed_id"], []):
            h = info["header"] if info else []
            out += [(f["feed_id"], fid, "missing", i, n) for i, n in enumerate(target) if n not in h]
            out += [(f["feed_id"], fid, "unexpected", i, n) for i, n in enumerate(h) if n not in target]
    return out


def header_layouts(t, files):
    c = Counter()
    feeds = defaultdict(set)
    for feed, sets in history_datasets(t, files).items():
        for fid, r, info in sets:
            if info:
                key = tuple(info["header"])
                c[key] += 1
                feeds[key].add(feed)
    return [(list(k), v, len(feeds[k])) for k, v in c.items()]


def column_lineage(t, files):
    import re

    man = manifest_rows(t["file_listing"])
    out = []
    for f in t["feeds"]:
        per = defaultdict(list)
        for fid, r in man.items():
            m = re.search(r"([0-9]{4})\.csv$", r["name"])
            if r["folder"] in (f["history_folder"], f["current_folder"]) and m:
                info = files.get(fid)
                if info:
                    for n in set(info["header"]):
                        per[n].append(int(m.group(1)))
        out += [(f["feed_id"], n, len(ys), min(ys), max(ys)) for n, ys in per.items()]
    return out


def period_consistency(t, files):
    import re

    out = []
    for feed, sets in history_datasets(t, files).items():
        for fid, r, info in sets:
            m = re.search(r"([0-9]{4})\.csv$", r["name"])
            if not m:
                continue
            year = m.group(1)
            has = bool(info) and PERIOD in info["header"]
            rows = len(info["rows"]) if info else 0
            match = 0
            if has:
                i = info["header"].index(PERIOD)
                match = sum(1 for _, fl in info["rows"] if i < len(fl) and fl[i] == year)
            out.append((feed, fid, int(year), has, rows, match))
    return out


def describe_schema(t, files):
    out = []
    for f in t["feeds"]:
        fid, target = _target(t, files, f)
        if fid is None or target is None:
            continue
        doc = [{"name": n, "mode": "NULLABLE", "type": "STRING", "description": "", "fields": []} for n in target]
        out.append((f["feed_id"], fid, json.dumps(doc)))
    return out


def schema_change_report(t, files):
    out = []
    for f in t["feeds"]:
        _, cur = _target(t, files, f, "2025")
        _, prev = _target(t, files, f, "2024")
        if cur is None or prev is None:
            continue
        out += [(f["feed_id"], "added", i, n) for i, n in enumerate(cur) if n not in prev]
        out += [(f["feed_id"], "removed", i, n) for i, n in enumerate(prev) if n not in cur]
    return out


def published_applications(t, files):
    judged = ingest_judgement(t, files)
    accepted = align(t, files)
    both = {feed for feed, j in judged.items() if j["outcome"] == "loaded"} & set(accepted)
    out = [(feed, fid, no, n, v) for feed, fid, no, i, n, v in ingest_snapshot(t, files) if feed in both]
    out += [(feed, fid, no, n, v) for feed, fid, no, i, n, v in _aligned_cells(accepted) if feed in both]
    return out


# ---------------------------------------------------------------- streams


def _first_rows(t):
    first = {}
    for r in t["file_listing"]:
        cur = first.get(r["file_id"])
        if cur is None or r["listed_at"] < cur["listed_at"]:
            first[r["file_id"]] = r
    return first


def _stream_drops(t, files):
    contracts = _contracts(t)
    out = []
    for fid, r in _first_rows(t).items():
        folder, name = split_path(r["path"])
        for f in t["feeds"]:
            if folder == f["landing_folder"] and f["report_name"] in name and name.endswith(".csv") and r["modified_at"] is not None:
                info = files.get(fid)
                j = _renamed(info["header"], contracts[f["contract_id"]]) if info else None
                ok = (
                    info is not None
                    and not defective(info["header"])
                    and not long_row(info)
                    and not j["missing"]
                    and not (not info["rows"] and f["reject_empty"])
                )
                out.append((f, fid, r, info, ok))
    return out


def ingest_new_drops(t, files):
    per_feed = defaultdict(list)
    for f, fid, r, info, ok in _stream_drops(t, files):
        per_feed[f["feed_id"]].append((r["listed_at"], r["path"], fid, r, info, ok))
    out = []
    for feed, drops in per_feed.items():
        best = None
        for listed, path, fid, r, info, ok in sorted(drops, key=lambda d: (d[0], d[1])):
            pub = ok and (best is None or r["modified_at"] > best)
            if pub:
                best = r["modified_at"]
            out.append((feed, fid, path, r["modified_at"], listed, len(info["rows"]) if ok else None, pub))
    return out


def drift_alerts_stream(t, files):
    contracts = _contracts(t)
    out = []
    for f, fid, r, info, ok in _stream_drops(t, files):
        if info is None:
            continue
        contract = contracts[f["contract_id"]]
        sources = {e["source_name"] for e in contract}
        m = {e["source_name"]: e["published_name"] for e in contract}
        renamed = [m.get(n, n) for n in info["header"]]
        out += [(f["feed_id"], fid, "unexpected", i, n) for i, n in enumerate(info["header"]) if n not in sources]
        out += [
            (f["feed_id"], fid, "missing", e["position"], e["published_name"])
            for e in contract
            if e["published_name"] != PERIOD and e["published_name"] not in renamed
        ]
    return out


def repeated_rows(t, files):
    out = []
    # Raw data lines (line end removed) per file, after the first non-blank one.
    by_file = defaultdict(list)
    for r in t["export_records"]:
        line = r["record"][:-1] if r["record"].endswith("\r") else r["record"]
        if line != "":
            by_file[r["file_id"]].append((r["record_no"], line))
    csv_files = _csv_manifest(t)
    for fid, lines in by_file.items():
        if fid not in csv_files:
            continue
        lines.sort()
        c = Counter(line for _, line in lines[1:])
        out += [(fid, line, n) for line, n in c.items() if n >= 2]
    return out


def ingest_and_refresh_models(t, files):
    per = defaultdict(lambda: [0, 0, None])
    for feed, fid, no, i, n, v in ingest_snapshot(t, files):
        e = per[(feed, n)]
        e[0] += 1
        e[1] += v is not None
        e[2] = i if e[2] is None else min(e[2], i)
    return [(feed, n, a, b, c) for (feed, n), (a, b, c) in per.items()]


def feed_status(t, files):
    judged = {r[0]: r for r in ingest_rejections(t, files)}
    stale = {r[0]: r[5] for r in stale_snapshots(t)}
    as_of = max(r["listed_at"] for r in t["file_listing"])
    ready = {r[0]: r[3] for r in ready_folders(t, as_of=as_of)}
    unsettled = defaultdict(set)
    for feed, fid, path, reason in unsettled_files(t):
        unsettled[feed].add(fid)
    return [
        (feed, r[1], r[2], r[3], stale.get(feed), ready.get(feed), len(unsettled[feed]))
        for feed, r in judged.items()
    ]


def replay_all_runs(t, files):
    """Each run in turn on the text that earlier runs left; returns the final cells and each run's outcome."""
    feeds, contracts, requests = {f["feed_id"]: f for f in t["feeds"]}, _contracts(t), mappings(t)
    loads = {r[0]: r for r in replay_ingest_runs(t)}
    snapshots = {(f["feed_id"], r["path"]): files.get(fid) and files.get(fid)["header"] for f in t["feeds"]
                 for fid, r in manifest_rows(t["file_listing"]).items()}
    history = {feed: {fid: info and dict(info) for fid, _, info in sets} for feed, sets in history_datasets(t, files).items()}
    outcomes = {}
    for run in sorted(t["job_runs"], key=lambda r: (r["requested_at"], r["run_id"])):
        feed, sets = feeds[run["feed_id"]], history.get(run["feed_id"], {})
        headers = [info["header"] for info in sets.values() if info]
        outcome = "unchanged"
        if run["run_id"] in loads:
            _, _, fid, _, path = loads[run["run_id"]]
            info = files.get(fid)
            new = _renamed(info["header"], contracts[feed["contract_id"]]) if info else None
            if fid is None:
                outcome = "no_file"
            elif not info or defective(info["header"]):
                outcome = "bad_header"
            elif long_row(info):
                outcome = "long_row"
            elif new["missing"]:
                outcome = "missing_columns"
            elif not info["rows"] and feed["reject_empty"]:
                outcome = "empty"
            else:
                outcome = "loaded"
                snapshots[feed["feed_id"], path] = new["published"]
        elif run["mode"] == "align":
            target = snapshots.get((feed["feed_id"], _snapshot_path(feed, run["school_year"])))
            if target is None or PERIOD not in target:
                outcome = "no_target"
            elif any(map(defective, headers)) or any(info and long_row(info) for info in sets.values()):
                outcome = "bad_dataset"
            else:
                outcome = "aligned"
                for fid, info in sets.items():
                    at = {n: i for i, n in enumerate(info["header"])} if info else {}
                    cell = lambda f, n: nullify(f[at[n]]) or "" if n in at and at[n] < len(f) else ""
                    sets[fid] = {"header": target, "rows": [(no, [cell(f, n) for n in target]) for no, f in (info["rows"] if info else [])]}
        elif run["mode"] == "rename":
            names = requests.get(run["rename_request_id"])
            renamed = {fid: [(names or {}).get(n, n) for n in info["header"]] for fid, info in sets.items() if info}
            if names is None:
                outcome = "no_request"
            elif any(len(set(h)) < len(h) for h in renamed.values()):
                outcome = "collision"
            else:
                outcome = "renamed"
                for fid, header in renamed.items():
                    sets[fid] = {"header": header, "rows": sets[fid]["rows"]}
        outcomes[run["run_id"]] = (run["run_id"], run["feed_id"], run["mode"], outcome)
    cells = [
        (feed, fid, no, i, n, nullify(f[i]) if i < len(f) else None)
        for feed, sets in history.items() for fid, info in sets.items() if info
        for no, f in info["rows"] for i, n in enumerate(info["header"])
    ]
    return cells, list(outcomes.values())


def _states(t, files):
    """Per feed, its published drops in order: (file_id, modified_at, judgement, applications)."""
    feeds, contracts = {f["feed_id"]: f for f in t["feeds"]}, _contracts(t)
    out = defaultdict(list)
    for feed, fid, path, modified, listed, _, published in sorted(ingest_new_drops(t, files), key=lambda r: (r[0], r[4], r[2])):
        if not published:
            continue
        info = files.get(fid)
        judged = _renamed(info["header"], contracts[feeds[feed]["contract_id"]])
        apps = {}
        for no, fields in sorted(info["rows"]):
            row = dict(reversed(list(zip(judged["published"], _ingest_values(judged, fields, "2025")))))
            if row["App_Record_ID"] is not None:
                apps[row["App_Record_ID"]] = row
        out[feed].append((fid, modified, contracts[feeds[feed]["contract_id"]], apps))
    return out


def application_versions(t, files):
    out = []
    for feed, states in _states(t, files).items():
        open_, counts = {}, Counter()
        for fid, modified, contract, apps in [*states, (None, None, None, None)]:
            contents = {a: tuple(r[e["published_name"]] for e in contract) for a, r in apps.items()} if apps is not None else {}
            for a in [a for a in open_ if apps is None or contents.get(a) != open_[a][-1]]:
                version, start, since, content = open_.pop(a)
                out.append((feed, a, version, start, since, modified, content))
            for a, content in contents.items():
                if a not in open_:
                    counts[a] += 1
                    open_[a] = (counts[a], fid, modified, content)
    return out


def enrollment_tracker(t, files):
    out = []
    for feed, states in _states(t, files).items():
        before = {}
        for fid, modified, _, apps in states:
            names = ("Campus_Requested", "Grade_Requested", "Record_Status")
            now = {a: tuple((r.get(n) or "").strip(" ").lower() for n in names) for a, r in apps.items()}
            for group in {*now.values(), *before.values()}:
                own, old = ({a for a, g in groups.items() if g == group} for groups in (now, before))
                out.append((feed, fid, modified, *group, len(own), len(own - old), len(old - own)))
            before = now
    return out


def repair_retyped_history(t, files):
    out = []
    feeds = {f["feed_id"]: f for f in t["feeds"]}
    digits = lambda v: v != "" and all(c in "0123456789" for c in v)
    column = lambda info, i: [nullify(f[i]) for _, f in info["rows"] if i < len(f) and nullify(f[i]) is not None]
    for feed, (target, sets) in align(t, files).items():
        info = files.get(_target(t, files, feeds[feed])[0])
        for fid, _, own in sets:
            for i, name in enumerate(own["header"] if own else []):
                wanted = column(info, target.index(name)) if name in target else []
                cells = column(own, i)
                plain = [v.removesuffix(".0") for v in cells]
                if not wanted or not all(map(digits, wanted)) or not all(map(digits, plain)):
                    continue
                lengths = {len(v) for v in wanted}
                pad = len(lengths) == 1 and any(v[0] == "0" for v in wanted) and all(len(v) <= max(lengths) for v in plain)
                for no, fields in own["rows"]:
                    old = nullify(fields[i]) if i < len(fields) else None
                    if old is not None:
                        new = old.removesuffix(".0").zfill(max(lengths) if pad else 0)
                        if new != old:
                            out.append((feed, fid, no, i, name, old, new))
    return out


def snapshot_history_counts(t, files):
    counts, feeds = defaultdict(lambda: [0, 0]), {f["feed_id"]: f for f in t["feeds"]}
    snapshots = {j["file_id"] for j in ingest_judgement(t, files).values()}
    for feed, fid, no, name, value in published_applications(t, files):
        if name == PERIOD:
            counts[feed, value][fid not in snapshots] += 1
    return [(feed, year, *n) for (feed, year), n in counts.items()]


def find_renamed_columns(t, files):
    out, feeds = [], {f["feed_id"]: f for f in t["feeds"]}
    for feed, (target, sets) in align(t, files).items():
        info = files.get(_target(t, files, feeds[feed])[0])
        old, new, together = defaultdict(set), defaultdict(set), set()
        for values, source in [(new, info), *((old, own) for _, _, own in sets if own)]:
            for i, name in enumerate(source["header"]):
                values[name] |= {v for _, f in source["rows"] if i < len(f) and (v := nullify(f[i])) is not None}
        for _, _, own in sets:
            together |= {(a, b) for a in (own or {"header": []})["header"] for b in (own or {"header": []})["header"]}
        pairs = [
            (-len(old[a] & new[b]) / len(old[a] | new[b]), a, b)
            for a in old if a not in target for b in new if (a, b) not in together and old[a] & new[b]
        ]
        for pair in pairs:
            if pair == min(p for p in pairs if p[1] == pair[1]) == min(p for p in pairs if p[2] == pair[2]):
                out.append((feed, pair[1], pair[2], len(old[pair[1]] & new[pair[2]]), -pair[0]))
    return out


def match_learners(t, files):
    apps = defaultdict(dict)
    for feed, fid, no, name, value in published_applications(t, files):
        apps[feed, fid, no][name] = value
    group, members = {}, {}
    for app, row in apps.items():
        number, born = row.get("Portal_Learner_ID") or "", row.get("Learner_DOB") or ""
        names = [(row.get(c) or "").strip(" ").lower() for c in ("Learner_First", "Learner_Last")]
        keys = [("app", app)]
        if re.fullmatch(r"[0-9]+(\.0)?", number):
            keys.append(int(number.split(".")[0]))
        for form, pattern in (("%Y-%m-%d", r"[0-9]{4}-[0-9]{2}-[0-9]{2}"), ("%m/%d/%Y", r"[0-9]{2}/[0-9]{2}/[0-9]{4}")):
            if all(names) and re.fullmatch(pattern, born):
                try:
                    keys.append((*names, dt.datetime.strptime(born, form)))
                except ValueError:
                    pass
        found = {group[k] for k in keys if k in group}
        home = max(found, key=lambda g: len(members[g])) if found else app
        merged = members.setdefault(home, [])
        for other in found - {home}:
            merged += members.pop(other)
        merged += keys
        group.update(dict.fromkeys(merged if len(found) > 1 else keys, home))
    first = {g: min(k[1][1:] for k in keys if isinstance(k, tuple) and k[0] == "app") for g, keys in members.items()}
    return [(*app, *first[group["app", app]]) for app in apps]
