"""Plain-Python reading of Base64 JSON envelopes, used as an independent reference."""

from __future__ import annotations

import base64
import json
import re

import duckdb

USUAL = ["sid", "id", "position", "created_at", "created_meta", "updated_at", "updated_meta", "meta",
         "Year", "First Name", "County", "Sex", "Count"]
OUT = ["sid", "id", "position", "created_at", "created_meta", "updated_at", "updated_meta", "meta",
       "year", "first_name", "county", "sex", "count"]


def decode(content: bytes):
    core = re.sub(rb"[^A-Za-z0-9+/=]", b"", content).rstrip(b"=")
    if b"=" in core or len(core) % 4 == 1:
        return None, None
    raw = base64.b64decode(core + b"=" * (-len(core) % 4))
    try:
        return raw, raw.decode("utf-8")
    except UnicodeDecodeError:
        return raw, None


def cell(v):
    if v is None:
        return None
    if isinstance(v, str):
        return v
    if isinstance(v, bool):
        return "true" if v else "false"
    return json.dumps(v, separators=(",", ":"), ensure_ascii=False)


def inspect(content: bytes):
    """(n_bytes, text, status, header, rows, n_records) of one delivered file."""
    raw, text = decode(content)
    if raw is None:
        return None, None, "bad_base64", None, None, None
    if text is None:
        return len(raw), None, "bad_utf8", None, None, None
    try:
        doc = json.loads(text)
    except ValueError:
        doc = None
    if not isinstance(doc, dict):
        return len(raw), text, "bad_json", None, None, None
    cols = (((doc.get("meta") or {}) if isinstance(doc.get("meta"), dict) else {}).get("view") or {})
    cols = cols.get("columns") if isinstance(cols, dict) else None
    header = None
    if isinstance(cols, list):
        header = [cell(c.get("name")) if isinstance(c, dict) else None for c in cols]
    data = doc.get("data")
    n_records = len(data) if isinstance(data, list) else None
    if not header or any(h is None for h in header):
        status = "no_header"
    elif len(set(header)) < len(header):
        status = "duplicate_header"
    elif not isinstance(data, list) or not data:
        status = "no_data"
    elif any(not isinstance(r, list) or len(r) != len(header) for r in data):
        status = "bad_width"
    else:
        status = "ok"
    return len(raw), text, status, header, data, n_records


def table(tables_dir: str):
    con = duckdb.connect()
    return con.execute(
        f"SELECT path, modified_at, content FROM read_parquet('{tables_dir}/name_envelopes.parquet')"
    ).fetchall()


def loaded_rows(tables_dir: str):
    latest = {}
    for path, modified, content in table(tables_dir):
        if path not in latest or modified > latest[path][0]:
            latest[path] = (modified, content)
    out = []
    for path, (_, content) in latest.items():
        _, _, status, header, data, _ = inspect(content)
        if status != "ok":
            continue
        pos = {h: i for i, h in enumerate(header)}
        for r in data:
            out.append((path, *[cell(r[pos[h]]) if h in pos else None for h in USUAL]))
    return out
