"""Plain pandas versions of the jobs, written row by row from their rules,
used to check the Spark jobs on small tables."""

from __future__ import annotations

import datetime as dt
import hashlib
import json
import math

import pandas as pd

import brute_decoder as B


def md5(text: str) -> str:
    return hashlib.md5(text.encode("utf-8")).hexdigest()


def messages(path: str) -> pd.DataFrame:
    df = pd.read_parquet(path)
    df["raw_xml"] = [None if v is None else bytes(v).decode("utf-8", "replace") for v in df["value"]]
    return df


def parsed(msgs: pd.DataFrame) -> pd.DataFrame:
    out = [B.decode(x) for x in msgs["raw_xml"]]
    res = msgs[["msg_id", "broker_ts", "raw_xml"]].copy()
    res["city"] = [o[0] for o in out]
    res["timestamp"] = [pd.Timestamp(o[1], tz="UTC") if o[1] is not None else None for o in out]
    res["celsius"] = [o[2] for o in out]
    res["fahrenheit"] = [o[3] for o in out]
    res["reject_reason"] = [o[4] for o in out]
    return res


def valid(p: pd.DataFrame) -> pd.DataFrame:
    v = p[p.reject_reason.isna()].copy()
    v["id"] = [md5(x) for x in v.raw_xml]
    return v.drop_duplicates("id")[["id", "city", "timestamp", "celsius", "fahrenheit"]]


def normalize(name):
    return B.normalize(name)


def population_ingest(files: pd.DataFrame) -> pd.DataFrame:
    rows = []
    for _, r in files.iterrows():
        try:
            doc = json.loads(r.body)
        except ValueError:
            doc = None
        if not isinstance(doc, dict):
            rows.append((r.file_name, None, None, None, None, "malformed_json"))
            continue
        def s(k):
            return doc.get(k) if isinstance(doc.get(k), str) else None

        p = doc.get("population_M")
        p = float(p) if isinstance(p, (int, float)) and not isinstance(p, bool) else None
        city, country = s("city"), s("country")
        reason = ("missing_city" if city is None or not city.strip() else
                  "missing_country" if country is None or not country.strip() else None)
        rows.append((r.file_name, city, country, p, s("updated_at_ts"), reason))
    return pd.DataFrame(rows, columns=["file_name", "city", "country", "population_M", "updated_at_ts",
                                       "reject_reason"])


def latest_population(ing: pd.DataFrame) -> dict:
    best = {}
    for _, r in ing[ing.reject_reason.isna()].iterrows():
        key = (normalize(r.country), normalize(r.city))
        rank = (r.updated_at_ts is not None, r.updated_at_ts or "",
                not (r.population_M is None or math.isnan(r.population_M)),
                -math.inf if r.population_M is None or math.isnan(r.population_M) else r.population_M)
        if key not in best or rank > best[key][0]:
            best[key] = (rank, r.population_M)
    return {k: v[1] for k, v in best.items()}


def ns(t):
    """Epoch nanoseconds of a timestamp (naive ones are UTC), or None."""
    if t is None or pd.isna(t):
        return None
    t = pd.Timestamp(t)
    return (t.tz_convert("UTC") if t.tzinfo else t.tz_localize("UTC")).value


def rank(t):
    """Sort key of a timestamp with NULL lowest."""
    v = ns(t)
    return (v is not None, v or 0)


def from_ns(v):
    return None if v is None else pd.Timestamp(v, tz="UTC")


def next_greater(times: list) -> dict:
    """Map each time (as epoch ns) to the smallest strictly greater one."""
    ordered = sorted(set(ns(t) for t in times if ns(t) is not None))
    return {t: (ordered[i + 1] if i + 1 < len(ordered) else None) for i, t in enumerate(ordered)}


def repair(rows: pd.DataFrame) -> pd.DataFrame:
    """Intervals and current flag for valid rows (city not null)."""
    rows = rows.reset_index(drop=True)
    to, flag = list(rows.active_to), list(rows.active_flag)
    for _, idx in rows[rows.city.notna()].groupby("city").groups.items():
        idx = list(idx)
        nxt = next_greater([rows.at[i, "active_from"] for i in idx])
        winner = max((rank(rows.at[i, "timestamp"]), rows.at[i, "id"]) for i in idx)[1]
        for i in idx:
            start = ns(rows.at[i, "active_from"])
            to[i] = from_ns(nxt.get(start)) if start is not None else None
            flag[i] = rows.at[i, "id"] == winner
    rows = rows.copy()
    rows["active_to"] = pd.Series(to, dtype=object)
    rows["active_flag"] = pd.Series(flag, dtype=object)
    return rows


def history_rows(p: pd.DataFrame) -> pd.DataFrame:
    h = p[p.raw_xml.notna()].copy()
    h["id"] = [md5(x) for x in h.raw_xml]
    h = h.drop_duplicates("id")
    h["active_from"] = h["timestamp"]
    h["active_to"] = None
    h["active_flag"] = [False if c is not None else None for c in h.city]
    return h[["id", "raw_xml", "city", "timestamp", "celsius", "fahrenheit", "active_from", "active_to",
              "active_flag"]]


def merge(stored: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
    new = rows[~rows.id.isin(set(stored.id))]
    touched = set(new.city.dropna())
    stored_t = stored[stored.city.isin(touched)]
    rest = stored[~stored.city.isin(touched)]
    both = pd.concat([stored_t.astype(object), new[new.city.notna()].astype(object)], ignore_index=True)
    return pd.concat([rest.astype(object), repair(both), new[new.city.isna()].astype(object)],
                     ignore_index=True)


def to_utc(ts):
    return None if ts is None or ts is pd.NaT else pd.Timestamp(ts).tz_convert("UTC") \
        if pd.Timestamp(ts).tzinfo else pd.Timestamp(ts, tz="UTC")


def cutoff(as_of: str) -> pd.Timestamp:
    d = pd.Timestamp(as_of, tz="UTC").normalize() - pd.Timedelta(days=3)
    return d


def frames_equal(left: pd.DataFrame, right: pd.DataFrame, key: list[str], tol: float = 1e-6) -> list:
    """Differences between two frames, compared by key: a short list."""
    problems = []
    l = left.set_index(key).sort_index()
    r = right.set_index(key).sort_index()
    if set(l.index) != set(r.index):
        problems.append(("keys", sorted(set(l.index) ^ set(r.index), key=str)[:5]))
        return problems
    r = r.loc[l.index]
    for col in l.columns:
        for k, a, b in zip(l.index, l[col], r[col]):
            na, nb = _isnull(a), _isnull(b)
            if na and nb:
                continue
            if na != nb:
                problems.append((col, k, a, b))
            elif isinstance(a, float) or isinstance(b, float):
                if abs(float(a) - float(b)) > tol:
                    problems.append((col, k, a, b))
            elif _norm(a) != _norm(b):
                problems.append((col, k, a, b))
            if len(problems) > 5:
                return problems
    return problems


def _isnull(v):
    try:
        return v is None or (not isinstance(v, (list, tuple, str)) and pd.isna(v))
    except (TypeError, ValueError):
        return False


def _norm(v):
    if isinstance(v, (pd.Timestamp, dt.datetime)):
        t = pd.Timestamp(v)
        return t.tz_convert("UTC").tz_localize(None) if t.tzinfo else t
    return v
