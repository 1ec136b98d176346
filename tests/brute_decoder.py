"""A plain-Python decoder of station messages, written independently of the
Spark rules, used to check them row by row."""

from __future__ import annotations

import datetime as dt
import decimal
import re
import xml.parsers.expat

NUMBER = re.compile(r"[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)")


class _Tree:
    def __init__(self):
        self.stack = []
        self.root = None
        self.closed = False
        self.has_dtd = False

    def doctype(self, *_):
        self.has_dtd = self.has_dtd or not self.closed

    def start(self, tag, attrs):
        node = {"tag": tag, "attrs": attrs, "text": [], "children": []}
        if self.stack:
            self.stack[-1]["children"].append(node)
        elif self.root is None:
            self.root = node
        self.stack.append(node)

    def end(self, tag):
        self.stack.pop()
        if not self.stack:
            self.closed = True

    def chars(self, data):
        if self.stack:
            self.stack[-1]["text"].append(data)


def parse_xml(raw: str):
    """Root element as nested dicts, or None when not well-formed or with a
    document type declaration. Content after the root element is ignored."""
    tree = _Tree()
    p = xml.parsers.expat.ParserCreate()
    p.StartDoctypeDeclHandler = tree.doctype
    p.StartElementHandler = tree.start
    p.EndElementHandler = tree.end
    p.CharacterDataHandler = tree.chars
    try:
        p.Parse(raw, True)
    except xml.parsers.expat.ExpatError:
        if not tree.closed:
            return None
    return tree.root if tree.closed and not tree.has_dtd else None


def half_away(x: float, scale: int = 2) -> float:
    q = decimal.Decimal(repr(x)).quantize(decimal.Decimal(1).scaleb(-scale),
                                          rounding=decimal.ROUND_HALF_UP)
    return float(q)


def normalize(name: str) -> str:
    words = " ".join(name.split()).split(" ")
    return " ".join(w[:1].upper() + w[1:].lower() for w in words)


def parse_time(text: str):
    head = text[:19]
    if not re.fullmatch(r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d", head):
        return None
    try:
        return dt.datetime.strptime(head, "%Y-%m-%dT%H:%M:%S")
    except ValueError:
        return None


def decode(raw):
    """(city, timestamp, celsius, fahrenheit, reject_reason)."""
    reject = lambda r: (None, None, None, None, r)
    if raw is None or raw == "":
        return reject("malformed_xml")
    root = parse_xml(raw)
    if root is None:
        return reject("malformed_xml")
    city = ts_text = None
    has_ts = False
    values = []
    for child in root["children"]:
        text = "".join(child["text"]).strip()
        if child["tag"] == "city":
            city = text
        elif child["tag"] == "measured_at_ts":
            ts_text, has_ts = text, True
        elif child["tag"] == "temperature":
            for v in child["children"]:
                if v["tag"] == "value":
                    values.append((v["attrs"].get("unit"), "".join(v["text"]).strip()))
    if any(u not in ("celsius", "fahrenheit") for u, _ in values):
        return reject("bad_unit")
    if any(not NUMBER.fullmatch(t) for _, t in values):
        return reject("bad_number")
    ts = parse_time(ts_text) if has_ts else None
    if has_ts and ts is None:
        return reject("bad_timestamp")
    if not city:
        return reject("missing_city")
    if not has_ts:
        return reject("missing_timestamp")
    if not values:
        return reject("missing_temperature")
    c = f = None
    for u, t in values:
        if u == "celsius":
            c = float(t)
        else:
            f = float(t)
    if c is not None and f is not None and not (c * 1.8 + 31 <= f <= c * 1.8 + 33):
        return reject("unit_mismatch")
    if c is None:
        c = half_away((f - 32) / 1.8)
    if f is None:
        f = half_away(c * 1.8 + 32)
    return normalize(city), ts, c, f, None
