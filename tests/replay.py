"""A brute-force, message-by-message replay of the device log in plain Python.

It walks the log in ``seq`` order and mutates an in-memory registry exactly
as the rules read: registrations upsert nodes and relabel or fit slots,
replacements retire and fit, packets bind to whatever is fitted at that
moment. The Spark jobs are compared with it on small tables.
"""

from __future__ import annotations

import json
import re
from dataclasses import dataclass, field
from datetime import datetime, timezone
from decimal import ROUND_FLOOR, ROUND_HALF_UP, Decimal

SLOT = re.compile(r"^S(\d+)_ID$")


def parse(body):
    if body is None:
        return None
    try:
        value = json.loads(body, parse_float=Decimal)
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def is_number(value) -> bool:
    return isinstance(value, (int, Decimal)) and not isinstance(value, bool)


def text_of(value):
    if value is None:
        return None
    if isinstance(value, str):
        return value
    return json.dumps(value, default=str)


def round4(value):
    return Decimal(value).quantize(Decimal("0.0001"), rounding=ROUND_HALF_UP)


def half_away(value) -> int:
    return int(Decimal(value).quantize(Decimal(1), rounding=ROUND_HALF_UP))


def second_of(ms) -> datetime:
    seconds = ((Decimal(ms) + 500) / 1000).to_integral_value(rounding=ROUND_FLOOR)
    return datetime.fromtimestamp(int(seconds), tz=timezone.utc).replace(tzinfo=None)


@dataclass
class Version:
    node_name: str | None
    slot: str
    stored_id: int | None
    valid_from_seq: int | None
    valid_to_seq: int | None
    description: str | None
    active: bool
    attrs: dict


@dataclass
class Registry:
    nodes: dict = field(default_factory=dict)
    versions: list = field(default_factory=list)
    rejects: dict = field(default_factory=dict)
    swaps: list = field(default_factory=list)

    def fitted(self, node_name):
        return [v for v in self.versions if v.node_name == node_name and v.active]


def load_registry(node_rows, sensor_rows) -> Registry:
    registry = Registry()
    names = {}
    for row in node_rows:
        names[row["id"]] = row["node_name"]
        if row["node_name"] is not None:
            registry.nodes[row["node_name"]] = {"stored_id": row["id"], "description": row["description"],
                                                "lat": row["lat"], "lon": row["lon"], "active": row["active"],
                                                "attrs": row["attrs"], "first_seq": None, "last_seq": None}
    for row in sensor_rows:
        registry.versions.append(Version(names.get(row["node_id"]), row["name"], row["id"], None, None,
                                         row["description"], bool(row["active"]), json.loads(row["attrs"])))
    return registry


def _register(registry: Registry, seq, body, slots, both_kinds):
    lat, lon = body.get("lat"), body.get("lon")
    lat4 = round4(lat) if is_number(lat) else None
    lon4 = round4(lon) if is_number(lon) else None
    if lat4 is None or lon4 is None or not (-90 <= lat4 <= 90) or not (-180 <= lon4 <= 180):
        return "bad coordinates"
    if not isinstance(body.get("node_id"), str) or "description" not in body:
        return "missing key"
    if both_kinds and slots and not isinstance(body.get("attrs"), dict):
        return "missing key"
    name = body["node_id"]
    description = body["description"] if isinstance(body["description"], str) else None
    node = registry.nodes.setdefault(name, {"stored_id": None, "first_seq": seq, "active": True, "attrs": "{}"})
    node.update({"description": description, "lat": lat4, "lon": lon4, "last_seq": seq})
    if node.get("first_seq") is None:
        node["first_seq"] = seq
    attrs = body.get("attrs") if isinstance(body.get("attrs"), dict) else {}
    for slot in slots:
        label = text_of(body[slot])
        current = [v for v in registry.fitted(name) if v.slot == slot]
        if current:
            for version in current:
                version.description, version.attrs = label, dict(attrs)
        else:
            registry.versions.append(Version(name, slot, None, seq, None, label, True, dict(attrs)))
    return None


def _replace(registry: Registry, seq, received_at, body, slots):
    name = body.get("node_id")
    if not isinstance(name, str) or name not in registry.nodes:
        return "unknown node"
    if not slots:
        return "no slots"
    if not isinstance(body.get("attrs"), dict):
        return "missing key"
    stamp = received_at.astimezone(timezone.utc).strftime("%Y-%m-%d %H:%M:%S")
    for slot in slots:
        label = text_of(body[slot])
        old = [v for v in registry.fitted(name) if v.slot == slot]
        registry.swaps.append((seq, name, slot, old[0].description if old else None, label))
        for version in old:
            version.active, version.valid_to_seq = False, seq
        attrs = {k: v for k, v in body["attrs"].items() if k != "active since"}
        attrs["active since"] = stamp
        registry.versions.append(Version(name, slot, None, seq, None, label, True, attrs))
    return None


def apply_control(registry: Registry, message, kinds=("register", "replace")):
    seq, kind = message["seq"], message["kind"]
    body = parse(message["body"])
    if body is None:
        return "invalid body"
    keys = list(body)
    both_kinds = len(kinds) > 1
    if both_kinds and any(k.startswith("S") and k.endswith("_ID") and not SLOT.match(k) for k in keys):
        return "bad slot key"
    slots = [k for k in keys if SLOT.match(k)]
    if kind == "register":
        return _register(registry, seq, body, slots, both_kinds)
    return _replace(registry, seq, message["received_at"], body, slots)


def replay(messages, node_rows, sensor_rows, kinds=("register", "replace")):
    """Walk the log; returns ``(registry, accepted packets, readings, rejects by seq, bound versions)``."""
    registry = load_registry(node_rows, sensor_rows)
    seen, packets, readings, rejects, bound = set(), [], [], {}, []
    for message in sorted(messages, key=lambda m: m["seq"]):
        seq, kind = message["seq"], message["kind"]
        if seq in seen:
            continue
        seen.add(seq)
        if kind in ("register", "replace"):
            if kind not in kinds:
                continue
            reason = apply_control(registry, message, kinds)
            if reason:
                rejects[seq] = (kind, reason)
        elif kind == "packet":
            body = parse(message["body"])
            if body is None:
                rejects[seq] = (kind, "invalid body")
                continue
            name = body.get("node_id")
            if not isinstance(name, str) or name not in registry.nodes:
                rejects[seq] = (kind, "unknown node")
                continue
            fitted = registry.fitted(name)
            bound.extend((seq, name, v.slot, v.stored_id, v.valid_from_seq) for v in fitted)
            complete = all(is_number(body.get(f"S{SLOT.match(v.slot).group(1)}{suffix}"))
                           for v in fitted for suffix in ("_R1", "_R2", "_Voltage"))
            if not is_number(body.get("timestamp")) or not all(k in body for k in ("P", "T", "RH")) \
                    or not complete:
                rejects[seq] = (kind, "missing key")
                continue
            packets.append({"seq": seq, "node_name": name, "sensor_ts": second_of(body["timestamp"]),
                            "received_at": message["received_at"], "body": body})
            for version in fitted:
                digits = SLOT.match(version.slot).group(1)
                readings.append((seq, name, second_of(body["timestamp"]), version,
                                 float(body[f"S{digits}_R1"]), half_away(body[f"S{digits}_R2"]),
                                 float(body[f"S{digits}_Voltage"])))
        else:
            rejects[seq] = (kind, "unknown kind")
    return registry, packets, readings, rejects, bound
