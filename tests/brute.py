"""Plain-Python statements of the parsing rules, row by row, used as
brute-force checks of the Spark jobs on small tables."""

from __future__ import annotations

import json
import re

import pandas as pd

HOST = "track.shop.example"


def java_split(text: str, sep: str) -> list[str]:
    """Split keeping inner empty parts and dropping trailing empty parts."""
    parts = text.split(sep)
    if text == "":
        return [""]
    while parts and parts[-1] == "":
        parts.pop()
    return parts


def url_decode(value: str):
    """'+' is a space, %XX escapes are UTF-8 bytes (bad bytes become U+FFFD),
    a malformed escape gives None."""
    out = bytearray()
    i = 0
    while i < len(value):
        ch = value[i]
        if ch == "%":
            hex2 = value[i + 1:i + 3]
            if len(hex2) < 2 or not re.fullmatch(r"[0-9A-Fa-f]{2}", hex2):
                return None
            out.append(int(hex2, 16))
            i += 3
        else:
            out.extend((" " if ch == "+" else ch).encode("utf-8"))
            i += 1
    return out.decode("utf-8", errors="replace")


def query_params(q: str | None):
    if q is None:
        return None
    result: dict = {}
    for piece in q.split("&"):
        parts = re.sub("=+$", "", piece).split("=")
        if len(parts) != 2:
            continue
        key, value = parts
        result.pop(key, None)
        result[key] = url_decode(value.replace("\\x", "%"))
    return result


def fields_of(line: str) -> list[str]:
    return java_split(line.replace("%", ""), "|")


def kept(line: str | None) -> bool:
    if line is None:
        return False
    f = fields_of(line)
    return (len(f) >= 15 and not f[0].startswith("127.0.0.1") and f[1] == HOST
            and f[5] not in ("HEAD / HTTP/1.0", "GET / HTTP/1.0") and not f[5].startswith("OPTIONS") and f[14] != "")


def strict_int(text):
    if text is None or not re.fullmatch(r"-?[0-9]+", text):
        return None
    n = int(text)
    return n if -(2 ** 63) <= n < 2 ** 63 else None


def json_object(text):
    if text is None:
        return None
    try:
        value = json.loads(text)
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def value_text(value):
    """A string's text, JSON null as None, other values as JSON text."""
    if value is None:
        return None
    if isinstance(value, str):
        return value
    if isinstance(value, bool):
        return "true" if value else "false"
    if isinstance(value, (int, float)):
        return repr(value) if isinstance(value, float) else str(value)
    return json.dumps(value, ensure_ascii=False, separators=(",", ":"))


def same_json_text(a, b) -> bool:
    """Equal as parsed JSON values (numbers by numeric value)."""
    if a is None or b is None:
        return a is b
    try:
        return json.loads(a) == json.loads(b)
    except ValueError:
        return a == b


def canonical_json(value) -> str:
    """JSON text with sorted keys and integral floats written as integers, so
    values equal as parsed JSON compare equal."""

    def walk(v):
        if isinstance(v, float) and v.is_integer():
            return int(v)
        if isinstance(v, dict):
            return {k: walk(x) for k, x in v.items()}
        if isinstance(v, list):
            return [walk(x) for x in v]
        return v

    return json.dumps(walk(value), sort_keys=True, ensure_ascii=False)


def rows(df) -> pd.DataFrame:
    return df.toPandas()
