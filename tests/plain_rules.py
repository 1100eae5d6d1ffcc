"""Plain-Python statements of what the feed and message jobs compute, for small inputs.

Each function restates a job's rules row by row, independently of Spark, so
tests can compare the distributed result with it on small tables.
"""

from __future__ import annotations

import datetime as dt
import decimal
import json
import re
from collections import defaultdict

COLUMNS = ["transaction_id", "account_id", "transaction_date", "transaction_type", "amount", "channel", "status"]
STANDARD = ",".join(COLUMNS)
BOM = "\ufeff"


def split_csv(text: str) -> list[str]:
    if text == "":
        return []
    fields, cur, quoted = [], [], False
    for ch in text:
        if ch == '"':
            quoted = not quoted
            cur.append(ch)
        elif ch == "," and not quoted:
            fields.append("".join(cur))
            cur = []
        else:
            cur.append(ch)
    fields.append("".join(cur))
    out = []
    for f in fields:
        if len(f) >= 2 and f.startswith('"') and f.endswith('"'):
            f = f[1:-1].replace('""', '"')
        out.append(f)
    return out


def clean(line: str) -> str:
    if line.startswith(BOM):
        line = line[1:]
    if line.endswith("\r"):
        line = line[:-1]
    return line


def batch_of(name: str) -> str:
    m = re.search(r"(\d{8})", name)
    return m.group(1) if m else ""


def by_file(rows):
    files = defaultdict(list)
    for name, no, line in rows:
        files[name].append((no, line))
    for name in files:
        files[name].sort()
    return files


def bronze(rows) -> list[tuple]:
    out = []
    for name, lines in by_file(rows).items():
        header = {}
        for no, line in lines:
            if no == 1:
                fields = split_csv(clean(line))
                header = {c: fields.index(c) + 1 for c in COLUMNS if c in fields}
        for no, line in lines:
            if no == 1:
                continue
            text = clean(line)
            if text == "":
                continue
            fields = split_csv(text)
            values = []
            for c in COLUMNS:
                pos = header.get(c, 0)
                v = fields[pos - 1] if 0 < pos <= len(fields) else None
                values.append(None if v == "" else v)
            out.append(tuple(values) + (name, no, batch_of(name)))
    return out


def strict_date(text):
    if text is None or not re.fullmatch(r"\d{4}-\d{2}-\d{2}", text):
        return None
    try:
        return dt.date.fromisoformat(text)
    except ValueError:
        return None


def strict_amount(text):
    if text is None or not re.fullmatch(r"-?\d+(\.\d+)?", text):
        return None
    value = decimal.Decimal(text).quantize(decimal.Decimal("0.01"), rounding=decimal.ROUND_HALF_UP)
    if abs(value) >= decimal.Decimal(10) ** 13:
        return None
    return value


def conform(bronze_rows) -> list[tuple]:
    out = []
    for tid, acc, date, ttype, amount, channel, status, name, no, batch in bronze_rows:
        d, a = strict_date(date), strict_amount(amount)
        failed = sorted([c for c, text, val in (("transaction_date", date, d), ("amount", amount, a))
                         if text is not None and val is None])
        out.append((tid, acc, d, ttype, a, channel, status, name, no, batch, failed))
    return out


def audit(rows) -> list[tuple]:
    out = []
    for name, lines in by_file(rows).items():
        header = [line for no, line in lines if no == 1]
        data = [line[:-1] if line.endswith("\r") else line for no, line in lines if no > 1]
        data = [t for t in data if t != ""]
        first = header[0] if header else ""
        h = first[:-1] if first.endswith("\r") else first
        h = h[1:] if h.startswith(BOM) else h
        d = batch_of(name)
        out.append((name, len(lines), len(data), dt.date(int(d[:4]), int(d[4:6]), int(d[6:])),
                    name.endswith("_resend.csv"), first.startswith(BOM),
                    all(line.endswith("\r") for no, line in lines), h == STANDARD,
                    sum(1 for t in data if len(split_csv(t)) != 7)))
    return out


def infer(rows) -> list[tuple]:
    out = []
    for name, lines in by_file(rows).items():
        texts = [(no, clean(line)) for no, line in lines]
        texts = [(no, t) for no, t in texts if t != ""]
        header = [split_csv(t) for no, t in texts if no == 1]
        data = [split_csv(t) for no, t in texts if no > 1]
        for pos, col in enumerate(header[0] if header else [], start=1):
            values = [f[pos - 1] for f in data if len(f) >= pos and f[pos - 1] != ""]
            nulls = len(data) - len(values)

            def whole(v, bits):
                return re.fullmatch(r"[+-]?\d+", v) is not None and -(2 ** (bits - 1)) <= int(v) < 2 ** (bits - 1)

            if not values:
                kind = "string"
            elif all(whole(v, 32) for v in values):
                kind = "int"
            elif all(whole(v, 64) for v in values):
                kind = "bigint"
            elif all(re.fullmatch(r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", v) for v in values):
                kind = "double"
            elif all(strict_date(v) is not None for v in values):
                kind = "date"
            else:
                kind = "string"
            out.append((name, pos, col, kind, nulls))
    return out


ISO_UTC = re.compile(r"\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]00:?00)")


def judge(payload: str | None, accounts: set[str]):
    """(reasons, silver row or None) for one message payload."""
    try:
        obj = json.loads(payload) if payload is not None else None
    except ValueError:
        obj = None
    if not isinstance(obj, dict):
        return ["malformed"], None

    def text(key):
        v = obj.get(key)
        if v is None or isinstance(v, (dict, list)):
            return None if v is None else json.dumps(v)
        if isinstance(v, bool):
            return "true" if v else "false"
        return str(v)

    tid = text("transaction_id")
    if tid is None or tid == "":
        return ["malformed"], None
    reasons = []
    acc = text("account_id")
    if acc is None or acc == "":
        reasons.append("missing_account")
    elif acc not in accounts:
        reasons.append("unknown_account")
    et = text("event_time")
    when = None
    if et is not None and ISO_UTC.fullmatch(et):
        when = dt.datetime.fromisoformat(et.replace("Z", "+00:00")).astimezone(dt.timezone.utc).replace(tzinfo=None)
    if when is None:
        reasons.append("missing_event_time")
    amount = strict_amount(text("amount"))
    if amount is None or amount <= 0:
        reasons.append("bad_amount")
    if reasons:
        return sorted(reasons), None
    return [], (tid, acc, when, text("transaction_type"), amount, text("channel"), text("status"))
