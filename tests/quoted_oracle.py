"""A brute-force reading of quoted review files, one character at a time, to check the distributed parser."""

import datetime
import re

INT_COLS = {7, 8, 9}


def _valid_int(s):
    return s is None or (re.fullmatch(r"-?[0-9]+", s) is not None and -(2**31) <= int(s) < 2**31)


def _valid_date(s):
    if s is None:
        return True
    if not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", s):
        return False
    try:
        datetime.date(int(s[:4]), int(s[5:7]), int(s[8:]))
        return True
    except ValueError:
        return False


def parse_quoted(text):
    """Records of one file: tab-separated fields, quoted fields may span lines, "" is one quote.

    A record whose quote never closes is not a record.
    """
    records, fields, cur, i, n = [], [], [], 0, len(text)
    at_start, quoted_any = True, False
    while i < n:
        ch = text[i]
        if at_start and ch == '"':
            quoted_any = True
            i += 1
            closed = False
            while i < n:
                if text[i] == '"':
                    if i + 1 < n and text[i + 1] == '"':
                        cur.append('"')
                        i += 2
                        continue
                    i += 1
                    closed = True
                    break
                cur.append(text[i])
                i += 1
            if not closed:
                return records
            at_start = False
            continue
        if ch == "\t":
            fields.append("".join(cur))
            cur, at_start = [], True
        elif ch == "\n":
            fields.append("".join(cur))
            records.append((fields, quoted_any))
            fields, cur, at_start, quoted_any = [], [], True, False
        else:
            cur.append(ch)
            at_start = False
        i += 1
    if cur or fields:
        fields.append("".join(cur))
        records.append((fields, quoted_any))
    return records


def expected_rows(lines):
    files = {}
    for r in lines:
        files.setdefault(r.file_name, []).append((r.line_no, r.line))
    out = []
    for name, rows in files.items():
        rows.sort()
        text = "\n".join(re.sub(r"\r$", "", line) for _, line in rows)
        records = parse_quoted(text)[1:]
        for fields, quoted_any in records:
            if fields == [""] and not quoted_any:
                continue
            if len(fields) != 15:
                continue
            vals = [f if f != "" else None for f in fields]
            if not all(_valid_int(vals[i]) for i in INT_COLS) or not _valid_date(vals[14]):
                continue
            for i in INT_COLS:
                vals[i] = int(vals[i]) if vals[i] is not None else None
            vals[14] = datetime.date.fromisoformat(vals[14]) if vals[14] is not None else None
            out.append(tuple(vals))
    return out
