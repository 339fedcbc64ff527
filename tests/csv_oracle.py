"""A character-by-character reading of the loader's CSV dialect, used as a brute-force check."""

from __future__ import annotations

LIMITS = (30, 200, 150)


def split_records(body: str):
    """Records after the header as lists of (value, quoted, malformed) fields."""
    cut = body.find("\n")
    data = "" if cut < 0 else body[cut + 1:]
    if data.endswith("\n"):
        data = data[:-1]
    if data == "":
        return []
    records, fields = [], []
    i, n = 0, len(data)
    while True:
        # read one field starting at i
        if i < n and data[i] == '"':
            j, buf, closed = i + 1, [], False
            while j < n:
                if data[j] == '"':
                    if j + 1 < n and data[j + 1] == '"':
                        buf.append('"')
                        j += 2
                        continue
                    closed = True
                    j += 1
                    break
                buf.append(data[j])
                j += 1
            junk_start = j
            if closed:
                while j < n and data[j] not in ",\n":
                    j += 1
            malformed = (not closed) or j > junk_start
            fields.append(("".join(buf), True, malformed))
        else:
            j = i
            while j < n and data[j] not in ",\n":
                j += 1
            fields.append((data[i:j], False, False))
        if j >= n:
            records.append(fields)
            return records
        if data[j] == ",":
            i = j + 1
            continue
        records.append(fields)  # line feed
        fields = []
        i = j + 1


def decode(field, null_tokens=("\\N",)):
    text, quoted, malformed = field
    if quoted:
        return None if malformed else text
    return None if text == "" or text in null_tokens else text


def record_values(record, null_tokens=("\\N",)):
    return [decode(f, null_tokens) for f in record]


def over_limit(values):
    return any(v is not None and len(v) > lim for v, lim in zip(values, LIMITS))


def strict_bad(record):
    values = record_values(record)
    return len(record) != 3 or any(f[2] for f in record) or over_limit(values[:3])


def good_rows(name, body, null_tokens=("\\N",)):
    records = split_records(body)
    if any(strict_bad(r) for r in records):
        return None
    return [(name, k + 1, *record_values(r, null_tokens)) for k, r in enumerate(records)]


def judged_rows(name, body):
    out = []
    for k, r in enumerate(split_records(body)):
        values = record_values(r)
        bad = len(r) > 3 or any(f[2] for f in r) or over_limit(values[:3])
        padded = (values + [None, None, None])[:3]
        if bad:
            out.append((name, k + 1, "bad", None, None, None))
        elif all(v is None for v in padded):
            out.append((name, k + 1, "discarded", *padded))
        else:
            out.append((name, k + 1, "loaded", *padded))
    return out
