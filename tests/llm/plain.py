"""Plain single-machine versions of the text operators, for comparison on small inputs."""

import base64
import hashlib
import math
import re
from collections import Counter

import xxhash

BLANK_WORDS = re.compile("[^\x20\x09-\x0d]+")
BENCHMARK_WORDS = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")


def lower_ascii(text):
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")


def sha256(text):
    return hashlib.sha256(text if isinstance(text, bytes) else text.encode()).hexdigest()


def archived(pages):
    """pages: (key, html) -> {key: (size, digest, type, refers_to)}"""
    last = {}
    for key, html in pages:
        last[html or ""] = max(key, last.get(html or "", key))
    out = {}
    for key, html in pages:
        data, first = (html or "").encode(), last[html or ""]
        out[key] = (len(data), base64.b32encode(hashlib.sha1(data).digest()).decode(),
                    "response" if first == key else "revisit", None if first == key else first)
    return out


def fingerprint(text, width=4):
    words = BLANK_WORDS.findall(lower_ascii(text))
    shingles = [" ".join(words[i:i + width]) for i in range(max(1, len(words) - width + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups(fingerprints, radius=4):
    """{key: fingerprint} -> {key: smallest key reachable}"""
    label = {k: k for k in fingerprints}
    changed = True
    while changed:
        changed = False
        for a in label:
            for b in label:
                if label[b] < label[a] and (fingerprints[a] ^ fingerprints[b]).bit_count() <= radius:
                    label[a], changed = label[b], True
    return label


def quality(text):
    text = text or ""
    words = BLANK_WORDS.findall(text)
    windows = Counter(tuple(words[i:i + 3]) for i in range(len(words) - 2))
    hit = {i + k for i in range(len(words) - 2) if windows[tuple(words[i:i + 3])] > 1 for k in range(3)}
    lines = [x for x in text.split("\n") if BLANK_WORDS.search(x)]
    return (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(hit),
            len(words) < 50 or 100 * len(hit) > 50 * len(words))


def contamination(text, items, width=13):
    words = BENCHMARK_WORDS.findall(lower_ascii(text))
    hit, found = set(), set()
    for item, passage in items:
        other = BENCHMARK_WORDS.findall(lower_ascii(passage))
        size = min(width, len(other))
        windows = {tuple(other[i:i + size]) for i in range(len(other) - size + 1)} if size else set()
        for i in range(len(words) - size + 1):
            if tuple(words[i:i + size]) in windows:
                hit |= set(range(i, i + size))
                found.add(str(item))
    return (len(words), len(hit), len(found), sha256(",".join(sorted(found))), bool(hit) and 20 * len(hit) >= len(words))


ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)


def base_secrets(text):
    text, spans = text or "", []
    for m in ASSIGN.finditer(text):
        if len(m[2]) >= 8:
            spans.append((m.start(), 0, "assign", m.end()))
    for rank, kind, pattern, least in ((1, "access", "AKIA[A-Z0-9]+", 16), (2, "hex", "[0-9a-f]+", 32)):
        spans += [(m.start(), rank, kind, m.end()) for m in re.finditer(pattern, text) if len(m[0]) >= least]
    counts = Counter(s[2] for s in spans)
    joined = ",".join(f"{kind}:{start}:{end}" for start, _, kind, end in sorted(spans))
    return (counts["assign"], counts["access"], counts["hex"], sha256(joined))


def base_scores(rows):
    """(text, training) rows -> [(n_tokens, n_known, train_tokens, base_score)]"""
    tokens = [[*BLANK_WORDS.findall(lower_ascii(t)), "\n"] for t, _ in rows]
    counts = Counter(w for ws, (_, training) in zip(tokens, rows) if training for w in ws)
    total, distinct = sum(counts.values()), len(counts)
    scale = math.log10(total + 0.1 * (distinct + 1))
    return [(len(ws), sum(counts[w] > 0 for w in ws), total, sum(math.log10(counts[w] + 0.1) - scale for w in ws)) for ws in tokens]


def without_repeats(rows, length=100):
    """(key, text) rows, in order of key -> [(n_bytes, n_removed, n_spans, kept bytes)]"""
    seen, out = set(), []
    for _, text in sorted(rows, key=lambda r: r[0]):
        data = (text or "").encode()
        gone = bytearray(len(data))
        for i in range(len(data) - length + 1):
            part = data[i:i + length]
            if part in seen:
                gone[i:i + length] = b"\1" * length
            seen.add(part)
        runs = len(re.findall(b"\1+", bytes(gone)))
        out.append((len(data), sum(gone), runs, bytes(b for b, g in zip(data, gone) if not g)))
    return out
