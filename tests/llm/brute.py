"""Plain versions of the text operators, to compare with on small rows."""

import hashlib
import math
import re
import zlib
from collections import Counter

SPACED = re.compile(r"[^\x20\x09-\x0D]+")
ALNUM = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def lower_ascii(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text)


def sha(text):
    return hashlib.sha256(text.encode() if isinstance(text, str) else text).hexdigest()


def repetition(text):
    text = text or ""
    words = SPACED.findall(text)
    grams = Counter(tuple(words[i : i + 8]) for i in range(len(words) - 7))
    inside = set()
    for i in range(len(words) - 7):
        if grams[tuple(words[i : i + 8])] > 1:
            inside.update(range(i, i + 8))
    lines, repeats = set(), 0
    for line in text.split("\n"):
        if SPACED.search(line):
            repeats += line in lines
            lines.add(line)
    failed = len(words) < 20 or 100 * len(inside) > 30 * len(words)
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), repeats, len(inside), failed)


def contamination(text, items, size=10):
    words = ALNUM.findall(lower_ascii(text or ""))
    hit, found = set(), set()
    for item, content in items:
        own = ALNUM.findall(lower_ascii(content or ""))
        windows = {tuple(own[i : i + size]) for i in range(max(1, len(own) - size + 1))} if own else set()
        for window in windows:
            for i in range(len(words) - len(window) + 1):
                if tuple(words[i : i + len(window)]) == window:
                    hit.update(range(i, i + len(window)))
                    found.add(str(item))
    return (len(words), len(hit), len(found), sha(",".join(sorted(found))), bool(hit))


def shingles(text, size=5):
    words = SPACED.findall(lower_ascii(text or ""))
    if not words:
        return set()
    return {tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))}


def similar_groups(rows, size=5, percent=75):
    """doc_id -> (size of its set, smallest doc_id it is linked with directly or through others)."""
    sets = [(doc, shingles(text, size)) for doc, text in rows]
    group = {doc: doc for doc, _ in sets}

    def root(doc):
        while group[doc] != doc:
            doc = group[doc]
        return doc

    for i, (a, x) in enumerate(sets):
        for b, y in sets[:i]:
            if x and y and 100 * len(x & y) >= percent * len(x | y):
                low, high = sorted((root(a), root(b)))
                group[high] = low
    return {doc: (len(x), root(doc)) for doc, x in sets}


def repeated_bytes(rows, size=50):
    """doc_id -> (bytes, removed, runs, digest of what is left)."""
    first = {}
    for doc, text in sorted(rows):
        data = (text or "").encode()
        for i in range(len(data) - size + 1):
            first.setdefault(data[i : i + size], doc)
    out = {}
    for doc, text in rows:
        data = (text or "").encode()
        gone = [False] * len(data)
        for i in range(len(data) - size + 1):
            if first[data[i : i + size]] < doc:
                gone[i : i + size] = [True] * size
        runs = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        out[doc] = (len(data), sum(gone), runs, sha(bytes(b for b, g in zip(data, gone) if not g)))
    return out


def secret_spans(text):
    text = text or ""
    rule = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    found = [(m.start(), 0, m.end()) for m in re.finditer(rule, text, re.I | re.A) if len(m[2]) >= 6]
    found += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
    found += [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
    counts = [sum(kind == k for _, kind, _ in found) for k in range(3)]
    names = ("assign", "access", "hex")
    return (*counts, sha(",".join(f"{names[k]}:{a}:{b}" for a, k, b in sorted(found))))


def luhn(digits):
    total = 0
    for i, d in enumerate(reversed(digits)):
        d = int(d) * (1 + i % 2)
        total += d - 9 if d > 9 else d
    return total % 10 == 0


def personal_spans(text):
    text = text or ""
    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m.split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 16 <= len(d := re.sub("[^0-9]", "", m)) <= 19 and luhn(d)),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 8 <= len(re.sub("[^0-9]", "", m)) <= 15),
    }
    found = {k: [m.span() for m in re.finditer(rule, text) if good(m[0])] for k, (rule, good) in rules.items()}
    return (*map(len, found.values()), sha(",".join(f"{k}:{a}:{b}" for k, spans in found.items() for a, b in spans)))


def word_runs(words, least=12):
    """(start, length, period) of every maximal periodic run, by start and period."""
    found = {}
    for q in range(1, len(words) // 2 + 1):
        i = 0
        while i + q < len(words):
            j = i
            while j + q < len(words) and words[j] == words[j + q]:
                j += 1
            if j > i and j + q - i >= max(least, 2 * q):
                found.setdefault((i, j + q - i), q)
            i = j + 1
    return sorted(((s, n, q) for (s, n), q in found.items()), key=lambda r: (r[0], r[2]))


def resampled(rows, target, percent, least=20, seed=2024, buckets=10_000):
    """(doc_id, words, weight, score, rank) of every row."""
    codes = lambda text: [zlib.crc32(w.encode()) % buckets for w in ALNUM.findall(lower_ascii(text or ""))]
    docs = [(doc, codes(text)) for doc, text in rows]
    s, t = Counter(b for _, own in docs for b in own), Counter(b for text in target for b in codes(text))
    all_s, all_t = sum(s.values()) + buckets, sum(t.values()) + buckets
    gain = lambda b: math.floor(1000 * math.log((t[b] + 1) * all_s / ((s[b] + 1) * all_t)))
    out = []
    for doc, own in docs:
        weight = sum(map(gain, own)) // len(own) if own else 0
        noise = (int(sha(f"{seed}:{doc}")[:8], 16) + 0.5) / 2**32
        out.append((doc, len(own), weight, weight + math.floor(-1000 * math.log(-math.log(noise)))))
    able = sorted((row for row in out if row[1] >= least), key=lambda row: (-row[3], row[0]))
    rank = {id(row): k + 1 for k, row in enumerate(able[: percent * len(able) // 100])}
    return sorted((*row, rank.get(id(row))) for row in out)
