"""Plain Python versions of the corpus operators, for comparison on small tables."""

from __future__ import annotations

import hashlib
import itertools
import re
from collections import defaultdict

import xxhash


def ascii_lower(text: str) -> str:
    return text.encode().lower().decode()


def exact_groups(rows: list[tuple[int, str | None]]) -> list[tuple]:
    groups = defaultdict(list)
    for key, text in rows:
        groups[ascii_lower(text or "")].append(key)
    return sorted(
        (key, max(g), len(g), key == max(g), hashlib.sha256(ascii_lower(text or "").encode()).hexdigest())
        for key, text in rows
        for g in [groups[ascii_lower(text or "")]]
    )


def simhash(text: str | None, words: int) -> int:
    parts = re.findall(r"[^\x20\x09-\x0D]+", ascii_lower(text or ""))
    shingles = [" ".join(parts[i : i + words]) for i in range(max(1, len(parts) - words + 1))] if parts else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components(prints: dict[int, int], distance: int) -> dict[int, int]:
    root = {k: k for k in prints}

    def find(k: int) -> int:
        while root[k] != k:
            k = root[k]
        return k

    for a, b in itertools.combinations(sorted(prints), 2):
        if (prints[a] ^ prints[b]).bit_count() <= distance:
            low, high = sorted((find(a), find(b)))
            root[high] = low
    return {k: find(k) for k in prints}


def luhn(digits: str) -> bool:
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 if d > 9 else d for d in doubled) % 10 == 0


def personal_spans(text: str | None) -> list[tuple[str, int, int]]:
    digits = lambda m: re.sub("[^0-9]", "", m[0])
    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m[0].split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 16 <= len(digits(m)) <= 19 and luhn(digits(m))),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 8 <= len(digits(m)) <= 15),
    }
    return [(k, m.start(), m.end()) for k, (rule, ok) in rules.items() for m in re.finditer(rule, text or "") if ok(m)]


def secret_spans(text: str | None) -> list[tuple[str, int, int]]:
    rules = {
        "assign": (r"""(?ia:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", lambda m: len(m[2]) >= 6),
        "access": (r"AKIA[A-Z0-9]+", lambda m: len(m[0]) >= 20),
        "hex": (r"[0-9a-f]+", lambda m: len(m[0]) >= 24),
    }
    found = [(m.start(), i, k, m.end()) for i, (k, (rule, ok)) in enumerate(rules.items()) for m in re.finditer(rule, text or "") if ok(m)]
    return [(k, start, end) for start, _, k, end in sorted(found)]


def word_runs(words: list[str]) -> list[tuple[int, int, int]]:
    """Start, length and smallest period of every stretch that repeats at least four times."""
    found = []
    for q in range(1, len(words) // 4 + 1):
        start = 0
        for i in range(len(words) - q + 1):
            if i + q == len(words) or words[i] != words[i + q]:
                run, start, at = words[start : i + q], i + 1, start
                if len(run) >= max(6, 4 * q) and not any(run[p:] == run[:-p] for p in range(1, q)):
                    found.append((at, len(run), q))
    return sorted(found, key=lambda r: (r[0], r[2]))


def similar_groups(rows: list[tuple[int, str | None]], words: int, percent: int) -> list[tuple]:
    sets = []
    for _, text in rows:
        parts = re.findall(r"[^\x20\x09-\x0D]+", ascii_lower(text or ""))
        sets.append({tuple(parts[i : i + words]) for i in range(max(1, len(parts) - words + 1))} if parts else set())
    group = list(range(len(rows)))
    for a, b in itertools.combinations(range(len(rows)), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
            group = [group[a] if g == group[b] else g for g in group]
    low = {g: min(k for (k, _), h in zip(rows, group) if h == g) for g in set(group)}
    return sorted((k, len(s), low[g], k == low[g]) for (k, _), s, g in zip(rows, sets, group))


def collocations(rows: list[tuple[str | None, str | None]], support: int, top: int = 2000) -> set[tuple]:
    counts: dict = defaultdict(lambda: defaultdict(int))
    for lang, text in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", ascii_lower(text or "")):
            words = re.findall(r"[^\x20\x09]+", piece)
            for k, i in itertools.product(range(1, 5), range(len(words))):
                if i + k <= len(words):
                    counts["und" if lang is None else lang][tuple(words[i : i + k])] += 1
    out = set()
    for lang, f in counts.items():
        frequent = {p: a for p, a in f.items() if len(p) > 1 and a >= support}
        longer: dict = defaultdict(int)
        for p, a in frequent.items():
            for k, i in itertools.product(range(2, len(p)), range(len(p))):
                longer[p[i : i + k]] = max(longer[p[i : i + k]], a if i + k <= len(p) else 0)
        best = []
        for p, a in frequent.items():
            if 100 * longer[p] < 80 * a:
                score, _, left, right = min((2_000_000 * a // (f[p[:k]] + f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
                best.append((-score, -a, " ".join(p).encode(), left, right))
        n = sum(a for p, a in f.items() if len(p) == 1)
        out |= {(lang, i + 1, p.decode(), -a, left, right, n, -s) for i, (s, a, p, left, right) in enumerate(sorted(best)[:top])}
    return out
