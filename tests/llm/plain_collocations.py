"""Collocations counted and scored in plain Python, as the tests' measure."""

from __future__ import annotations

import re
from collections import Counter, defaultdict


def plain_collocations(rows, min_count, longest=5, top=2000):
    """(lang, rank, phrase, a, l, r, n, score) for rows of (lang, text)."""
    count, total = defaultdict(Counter), Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", text):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang] += len(words)
            for size in range(1, longest + 1):
                count[lang].update(tuple(words[i:i + size]) for i in range(len(words) - size + 1))
    out = []
    for lang, f in count.items():
        candidates = {p: a for p, a in f.items() if len(p) > 1 and a >= min_count}
        inside = set()
        for p, a in candidates.items():
            for size in range(2, len(p)):
                inside |= {q for q in (p[i:i + size] for i in range(len(p) - size + 1)) if 100 * a >= 100 * f[q]}
        scored = []
        for p, a in candidates.items():
            if p not in inside:
                score, k = min((1000 * a * total[lang] // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        out += [(lang, rank, p.decode(), -a, l, r, total[lang], -s)
                for rank, (s, a, p, l, r) in enumerate(sorted(scored)[:top], 1)]
    return out
