"""Plain versions of the text operators for small inputs: every pair is compared and every
position tried, so that they're easy to check by reading."""

from __future__ import annotations

import hashlib
import re
import struct
import zlib
from collections import Counter
from itertools import combinations
from math import log10

#: Made-up rows with what real tables hold too: nulls, empty texts, repeated rows, a text without
#: letters, one without blanks, and characters of one to four bytes.
ODD_TEXTS = [None, "", " \n\t ", "12 34 !!", "x" * 5000, "déjà vu 語言 🙂🙂 naïve", "a b c", "<|endoftext|> it's", "a\0b c\0"]


def lowered(text: str | None) -> str:
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", lowered(text))


def fold(doc_id: int, folds: int) -> int:
    return zlib.crc32(str(doc_id).encode()) % folds


def packed(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


def contamination(texts: list[str | None], items: list[tuple[str, str | None]]) -> list[tuple]:
    """(words, hit words, items, digest of the item ids, verdict) per text."""
    pattern = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    windows: dict[tuple, set[str]] = {}
    for item, text in items:
        found = pattern.findall(lowered(text))
        size = min(13, len(found))
        for i in range(len(found) - size + 1 if size else 0):
            windows.setdefault(tuple(found[i : i + size]), set()).add(item)
    out = []
    for text in texts:
        found, hit, known = pattern.findall(lowered(text)), set(), set()
        for size in {len(w) for w in windows}:
            for i in range(len(found) - size + 1):
                if at := windows.get(tuple(found[i : i + size])):
                    hit |= set(range(i, i + size))
                    known |= at
        digest = hashlib.sha256(",".join(sorted(known)).encode()).hexdigest()
        out.append((len(found), len(hit), len(known), digest, bool(hit) and 20 * len(hit) >= len(found)))
    return out


def near_duplicates(docs: list[tuple[int, str | None]]) -> dict[int, tuple[int, int]]:
    """(shingles, smallest id reached by links) per id."""
    sets = {}
    for doc_id, text in docs:
        found = words(text)
        sets[doc_id] = {tuple(found[i : i + 5]) for i in range(max(1, len(found) - 4))} if found else set()
    root = {i: i for i in sets}

    def top(i: int) -> int:
        while root[i] != i:
            i = root[i]
        return i

    for a, b in combinations(sorted(sets), 2):
        small, large = sorted((len(sets[a]), len(sets[b])))
        if small and 100 * small >= 80 * large:
            both = len(sets[a] & sets[b])
            if 100 * both >= 80 * (small + large - both):
                low, high = sorted((top(a), top(b)))
                root[high] = low
    return {i: (len(s), top(i)) for i, s in sets.items()}


def word_frequency_scores(docs: list[tuple[int, str | None]]) -> dict[int, tuple]:
    """(held out, tokens, known tokens, training tokens, score) per id."""
    tokens = {i: [*words(text), None] for i, text in docs}
    counts = Counter(t for i, own in tokens.items() if fold(i, 5) != 1 for t in own)
    total, distinct = counts.total(), len(counts)
    return {
        i: (
            fold(i, 5) == 1,
            len(own),
            sum(t in counts for t in own),
            total,
            sum(log10((counts[t] + 0.5) / (total + 0.5 * (distinct + 1))) for t in own),
        )
        for i, own in tokens.items()
    }


def archived(pages: list[tuple[int, str | None]]) -> dict[int, tuple]:
    """(payload bytes, digest, record type, page referred to) per page id."""
    payloads = {i: (html or "").encode() for i, html in pages}
    newest: dict[bytes, int] = {}
    for i, payload in payloads.items():
        newest[payload] = max(i, newest.get(payload, i))
    out = {}
    for i, payload in payloads.items():
        revisit = len(payload) >= 1000 and newest[payload] != i
        out[i] = len(payload), hashlib.sha1(payload).hexdigest(), "revisit" if revisit else "response", newest[payload] if revisit else None
    return out


def alignment(texts: list[str | None], a_tokens, b_tokens) -> list[tuple]:
    """(a tokens, b tokens, groups, links, usual links, sum of document counts, groups as text) per
    text. ``a_tokens`` and ``b_tokens`` give a text's (id, bytes) pairs."""
    found, held = [], Counter()
    for text in texts:
        a, b = (a_tokens(" " + text), b_tokens(text)) if text else ([], [])
        if any(b"".join(raw for _, raw in side) != (" " + text).encode() for side in (a, b) if text):
            a = b = []
        spans = []
        for side in (a, b):
            ends = [sum(len(raw) for _, raw in side[: i + 1]) for i in range(len(side))]
            spans.append([(end - len(raw), end, token) for end, (token, raw) in zip(ends, side, strict=True)])
        links = [(x[2], y[2]) for x in spans[0] for y in spans[1] if x[0] < y[1] and y[0] < x[1]]
        cuts = sorted({s[1] for s in spans[0]} & {s[1] for s in spans[1]})
        groups = [
            "|".join(",".join(str(s[2]) for s in side if start < s[1] <= end) for side in spans)
            for start, end in zip([0, *cuts[:-1]], cuts, strict=True)
        ] if cuts else []
        held.update(set(links))
        found.append((len(a), len(b), groups, links))
    most = Counter()
    for (a_id, _), docs in held.items():
        most[a_id] = max(most[a_id], docs)
    return [
        (a, b, len(groups), len(links), sum(held[x] == most[x[0]] for x in links), sum(held[x] for x in links), ";".join(groups))
        for a, b, groups, links in found
    ]


def repair(turns: list[tuple[str, str]]) -> tuple:
    """(blank, duplicate, truncated, illegal, cost, edits, repaired turns) of a conversation, from
    every way to edit it."""
    faults, seen = [], set()
    for role, text in turns:
        end = text.strip(" \t\n\x0b\x0c\r")[-1:]
        faults.append("blank" if not end else "duplicate" if (role, text) in seen else "" if end in ".!?" else "truncated")
        seen.add((role, text))
    illegal = sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in zip(turns[:-1], turns[1:], strict=True))
    ways = []

    def go(at: int, cost: int, edits: str, out: tuple) -> None:
        roles = "".join(role[:1] for role, _ in out)
        if not re.fullmatch("s?(ua)*u?", roles) or cost > 5 + 2 * len(turns):
            return
        if at == len(turns) and re.fullmatch("(s?(ua)+)?", roles):
            ways.append((cost, edits, out))
        for role in ("user", "assistant"):
            go(at, cost + 5, edits + "I", (*out, (role, "")))
        if at < len(turns):
            go(at + 1, cost + 2, edits + "D", out)
            if faults[at] in ("", "truncated"):
                more = 5 if faults[at] else 0
                go(at + 1, cost + more, edits + "K", (*out, turns[at]))
                for role in ("user", "assistant"):
                    go(at + 1, cost + more + 1, edits + "R", (*out, (role, turns[at][1])))

    go(0, 0, "", ())
    return (*(faults.count(kind) for kind in ("blank", "duplicate", "truncated")), illegal, *min(ways))


def best_products(vectors: list[tuple[int, list[float] | None]], queries: list[int], k: int) -> list[tuple]:
    """(query, rank, id, score) over all pairs."""
    whole = {i: [int(1024 * x // 1) for x in v] for i, v in vectors if i is not None and v is not None and all(x is not None and abs(x) < float("inf") for x in v)}
    out = []
    for query in filter(whole.__contains__, queries):
        scores = sorted((-sum(a * b for a, b in zip(whole[query], v)), i) for i, v in whole.items() if i != query)
        out += [(query, rank, i, -score) for rank, (score, i) in enumerate(scores[:k], 1)]
    return out
