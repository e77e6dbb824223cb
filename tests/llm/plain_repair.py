"""Conversation repair in plain Python: every edit is tried at every turn."""

from __future__ import annotations

import hashlib
import math
from collections import defaultdict
from functools import cache


def cheapest(turns):
    """(cost, audit, lines) of the cheapest edits of (role, text, fault) turns."""

    @cache
    def best(at, last, inserts=2):
        found = []
        if at < len(turns):
            role, text, fault = turns[at]
            cost, audit, lines = best(at + 1, last)
            found.append((cost + 2, "D" + audit, lines))
            for edit, new in (("K", role), ("R", "user"), ("R", "assistant")):
                if new and fault not in ("blank", "duplicate") and last + new[:1] in ("s", "u", "su", "ua", "au"):
                    cost, audit, lines = best(at + 1, new[:1])
                    found.append((cost + (edit == "R") + 5 * (fault == "truncated"), edit + audit, (f"{new}:{text}", *lines)))
        elif last in ("", "a"):
            found.append((0, "", ()))
        if inserts:
            new = "assistant" if last == "u" else "user"
            cost, audit, lines = best(at, new[0], inserts - 1)
            found.append((cost + 5, "I" + audit, (f"{new}:", *lines)))
        return min(found, default=(math.inf, "", ()))

    return best(0, "")


def repaired(rows):
    """conv_id -> (gaps, blank, duplicate, truncated, illegal, cost, audit, digest) of (conv_id, turn, role, text) rows."""
    by_id = defaultdict(list)
    for conv, turn, role, text in rows:
        by_id[conv].append((turn is not None, turn or 0, role or "", text or ""))
    out = {}
    for conv, own in by_id.items():
        seen, turns = set(), []
        for _, _, role, text in sorted(own):
            last = text.rstrip(" \t\n\x0b\x0c\r")[-1:]
            fault = "blank" if not last else "duplicate" if (role, text) in seen else "truncated" if last not in ".!?" else ""
            seen.add((role, text))
            turns.append((role, text, fault))
        numbers = {turn for known, turn, _, _ in own if known}
        gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
        illegal = sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in zip(turns, turns[1:], strict=False))
        cost, audit, lines = cheapest(tuple(turns))
        faults = [sum(t[2] == f for t in turns) for f in ("blank", "duplicate", "truncated")]
        out[conv] = (gaps, *faults, illegal, cost, audit, hashlib.sha256("\n".join(lines).encode()).hexdigest())
    return out
