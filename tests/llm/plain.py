"""Slow, obvious versions of the operators, to compare the real ones with."""

import re
import string
from collections import Counter, defaultdict
from itertools import combinations

_ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ngrams(items: list[str], width: int) -> list[tuple[str, ...]]:
    return [
        tuple(items[start : start + width]) for start in range(len(items) - width + 1)
    ]


def shingles(text: str | None) -> set[tuple[str, ...]]:
    items = words((text or "").translate(_ASCII_LOWER))
    return set(ngrams(items, min(5, len(items)))) if items else set()


def find_near_duplicate_clusters(texts: dict[int, str | None]) -> dict[int, int]:
    sets = {doc_id: set(map(hash, shingles(text))) for doc_id, text in texts.items()}
    least = {doc_id: doc_id for doc_id in texts}
    for a, b in combinations(texts, 2):
        smaller, larger = sorted((len(sets[a]), len(sets[b])))
        if smaller and 4 * smaller >= 3 * larger and least[a] != least[b]:
            shared = len(sets[a] & sets[b])
            if 4 * shared >= 3 * (smaller + larger - shared):
                low, high = sorted((least[a], least[b]))
                least = {
                    doc_id: low if root == high else root
                    for doc_id, root in least.items()
                }
    return least


def unrepeated_words(
    texts: dict[int, str | None], width: int = 50
) -> dict[int, list[str]]:
    seen, kept = set(), {}
    for doc_id in sorted(texts):
        items = words(texts[doc_id])
        own = [" ".join(window) for window in ngrams(items, width)]
        cut = {
            at + k
            for at, window in enumerate(own)
            if window in seen
            for k in range(width)
        }
        kept[doc_id] = [word for place, word in enumerate(items) if place not in cut]
        seen.update(own)
    return kept


def compute_quality_metrics(text: str | None) -> dict[str, int]:
    items = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    counts = Counter(ngrams(items, 5))
    repeated = [
        start for start, window in enumerate(ngrams(items, 5)) if counts[window] > 1
    ]
    return {
        "n_words": len(items),
        "word_chars": sum(map(len, items)),
        "n_symbols": sum(character in "#*$%&|<>" for character in text or ""),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len({start + k for start in repeated for k in range(5)}),
    }


def find_base_secrets(text: str | None) -> dict[str, list[tuple[int, int]]]:
    assign = r"""(?ai:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
    found = defaultdict(list)
    for kind, pattern, least in [
        ("assign", assign, 6),
        ("access", "(AKIA[A-Z0-9]+)", 20),
        ("hex", "([0-9a-f]+)", 24),
    ]:
        found[kind] = [
            m.span() for m in re.finditer(pattern, text or "") if len(m[1]) >= least
        ]
    return found
