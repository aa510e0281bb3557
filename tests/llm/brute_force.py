"""Brute-force reference implementations of the operators."""

from __future__ import annotations

import math
import re
import unicodedata
from collections import Counter, defaultdict
from collections.abc import Iterable, Mapping
from functools import cache
from hashlib import sha256
from itertools import combinations


def smallest_reachable(
    ids: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Map each ID to the smallest ID in its connected component."""
    components = {node: {node} for node in ids}
    for a, b in edges:
        if components[a] is not components[b]:
            components[a] |= components[b]
            components |= dict.fromkeys(components[b], components[a])
    return {node: min(component) for node, component in components.items()}


def near_duplicate_classes(
    texts: Mapping[int, str | None], threshold: float = 0.8
) -> dict:
    """Cluster documents by weighted Jaccard similarity of TF-IDF vectors of five-word shingles."""
    first_ids = {
        text or "": doc_id for doc_id, text in sorted(texts.items(), reverse=True)
    }
    counts = {doc_id: _shingles(text) for text, doc_id in first_ids.items()}
    postings = defaultdict(list)
    for doc_id, tf in counts.items():
        for shingle in tf:
            postings[shingle].append(doc_id)
    raw_idf = {
        s: math.log((1 + len(first_ids)) / (1 + len(ids)))
        for s, ids in postings.items()
    }
    idf = {shingle: 1 + math.log(1 + value) for shingle, value in raw_idf.items()}
    totals = {
        doc_id: sum(n * idf[s] for s, n in tf.items()) for doc_id, tf in counts.items()
    }
    overlaps = Counter()
    for shingle, ids in postings.items():
        for a, b in combinations(ids, 2):
            overlaps[a, b] += min(counts[a][shingle], counts[b][shingle]) * idf[shingle]
    edges = [
        (a, b)
        for (a, b), overlap in overlaps.items()
        if overlap / (totals[a] + totals[b] - overlap) >= threshold - 1e-9
    ]
    return smallest_reachable(
        texts, edges + [(n, first_ids[text or ""]) for n, text in texts.items()]
    )


@cache
def _pad_standalone_char(char: str) -> str:
    category = unicodedata.category(char)
    script = unicodedata.name(char, "?").split()[0]
    if category[0] not in "LMN" and category != "So":
        return " "
    unspaced_scripts = (
        "CJK",
        "HIRAGANA",
        "KATAKANA",
        "THAI",
        "LAO",
        "KHMER",
        "MYANMAR",
    )
    return f" {char} " if category == "So" or script in unspaced_scripts else char


def _shingles(text: str) -> Counter:
    words = "".join(map(_pad_standalone_char, text.lower())).split()
    return Counter(
        tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))
    )


def remove_repeated_spans(
    texts: Mapping[int, str | None], length: int
) -> dict[int, tuple[list, bytes]]:
    """Remove byte windows seen in earlier documents; map ID to (merged spans, remaining bytes)."""
    seen, result = set(), {}
    for doc_id in sorted(texts):
        data = (texts[doc_id] or "").encode()
        windows = [data[i : i + length] for i in range(len(data) - length + 1)]
        mask = bytearray(len(data))
        for i, window in enumerate(windows):
            if window in seen:
                mask[i : i + length] = b"\1" * length
        seen.update(windows)
        remaining = bytes(
            byte for byte, masked in zip(data, mask, strict=True) if not masked
        )
        result[doc_id] = [run.span() for run in re.finditer(b"\1+", mask)], remaining
    return result


def allocate_capped_budget(
    sizes: Mapping, weights: Mapping, budget: float, max_epochs: float
) -> dict:
    """Allocate a budget by weight, redistributing the excess until no source exceeds its cap."""
    targets, uncapped = {}, set(sizes)
    while uncapped:
        total = sum(weights[source] for source in uncapped) or 1
        shares = {
            s: (budget - sum(targets.values())) * weights[s] / total for s in uncapped
        }
        over_cap = {
            source for source in uncapped if shares[source] > max_epochs * sizes[source]
        }
        if not over_cap:
            return targets | shares
        targets |= {source: max_epochs * sizes[source] for source in over_cap}
        uncapped -= over_cap
    return targets


def find_standard_pii_spans(text: str) -> list[tuple[str, int, int]]:
    """Return the PII spans detectable by format alone, ordered by start offset and then by rule."""

    def digits(value: str) -> list[int]:
        return [int(char) for char in value if char.isdigit()]

    def passes_luhn(value: str) -> bool:
        weighted = (digit * (1 + i % 2) for i, digit in enumerate(digits(value)[::-1]))
        return sum(sum(divmod(number, 10)) for number in weighted) % 10 == 0

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda v: all(int(part) <= 255 for part in v.split(".")),
        ),
        "card": (
            r"[0-9]([ -]?[0-9])+",
            lambda v: 12 <= len(digits(v)) <= 19 and passes_luhn(v),
        ),
        "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda v: 9 <= len(digits(v)) <= 15),
    }
    spans = [
        (pii_type, *match.span())
        for pii_type, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def best_segmentation(
    text: str, scores: Mapping[str, int], fallback: int
) -> tuple[int, int]:
    """Return the token count and score of the Viterbi segmentation; ties go to fewer tokens."""
    max_token_length = max(map(len, scores))
    best = [(0, 0)]
    for end in range(1, len(text) + 1):
        n_bytes = len(text[end - 1].encode())
        candidates = [(best[-1][0] + n_bytes * fallback, best[-1][1] - n_bytes)]
        for start in range(max(0, end - max_token_length), end):
            if text[start:end] in scores:
                candidates.append(
                    (best[start][0] + scores[text[start:end]], best[start][1] - 1)
                )
        best.append(max(candidates))
    return -best[-1][1], best[-1][0]


def ordered_turns(rows: Iterable[tuple]) -> dict[int, list[tuple[str, str]]]:
    """Group ``(id, turn, role, text)`` rows into ordered ``(role, text)`` lists by conversation."""
    keyed = [
        (c, t is not None, t, r or "", x or "") for c, t, r, x in rows if c is not None
    ]
    conversations = defaultdict(list)
    for conv_id, _, _, *turn in sorted(keyed):
        conversations[conv_id].append(tuple(turn))
    return dict(conversations)


def trie_nodes(conversations: Mapping[int, list[tuple[str, str]]]) -> list[tuple]:
    """Return one row per distinct prefix, computed from all conversations that share it."""
    ids_by_prefix = defaultdict(list)
    for conv_id, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            ids_by_prefix[tuple(turns[:depth])].append(conv_id)
    n_children = Counter(prefix[:-1] for prefix in ids_by_prefix if prefix)
    n_leaves, words_saved = Counter(), Counter()
    for prefix, ids in ids_by_prefix.items():
        n_words = len(prefix[-1][1].encode().split()) if prefix else 0
        for depth in range(len(prefix) + 1):
            n_leaves[prefix[:depth]] += not n_children[prefix]
            words_saved[prefix[:depth]] += (len(ids) - 1) * n_words
    nodes = []
    for prefix, ids in ids_by_prefix.items():
        parent = ids_by_prefix[prefix[:-1]][0] if prefix else None
        terminal_ids = ",".join(
            str(c) for c in ids if len(conversations[c]) == len(prefix)
        )
        totals = len(ids), n_children[prefix], n_leaves[prefix], words_saved[prefix]
        nodes.append(
            (
                ids[0],
                len(prefix),
                parent,
                *totals,
                sha256(terminal_ids.encode()).hexdigest(),
            )
        )
    return sorted(nodes)


class ReferenceKatz:
    """Dictionary-based Katz backoff model. 0 pads the start of a text and None marks its end."""

    def __init__(self, texts: Iterable[str | None], order: int) -> None:
        self.order = order
        self.seen = defaultdict(Counter)
        for context, word in (event for text in texts for event in self.events(text)):
            for start in range(order):
                self.seen[context[start:]][word] += 1
        self.spectrum = Counter(
            (len(c), n) for c, counts in self.seen.items() for n in counts.values()
        )
        self.shares = cache(self._shares)
        self.weight = cache(self._weight)

    def events(self, text: str | None) -> list[tuple[tuple, bytes | None]]:
        tokens = [0] * (self.order - 1) + (text or "").encode().lower().split() + [None]
        ngrams = zip(*(tokens[start:] for start in range(self.order)), strict=False)
        return [(ngram[:-1], ngram[-1]) for ngram in ngrams]

    def probability(self, context: tuple, word: bytes | None) -> float:
        if word in self.shares(context):
            return self.shares(context)[word]
        return self.weight(context) * (
            self.probability(context[1:], word) if context else 1
        )

    def scores(self, text: str | None) -> tuple[int, int, float, float, int]:
        """Return (token count, in-vocabulary count, baseline score, model score, corpus size)."""
        events, counts = self.events(text), self.seen[()]
        smoothed_total = counts.total() + 0.1 * (len(counts) + 1)
        return (
            len(events),
            sum(word in counts for _, word in events),
            sum(
                math.log10((counts[word] + 0.1) / smoothed_total) for _, word in events
            ),
            sum(math.log10(self.probability(*event)) for event in events),
            counts.total(),
        )

    def _shares(self, context: tuple) -> dict:
        counts = self.seen[context]
        discounted = {
            word: n * self._kept(len(context), n) for word, n in counts.items()
        }
        total = counts.total() + (discounted == counts)
        return {word: n / total for word, n in discounted.items()}

    def _weight(self, context: tuple) -> float:
        probs = self.shares(context)
        lower_order_mass = (
            sum(self.probability(context[1:], word) for word in probs) if context else 0
        )
        return (1 - sum(probs.values())) / (1 - lower_order_mass)

    def _kept(self, context_length: int, r: int) -> float:
        n_1, n_6, n_r, n_next = (
            self.spectrum[context_length, n] for n in (1, 6, r, r + 1)
        )
        if r > 5 or n_1 in (0, 6 * n_6):
            return 1
        discount = ((r + 1) * n_next / (r * n_r) - 6 * n_6 / n_1) / (1 - 6 * n_6 / n_1)
        return discount if 0 < discount < 1 else 1
