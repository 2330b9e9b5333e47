"""Brute-force reference implementations of the operators."""

import itertools
import math
import re
import string
from collections import Counter, defaultdict

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def dedup_lines(
    rows: list[tuple], min_chars: int = 40, min_docs: int = 5
) -> list[tuple]:
    """Deduplicate lines across `(doc_id, text)` rows and return `(doc_id, kept_text, n_lines, n_dropped)`."""

    def line_key(line: str) -> str:
        return line.strip(" \t\n\v\f\r").translate(_LOWER)

    doc_ids_by_key = defaultdict(set)
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            doc_ids_by_key[line_key(line)].add(-math.inf if doc_id is None else doc_id)
    owner_by_key = {
        k: max(ids)
        for k, ids in doc_ids_by_key.items()
        if len(k) >= min_chars and len(ids) >= min_docs
    }
    result = []
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        kept_lines = [
            line for line in lines if owner_by_key.get(line_key(line), doc_id) == doc_id
        ]
        result.append(
            (doc_id, "\n".join(kept_lines), len(lines), len(lines) - len(kept_lines))
        )
    return result


def shingles(text: str | None) -> frozenset:
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(_LOWER))
    return frozenset(
        tuple(words[i : i + 5]) for i in range(max(len(words) - 4, min(len(words), 1)))
    )


def links(sets: list[frozenset], percent: int = 75) -> dict[tuple[int, int], float]:
    """Return the Jaccard similarity of each pair of `sets` that meets the threshold, keyed by index pair."""
    similarities = {}
    for (i, a), (j, b) in itertools.combinations(enumerate(sets), 2):
        overlap = len(a & b)
        if overlap and 100 * overlap >= percent * (len(a) + len(b) - overlap):
            similarities[i, j] = overlap / (len(a) + len(b) - overlap)
    return similarities


def components(nodes: list, edges) -> dict:
    """Map each node to the set of nodes in its connected component."""
    reachable = {node: {node} for node in nodes}
    for a, b in edges:
        if reachable[a] is not reachable[b]:
            merged = reachable[a] | reachable[b]
            reachable.update(dict.fromkeys(merged, merged))
    return reachable


def near_duplicate_groups(rows: list[tuple], percent: int = 75) -> list[tuple]:
    """Group near-duplicate `(doc_id, text)` rows and return `(doc_id, n_shingles, component_id)`."""
    sets = [shingles(text) for _, text in rows]
    reachable = components(range(len(rows)), links(sets, percent))
    return [
        (
            doc_id,
            len(sets[i]),
            min(
                (rows[j][0] for j in reachable[i] if rows[j][0] is not None),
                default=None,
            ),
        )
        for i, (doc_id, _) in enumerate(rows)
    ]


def base_spans(text: str | None) -> list[tuple[str, int, int]]:
    """Return `(kind, start, end)` for each email address, IP address, card number and phone number."""

    def digits(value: str) -> list[int]:
        return [int(char) for char in value if char in string.digits]

    def is_card(value: str) -> bool:
        luhn_terms = (
            sum(divmod(digit << (i % 2), 10))
            for i, digit in enumerate(digits(value)[::-1])
        )
        return 12 <= len(digits(value)) <= 19 and sum(luhn_terms) % 10 == 0

    rules = [
        (
            "email",
            r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
            lambda value: True,
        ),
        (
            "ip",
            r"[0-9]+(\.[0-9]+){3}",
            lambda value: max(map(float, value.split("."))) <= 255,
        ),
        ("card", r"[0-9]([\x20-]?[0-9])+", is_card),
        (
            "phone",
            r"\+[0-9][\x20().0-9-]+[0-9]",
            lambda value: 9 <= len(digits(value)) <= 15,
        ),
    ]
    spans = [
        (kind, *match.span())
        for kind, pattern, is_valid in rules
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def greedy_string_tiling(
    item: list, text: list, min_tile: int
) -> list[tuple[int, int, int]]:
    """Repeatedly mark the longest unmarked match (earliest on ties) until none reaches `min_tile` tokens."""
    item, text, tiles = list(item), list(text), []

    def match_length(i: int, j: int) -> int:
        pairs = zip(item[i:], text[j:])
        return sum(
            1
            for _ in itertools.takewhile(
                lambda pair: pair[0] == pair[1] is not None, pairs
            )
        )

    while item and text:
        i, j = max(
            itertools.product(range(len(item)), range(len(text))),
            key=lambda starts: match_length(*starts),
        )
        length = match_length(i, j)
        if length < min_tile:
            break
        tiles.append((i, j, length))
        item[i : i + length] = text[j : j + length] = [None] * length
    return tiles


def ppm_bits(training_texts: list[str], text: str, order: int = 4) -> float:
    """Return the code length of `text` in bits under PPM with method C, full exclusion and static counts."""

    def encode_and_pad(raw: str) -> bytes:
        return b" " * order + b"".join(
            word + b" "
            for word in re.findall(rb"[a-z\x80-\xff]+", raw.lower().encode())
        )

    counts_by_context = defaultdict(Counter)
    for data in map(encode_and_pad, training_texts):
        for pos, depth in itertools.product(range(order, len(data)), range(order + 1)):
            counts_by_context[data[pos - depth : pos]][data[pos]] += 1

    def probability(context: bytes, symbol: int) -> float:
        excluded, escape_prob = set(), 1.0
        for start in range(order + 1):
            counts = counts_by_context[context[start:]]
            total = sum(n for byte, n in counts.items() if byte not in excluded) + len(
                counts
            )
            if symbol in counts:
                return escape_prob * counts[symbol] / total
            escape_prob *= len(counts) / total if counts else 1
            excluded |= set(counts)
        return escape_prob / (256 - len(excluded))

    data = encode_and_pad(text)
    return -sum(
        math.log2(probability(data[pos - order : pos], data[pos]))
        for pos in range(order, len(data))
    )


def subsequence_cosine(a: str, b: str, decay: float, max_gap: int) -> float:
    def subsequence_weights(word: str) -> Counter:
        padded, weights = f" {word} ", Counter()
        for i, j, k in itertools.combinations(range(len(padded)), 3):
            if k - i - 2 <= max_gap:
                weights[padded[i], padded[j], padded[k]] += decay ** (k - i - 2)
        return weights

    def dot(x: Counter, y: Counter) -> float:
        return sum(weight * y[key] for key, weight in x.items())

    x = subsequence_weights(a)
    y = subsequence_weights(b)
    return dot(x, y) / math.sqrt(dot(x, x) * dot(y, y)) if x and y else 0.0
