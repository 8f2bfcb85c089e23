"""Brute-force reference implementations of the operators, for small inputs."""

import re
import unicodedata
from collections import Counter
from itertools import combinations

import regex
import xxhash


def lower_ascii(text):
    return (text or "").encode().lower().decode()


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def simhash(hashes):
    bit_counts = (sum(value >> bit & 1 for value in hashes) for bit in range(64))
    return sum((2 * count > len(hashes)) << bit for bit, count in enumerate(bit_counts))


def fingerprint(text, shingle_size=4):
    tokens = words(lower_ascii(text))
    starts = range(max(len(tokens) - shingle_size + 1, bool(tokens)))
    shingles = (" ".join(tokens[start : start + shingle_size]) for start in starts)
    return simhash(
        [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    )


def hamming_distance(left, right):
    return ((left ^ right) % 2**64).bit_count()


def smallest_reachable(nodes, edges):
    labels = {node: node for node in nodes}
    edges = list(edges)
    while pending_edges := [(a, b) for a, b in edges if labels[a] != labels[b]]:
        for a, b in pending_edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels


def find_near_duplicates(texts, max_distance=4):
    """Map each document ID to its fingerprint and connected component ID."""
    hashes = {doc_id: fingerprint(text) for doc_id, text in texts.items()}
    pairs = combinations(hashes, 2)
    edges = (
        pair
        for pair in pairs
        if hamming_distance(*map(hashes.get, pair)) <= max_distance
    )
    return {
        key: (hashes[key], root)
        for key, root in smallest_reachable(hashes, edges).items()
    }


def edit_distance(left, right):
    row = list(range(len(right) + 1))
    for i, a in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, b in enumerate(right):
            row.append(min(row[-1] + 1, prev_row[j + 1] + 1, prev_row[j] + (a != b)))
    return row[-1]


def deduplicate_lines(texts):
    """Map each document ID to its text with lines deduplicated by edit similarity alone."""
    lines = {}
    for doc_id, text in texts.items():
        for line_no, line in enumerate((text or "").split("\n")):
            normalised = unicodedata.normalize("NFKC", line).lower()
            if tokens := regex.findall(
                r"(?V1)\p{Han}|[[\p{L}\p{M}\p{N}]--\p{Han}]+", normalised
            ):
                lines[doc_id, line_no] = tokens
    word_bags = {
        key: {
            (word, nth)
            for word, count in Counter(tokens).items()
            for nth in range(count)
        }
        for key, tokens in lines.items()
    }

    def are_similar(a, b):
        left, right = lines[a], lines[b]
        max_len = max(len(left), len(right))
        # Lower bound: each word of the longer line that is missing from the other costs an edit.
        if 5 * (max_len - len(word_bags[a] & word_bags[b])) > max_len:
            return False
        return left == right or 5 * edit_distance(left, right) <= max_len

    edges = (pair for pair in combinations(lines, 2) if are_similar(*pair))
    removed = {
        key for key, root in smallest_reachable(lines, edges).items() if key != root
    }
    return {
        doc_id: text
        and "\n".join(
            line
            for n, line in enumerate(text.split("\n"))
            if (doc_id, n) not in removed
        )
        for doc_id, text in texts.items()
    }


def quality_counts(text):
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    trigrams = list(zip(tokens, tokens[1:], tokens[2:]))
    counts = Counter(trigrams)
    repeated = {
        i + k for i, ngram in enumerate(trigrams) if counts[ngram] > 1 for k in range(3)
    }
    return {
        "n_words": len(tokens),
        "word_chars": sum(map(len, tokens)),
        "n_symbols": len(re.findall("[#*$%&|<>]", text or "")),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated),
        "base_failed": len(tokens) < 50 or 100 * len(repeated) > 50 * len(tokens),
    }


def measure_contamination(texts, items, ngram_size=10):
    """Yield the word count, matched word count and sorted matching item IDs for each text."""

    def tokenize(text):
        return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower_ascii(text)))

    ngram_index = {}
    for item_id, tokens in ((item_id, tokenize(text)) for item_id, text in items):
        for start in range(max(len(tokens) - ngram_size + 1, bool(tokens))):
            ngram_index.setdefault(tokens[start : start + ngram_size], set()).add(
                item_id
            )
    lengths = set(map(len, ngram_index))
    for tokens in map(tokenize, texts):
        matched_positions, matched_ids = set(), set()
        for length in lengths:
            for start in range(len(tokens) - length + 1):
                if item_ids := ngram_index.get(tokens[start : start + length]):
                    matched_positions.update(range(start, start + length))
                    matched_ids |= item_ids
        yield len(tokens), len(matched_positions), sorted(
            map(str, matched_ids - {None})
        )


def classify_url(url, rules):
    match = re.search("://([^/?#]*)([^?#]*)", url or "")
    host, path = (lower_ascii(match[1]), match[2]) if match else ("", "")
    matching_rules = [
        (len(rule_host), len(rule_path), verdict, rule_host + rule_path)
        for verdict, rule_host, rule_path in rules
        if f".{host}".endswith(f".{rule_host}") and path.startswith(rule_path)
    ]
    _, _, verdict, rule = max(matching_rules, default=(0, 0, "allow", None))
    return host, path, rule, verdict


def _extract_digits(text):
    return [int(digit) for digit in re.findall("[0-9]", text)]


def _passes_luhn(digits):
    return (
        sum(digits[::-2]) + sum(sum(divmod(2 * d, 10)) for d in digits[-2::-2])
    ) % 10 == 0


_BASE_PII_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda value: True),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([\x20-]?[0-9])+",
        lambda value: 14 <= len(_extract_digits(value)) <= 19
        and _passes_luhn(_extract_digits(value)),
    ),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: 10 <= len(_extract_digits(value)) <= 15,
    ),
}


def find_base_pii_spans(text):
    spans = [
        (pii_type, *match.span())
        for pii_type, (pattern, is_valid) in _BASE_PII_RULES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])
