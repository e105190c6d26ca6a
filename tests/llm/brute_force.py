"""Brute-force reference implementations of each operator, for rows of ``(doc_id, text)``."""

import re

import xxhash

from tests.llm.support import lower_ascii, split_words


def mark_repeated_units(rows, split_units, window_size):
    """Map each distinct row to its units and a mask of those covered by a duplicate of an earlier window."""
    seen, results = set(), {}
    for doc_id, text in sorted(
        set(rows), key=lambda row: (row[0] is None, row[0] or 0)
    ):
        units = split_units(text)
        duplicate_mask = [False] * len(units)
        for start in range(len(units) - window_size + 1):
            if units[start : start + window_size] in seen:
                duplicate_mask[start : start + window_size] = [True] * window_size
            seen.add(units[start : start + window_size])
        results[doc_id, text] = units, duplicate_mask
    return results


def marked_spans(mask):
    return [match.span() for match in re.finditer(b"\x01+", bytes(mask))]


def simhash(text, shingle_size=3):
    words = split_words(lower_ascii(text))
    starts = range(max(1, len(words) - shingle_size + 1) if words else 0)
    bits = [
        f"{xxhash.xxh64_intdigest(' '.join(words[i : i + shingle_size]).encode(), 42):064b}"
        for i in starts
    ]
    return int(
        "0" + "".join("01"[2 * column.count("1") > len(bits)] for column in zip(*bits)),
        2,
    )


def components(fingerprints, max_distance):
    """Label each fingerprint with the lowest index in its connected component, linking by Hamming distance."""
    labels = [None] * len(fingerprints)
    for root in range(len(fingerprints)):
        stack = [root] if labels[root] is None else []
        while stack:
            current = fingerprints[stack.pop()]
            neighbors = [
                i
                for i, other in enumerate(fingerprints)
                if labels[i] is None and (other ^ current).bit_count() <= max_distance
            ]
            for i in neighbors:
                labels[i] = root
            stack += neighbors
    return labels


def measure_contamination(text, items, window_size=13):
    """Return the total word count, the matched word count and the IDs of the matching benchmark items."""

    def tokenize(content):
        return tuple(
            re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower_ascii(content))
        )

    ngram_index = {}
    for item_id, content in items:
        words = tokenize(content)
        for start in range(max(1, len(words) - window_size + 1) if words else 0):
            ngram_index.setdefault(words[start : start + window_size], set()).add(
                item_id
            )
    words, matched_positions, matched_ids = tokenize(text), set(), set()
    for size in set(map(len, ngram_index)):
        for start in range(len(words) - size + 1):
            if words[start : start + size] in ngram_index:
                matched_positions.update(range(start, start + size))
                matched_ids |= ngram_index[words[start : start + size]]
    return (
        len(words),
        len(matched_positions),
        sorted(str(matched_id) for matched_id in matched_ids - {None}),
    )


def base_secrets(text):
    rules = {
        "assign": (
            r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
            2,
            6,
        ),
        "access": (r"AKIA[A-Z0-9]+", 0, 20),
        "hex": (r"[0-9a-f]+", 0, 24),
    }
    spans = [
        (kind, *match.span())
        for kind, (pattern, group, min_length) in rules.items()
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def base_personal_data(text):
    def extract_digits(value):
        return [int(digit) for digit in re.findall("[0-9]", value)]

    def passes_luhn(digits):
        return (
            sum(
                sum(divmod(digit * (1 + i % 2), 10))
                for i, digit in enumerate(digits[::-1])
            )
            % 10
            == 0
        )

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda value: max(map(int, value.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([ -]?[0-9])+",
            lambda value: 16 <= len(extract_digits(value)) <= 19
            and passes_luhn(extract_digits(value)),
        ),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda value: 8 <= len(extract_digits(value)) <= 15,
        ),
    }
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
