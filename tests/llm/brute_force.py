"""Brute-force reference implementations shared by several tests."""

import re

import xxhash


def plain_simhash(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[start : start + 4])
        for start in range(max(len(words) - 3, min(len(words), 1)))
    ]
    hashes = [
        xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def groups_by_all_pairs(fingerprints):
    groups = {key: key for key in fingerprints}
    for key, simhash in fingerprints.items():
        linked = {
            groups[other]
            for other, other_hash in fingerprints.items()
            if (simhash ^ other_hash).bit_count() <= 4
        }
        groups = {
            other: min(linked) if group in linked else group
            for other, group in groups.items()
        }
    return groups


def passes_luhn(digits):
    doubled = [
        digit if i % 2 == 0 else 2 * digit - 9 * (digit > 4)
        for i, digit in enumerate(digits[::-1])
    ]
    return sum(doubled) % 10 == 0


def reference_certain_spans(text):
    def extract_digits(value):
        return [int(character) for character in value if character.isdigit()]

    rules = [
        (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda v: True),
        (
            r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            lambda v: max(map(int, v.split("."))) <= 255,
        ),
        (
            r"[0-9]([\x20-]?[0-9])+",
            lambda v: 13 <= len(extract_digits(v)) <= 19
            and passes_luhn(extract_digits(v)),
        ),
        (r"\+[0-9][\x20().0-9-]+[0-9]", lambda v: 9 <= len(extract_digits(v)) <= 15),
    ]
    spans = []
    for pii_type, (pattern, is_valid) in enumerate(rules):
        spans += [
            (pii_type, *match.span())
            for match in re.finditer(pattern, text)
            if is_valid(match[0])
        ]
    return spans


def reference_periodic_runs(words, min_words=6, min_repeats=4):
    """Find periodic runs by trying every period, assigning each run the smallest period that produces it."""
    periods = {}
    for period in range(1, len(words) // min_repeats + 1):
        equal_mask = bytes(
            word == shifted_word for word, shifted_word in zip(words, words[period:])
        )
        for match in re.finditer(
            b"\x01{%d,}" % (max(min_words, min_repeats * period) - period), equal_mask
        ):
            periods.setdefault((match.start(), len(match[0]) + period), period)
    return sorted(
        ((*span, period) for span, period in periods.items()),
        key=lambda run: (run[0], run[2]),
    )


def reference_collapse_runs(words, runs):
    dropped_indices = {
        i
        for start, length, period in runs
        for i in range(start + period, start + length)
    }
    return [word for i, word in enumerate(words) if i not in dropped_indices]
