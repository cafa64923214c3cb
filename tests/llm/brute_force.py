"""Brute-force reference implementations of the exact operators, used as test oracles."""

import re
from collections import defaultdict

import xxhash


def find_true_runs(flags):
    """Return the [start, end) range of each maximal run of true flags."""
    return [match.span() for match in re.finditer(b"\x01+", bytes(flags))]


def repeats(texts, min_length):
    """Remove repeated substrings, returning the removed byte ranges and remaining bytes per ID."""
    seen, results = set(), {}
    for doc_id in sorted(texts):
        data = (texts[doc_id] or "").encode()
        removal_mask = bytearray(len(data))
        for start in range(len(data) - min_length + 1):
            window = data[start : start + min_length]
            if window in seen:
                removal_mask[start : start + min_length] = b"\x01" * min_length
            seen.add(window)
        remaining = bytes(
            byte for byte, is_removed in zip(data, removal_mask) if not is_removed
        )
        results[doc_id] = find_true_runs(removal_mask), remaining
    return results


def ascii_lower(text):
    return re.sub("[A-Z]+", lambda match: match[0].lower(), text or "")


def reference_simhash(text, shingle_words=3):
    """Compute the SimHash of a text as an unsigned integer."""
    words = re.findall(r"[^\x20\x09-\x0D]+", ascii_lower(text))
    starts = range(max(len(words) - shingle_words + 1, 1 if words else 0))
    shingles = [" ".join(words[start : start + shingle_words]) for start in starts]
    hash_bits = [
        f"{xxhash.xxh64_intdigest(shingle.encode(), 42):064b}" for shingle in shingles
    ]
    majority_bits = [
        "01"[2 * column.count("1") > len(hash_bits)] for column in zip(*hash_bits)
    ]
    return int("".join(majority_bits) or "0", 2)


def reference_connected_components(nodes, has_edge):
    """Map each node to the smallest node in its connected component."""
    components = {}
    for root in sorted(nodes):
        stack = [] if root in components else [root]
        components.setdefault(root, root)
        while stack:
            node = stack.pop()
            neighbors = [
                other for other in set(nodes) - set(components) if has_edge(node, other)
            ]
            components.update(dict.fromkeys(neighbors, root))
            stack += neighbors
    return components


def find_contamination(texts, benchmark_items, ngram_size):
    """Return the word count, contaminated word ranges and matched benchmark item IDs per ID."""

    def tokenize(text):
        return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text)))

    ngram_index = defaultdict(set)
    for item_id, text in benchmark_items:
        words = tokenize(text)
        for start in range(max(len(words) - ngram_size + 1, 1 if words else 0)):
            ngram_index[words[start : start + ngram_size]].add(item_id)
    widths = {len(ngram) for ngram in ngram_index}
    results = {}
    for doc_id, text in texts.items():
        words, matched_ids = tokenize(text), set()
        match_mask = bytearray(len(words))
        for width in widths:
            for start in range(len(words) - width + 1):
                if words[start : start + width] in ngram_index:
                    match_mask[start : start + width] = b"\x01" * width
                    matched_ids |= ngram_index[words[start : start + width]]
        results[doc_id] = (
            len(words),
            find_true_runs(match_mask),
            sorted(map(str, matched_ids - {None})),
        )
    return results


def strip_boilerplate(rows, min_sites):
    """Map each (id, text, site) row's ID to its text, minus lines on ``min_sites`` or more sites."""
    sites_by_line = defaultdict(set)
    for _, text, site in rows:
        for line in (text or "").split("\n"):
            sites_by_line[line.strip(" \t\r")].add(site)
    boilerplate = {
        line
        for line, sites in sites_by_line.items()
        if line and len(sites - {None}) >= min_sites
    }
    return {
        doc_id: text
        and "\n".join(
            line for line in text.split("\n") if line.strip(" \t\r") not in boilerplate
        )
        for doc_id, text, _ in rows
    }
