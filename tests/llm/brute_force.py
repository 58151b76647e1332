"""Brute-force reference implementations of the operators.

Documents are ``(doc_id, text)`` rows and vectors are ``(vec_id, embedding, label)`` rows.
"""

import hashlib
import math
import re
import struct
from collections import Counter
from itertools import combinations, groupby
from os.path import commonprefix

import numpy as np
from tokenizers import Tokenizer


def sha256(data):
    return hashlib.sha256(data).hexdigest()


def utf8(text):
    return (text or "").encode()


def find_repeated_passages(documents, length=50):
    first_seen = {}
    ranked = [
        (math.inf if doc_id is None else doc_id, doc_id, utf8(t))
        for doc_id, t in documents
    ]
    for rank, doc_id, data in sorted(ranked, key=lambda row: row[0]):
        duplicate_mask = bytearray(len(data))
        for start in range(len(data) - length + 1):
            if first_seen.setdefault(data[start : start + length], rank) < rank:
                duplicate_mask[start : start + length] = b"\1" * length
        deduplicated = bytes(
            byte for byte, masked in zip(data, duplicate_mask) if not masked
        )
        span_count = sum(masked for masked, _ in groupby(duplicate_mask))
        yield doc_id, len(data), sum(duplicate_mask), span_count, sha256(deduplicated)


def tokenize_words(text):
    return re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", utf8(text).lower())


def benchmark_overlap(documents, benchmark, window=10):
    ngram_index = {}
    for item_id, text in benchmark:
        words = tokenize_words(text)
        size = min(window, len(words))
        for start in range(len(words) - size + 1 if words else 0):
            item_key = "" if item_id is None else str(item_id)
            ngram_index.setdefault(tuple(words[start : start + size]), set()).add(
                item_key
            )
    sizes = set(map(len, ngram_index))
    for doc_id, text in documents:
        words = tokenize_words(text)
        hit_positions = set()
        matched_items = set()
        for size in sizes:
            for start in range(len(words) - size + 1):
                if item_keys := ngram_index.get(tuple(words[start : start + size])):
                    hit_positions.update(range(start, start + size))
                    matched_items |= item_keys
        digest = sha256(",".join(sorted(matched_items)).encode())
        yield doc_id, len(words), len(hit_positions), len(matched_items), digest, bool(
            hit_positions
        )


def find_longest_matches(documents, benchmark, window=10):
    items = [
        ("" if key is None else str(key), tokenize_words(text))
        for key, text in benchmark
    ]
    for doc_id, text in documents:
        words = tokenize_words(text)
        matches = [
            (-length, start, item_key)
            for item_key, item in items
            for start in range(len(words))
            for item_start in range(len(item))
            if words[start] == item[item_start]
            and (
                length := len(
                    commonprefix([words[start : start + len(item)], item[item_start:]])
                )
            )
            >= min(window, len(item))
        ]
        neg_length, start, item_key = min(matches, default=(None, None, None))
        yield doc_id, neg_length and -neg_length, start, item_key


def shingles(text, size):
    words = re.findall(rb"[^\x20\x09-\x0D]+", utf8(text).lower())
    starts = range(max(len(words) - size, 0) + 1) if words else []
    return {tuple(words[start : start + size]) for start in starts}


def find_duplicate_groups(documents, size=2):
    shingled = [(doc_id, shingles(text, size)) for doc_id, text in documents]
    groups = {doc_id: {doc_id} for doc_id, _ in shingled}
    candidates = [
        (doc_id, ngrams) for doc_id, ngrams in shingled if ngrams and doc_id is not None
    ]
    for (a, left), (b, right) in combinations(candidates, 2):
        if 100 * min(len(left), len(right)) >= 80 * max(len(left), len(right)):
            overlap = len(left & right)
            if (
                100 * overlap >= 80 * (len(left) + len(right) - overlap)
                and b not in groups[a]
            ):
                merged = groups[a] | groups[b]
                groups.update(dict.fromkeys(merged, merged))
    for doc_id, ngrams in shingled:
        yield doc_id, len(ngrams), min(groups[doc_id]), doc_id == min(groups[doc_id])


def find_baseline_secrets(text):
    assign_pattern = "(password|passwd|secret|token|api_?key)"
    assign_pattern += r"""["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    rules = [
        (f"(?ai){assign_pattern}", 2, 6),
        ("AKIA[A-Z0-9]+", 0, 20),
        ("[0-9a-f]+", 0, 24),
    ]
    matches = sorted(
        (match.start(), kind, match.end())
        for kind, (pattern, group, min_length) in enumerate(rules)
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    )
    return [
        f"{('assign', 'access', 'hex')[kind]}:{start}:{end}"
        for start, kind, end in matches
    ]


def quantize_vectors(rows, scale):
    for vec_id, embedding, label in rows:
        if embedding is not None and all(
            x is not None and math.isfinite(x) for x in embedding
        ):
            yield vec_id, [
                math.floor(scale * float(np.float32(x))) for x in embedding
            ], label


def hard_negatives(rows, anchor_interval, max_positives=5, max_negatives=10):
    valid_rows = [row for row in quantize_vectors(rows, 256) if None not in row]
    by_id = {row[0]: row for row in sorted(valid_rows, reverse=True)}
    for anchor_id, anchor, anchor_label in (
        by_id[key] for key in by_id if key % anchor_interval == 0
    ):
        ranked = sorted(
            (-sum(a * b for a, b in zip(anchor, vector)), vec_id, label == anchor_label)
            for vec_id, vector, label in by_id.values()
            if vec_id != anchor_id
        )
        positives = [
            (vec_id, -score) for score, vec_id, same_label in ranked if same_label
        ]
        negatives = [
            (vec_id, -score) for score, vec_id, same_label in ranked if not same_label
        ]
        for positive_id, pos_score in positives[:max_positives]:
            in_window = [
                row
                for row in negatives
                if 30 * pos_score <= 100 * row[1] <= 90 * pos_score
            ]
            for rank, (negative_id, score) in enumerate(
                in_window[:max_negatives], start=1
            ):
                yield anchor_id, positive_id, rank, negative_id, pos_score, score


def nearest_centroid(subvector, centroids):
    distances = [
        sum((a - b) ** 2 for a, b in zip(subvector, centroid)) for centroid in centroids
    ]
    return distances.index(min(distances)), min(distances)


def vector_codes(rows, n_subspaces=8, n_centroids=16, n_iterations=6):
    valid_rows = list(quantize_vectors(rows, 4096))
    valid_rows.sort(key=lambda row: (row[0] is None, row[0] or 0, row[1]))
    dim = math.ceil(max(len(vector) for _, vector, _ in valid_rows) / n_subspaces)
    components, encodings = [], []
    for start in range(0, n_subspaces * dim, dim):
        subvectors = [
            (v + [0] * n_subspaces * dim)[start : start + dim] for _, v, _ in valid_rows
        ]
        codebook = subvectors[:n_centroids]
        for _ in range(n_iterations):
            assignments = [nearest_centroid(v, codebook)[0] for v in subvectors]
            for index in set(assignments):
                members = [
                    v for v, cluster in zip(subvectors, assignments) if cluster == index
                ]
                codebook[index] = [
                    sum(column) // len(members) for column in zip(*members)
                ]
        components += [str(value) for centroid in codebook for value in centroid]
        encodings.append([nearest_centroid(v, codebook) for v in subvectors])

    encoded, label_errors = [], Counter()
    for (vec_id, _, label), *assignments in zip(valid_rows, *encodings):
        indexes, errors = zip(*assignments)
        encoded.append((vec_id, bytes(indexes).hex(), sum(errors), label))
        label_errors[label] += sum(errors)
    digest = sha256(",".join(components).encode())
    return [
        (vec_id, code, error, label_errors[label], digest)
        for vec_id, code, error, label in encoded
    ]


def tokenize_and_chunk(documents, vocabulary, capacity):
    tokenizer = Tokenizer.from_str(vocabulary)
    for doc_id, text in documents:
        token_ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        for chunk_index, end in enumerate(
            reversed(range(len(token_ids), 0, -capacity))
        ):
            start = max(end - capacity, 0)
            packed = struct.pack(f"<{end - start}I", *token_ids[start:end])
            yield doc_id, chunk_index, start, end - start, packed


def best_two_fit(lengths, capacity):
    unpacked, bins = sorted(lengths, reverse=True), []
    while unpacked:
        items, remaining = [], []
        for length in unpacked:
            (items if sum(items) + length <= capacity else remaining).append(length)
        available = capacity - sum(items[:-1])
        candidates = (
            [length for length in remaining if length < available]
            if available > items[-1]
            else []
        )
        pairs = [
            pair
            for pair in combinations(candidates, 2)
            if items[-1] < sum(pair) <= available
        ]
        if len(items) > 1 and pairs:
            remaining.append(items.pop())
            for length in max(pairs, key=lambda pair: (sum(pair), min(pair))):
                items.append(remaining.pop(remaining.index(length)))
        bins.append(sorted(items, reverse=True))
        unpacked = sorted(remaining, reverse=True)
    return bins


def lengths_by_sequence(placements):
    """Group lengths by sequence from ``(sequence_id, offset, length)`` rows, asserting no gaps."""
    bins = {}
    for sequence_id, offset, length in sorted(placements):
        assert offset == sum(bins.setdefault(sequence_id, []))
        bins[sequence_id].append(length)
    assert list(bins) == list(range(len(bins)))
    return list(bins.values())
