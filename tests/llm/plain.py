"""Naive reference implementations of the corpus operators, and synthetic text for testing them."""

from __future__ import annotations

import random
import re
from collections import defaultdict
from collections.abc import Sequence
from hashlib import sha256

import numpy as np
import xxhash

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "document found described features score path size draw stratum copies epochs threshold label cost weight piece "
    "number lot place fingerprint component_id id sketch owner variant data ranges vector part span _tile _hash _row "
    "n_bytes n_tokens cluster distance outline depth symbol words branch"
).split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "one",
    "Two Words",
    "ÄÖÜ İ ǅ \xa0 e\u0301 😀 \x00 \x1c \x85",
    "a" * 300,
    "la " * 30_000,
]


def generate_text(
    rng: random.Random, num_words: int, syllables: str = "ba ko mi ner sto ul the an ri"
) -> str:
    parts = syllables.split()
    return " ".join(
        "".join(rng.choices(parts, k=rng.randint(1, 3))) for _ in range(num_words)
    )


def make_varied_length_texts() -> list[str]:
    rng = random.Random(0)
    return [
        *EDGE_CASE_TEXTS[1:-1],
        "a" + " " * 500 + "b — c",
        *(generate_text(rng, n) for n in (*range(8), 60, 0, 400, 2)),
    ]


def shingles(text: str | None, width: int) -> list[str]:
    words = WORD_PATTERN.findall(
        re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    )
    return [
        " ".join(words[start : start + width])
        for start in range(max(len(words) - width + 1, bool(words)))
    ]


def simhash(text: str | None) -> int:
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles(text, 3)],
        np.uint64,
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * int((hashes >> bit & 1).sum()) > len(hashes)
    )


def hamming_components(
    fingerprints: dict[int, int], max_distance: int
) -> dict[int, int]:
    ids = sorted(fingerprints)
    bits = np.array([fingerprints[doc_id] % 2**64 for doc_id in ids], np.uint64)
    component_ids = {}
    for start in range(len(ids)):
        stack = [start]
        while stack:
            if ids[index := stack.pop()] not in component_ids:
                component_ids[ids[index]] = ids[start]
                stack += np.flatnonzero(
                    np.bitwise_count(bits ^ bits[index]) <= max_distance
                ).tolist()
    return component_ids


def remove_duplicate_substrings(
    rows: Sequence[tuple[int | None, str | None]], min_length: int
) -> list[tuple]:
    """Return each row's id, size in bytes, removed spans and remaining bytes."""
    documents = [
        (doc_id, 2**63 if doc_id is None else doc_id, (text or "").encode())
        for doc_id, text in rows
    ]
    first_seen: dict[bytes, int] = {}
    for _, sort_key, data in sorted(documents, key=lambda document: document[1]):
        for start in range(len(data) - min_length + 1):
            first_seen.setdefault(data[start : start + min_length], sort_key)
    results = []
    for doc_id, sort_key, data in documents:
        duplicate_mask = bytearray(len(data))
        for start in range(len(data) - min_length + 1):
            if first_seen[data[start : start + min_length]] < sort_key:
                duplicate_mask[start : start + min_length] = b"x" * min_length
        spans = tuple(match.span() for match in re.finditer(b"x+", duplicate_mask))
        results.append(
            (
                doc_id,
                len(data),
                spans,
                bytes(byte for byte, masked in zip(data, duplicate_mask) if not masked),
            )
        )
    return results


def run_lloyd_kmeans(
    rows: Sequence[tuple], k: int, dimensions: int, rounds: int
) -> tuple[list[list[int]], list[tuple]]:
    """Return the final centroids, and each valid row's id, cluster and squared distance."""
    rows = [
        (row_id, vec)
        for row_id, vec in rows
        if row_id is not None and vec and len(vec) == dimensions and None not in vec
    ]
    centroids = [
        vec
        for _, vec in sorted(
            (sha256(f"1:{row_id}".encode()).hexdigest(), vec) for row_id, vec in rows
        )[:k]
    ]

    def find_nearest_centroid(vector: list[int]) -> tuple[int, int]:
        distances = [
            sum((a - b) ** 2 for a, b in zip(vector, centroid))
            for centroid in centroids
        ]
        return distances.index(min(distances)), min(distances)

    for _ in range(rounds):
        members = defaultdict(list)
        for _, vector in rows:
            members[find_nearest_centroid(vector)[0]].append(vector)
        for cluster, vectors in members.items():
            centroids[cluster] = [
                sum(components) // len(vectors) for components in zip(*vectors)
            ]
    return centroids, [
        (row_id, *find_nearest_centroid(vector)) for row_id, vector in rows
    ]


def group_conversations(rows: Sequence[tuple]) -> dict[int, list[tuple[str, str]]]:
    conversations = defaultdict(list)
    for conv_id, turn, role, text in rows:
        if conv_id is not None:
            conversations[conv_id].append(
                (turn is not None, turn, role or "", text or "")
            )
    return {
        conv_id: [turn[2:] for turn in sorted(turns)]
        for conv_id, turns in conversations.items()
    }


def build_trie_nodes(conversations: dict[int, list[tuple[str, str]]]) -> list[tuple]:
    """Return per prefix: minimum member id, depth, parent's minimum member id, member/child/leaf counts, words saved and digest."""
    members = defaultdict(list)
    children = defaultdict(list)
    totals = {}
    nodes = []
    for conv_id, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv_id)
    for prefix in sorted(members, key=len, reverse=True):
        member_ids, child_totals = members[prefix], [
            totals[child] for child in children[prefix]
        ]
        saved_words = (
            (len(member_ids) - 1) * len(WORD_PATTERN.findall(prefix[-1][1]))
            if prefix
            else 0
        )
        totals[prefix] = sum(
            leaves for leaves, _ in child_totals
        ) or 1, saved_words + sum(words for _, words in child_totals)
        terminal_ids = ",".join(
            str(member)
            for member in member_ids
            if len(conversations[member]) == len(prefix)
        )
        parent_id = members[prefix[:-1]][0] if prefix else None
        digest = sha256(terminal_ids.encode()).hexdigest()
        nodes.append(
            (
                member_ids[0],
                len(prefix),
                parent_id,
                len(member_ids),
                len(child_totals),
                *totals[prefix],
                digest,
            )
        )
        children[prefix[:-1]].append(prefix)
    return nodes
