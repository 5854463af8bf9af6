"""Runs of repeated words, token counts and dataset manifests against brute force and the tokenizer libraries.

All texts, keys and damaged rows here are made up for the tests.
"""

import hashlib
import os
import random
import re

import numpy as np
import pytest

from cohortforge.llm import merkle_log, periodic_runs, token_counts


def runs_by_brute_force(words, repeats=4, least=6):
    found = {}
    for p in range(1, len(words) // repeats + 1):
        i = p
        while i < len(words):
            start = i
            while i < len(words) and words[i] == words[i - p]:
                i += 1
            if i - start + p >= max(least, repeats * p):
                found.setdefault((start - p, i), p)
            i = max(i, start + 1)
    return sorted((start, end - start, p) for (start, end), p in found.items())


@pytest.mark.parametrize("repeats", [3, 4])
def test_runs_match_brute_force_however_words_arrive(repeats):
    rng = random.Random(repeats)
    for _ in range(400):
        words = rng.choices(range(rng.choice([1, 2, 3, 5])), k=rng.randint(0, 150))
        for _ in range(rng.randint(0, 3)):
            start, period = rng.randrange(len(words) + 1), rng.randint(1, 20)
            for i in range(start + period, min(len(words), start + period * rng.randint(2, 9))):
                words[i] = words[i - period]
        hashes = np.array([hash((w, "word")) % 2 ** 64 for w in words], np.uint64)
        want = runs_by_brute_force(words, repeats)
        assert periodic_runs.runs_of(hashes, repeats) == want
        catcher, at = periodic_runs.SquareCatcher(repeats), 0
        while at < len(words):
            step = rng.choice([1, 2, 7, 40])
            catcher.append(hashes[at:at + step])
            at += step
        assert catcher.found() == want


def test_log_places_follow_from_subtree_sizes():
    for n in range(1, 90):
        for levels in (merkle_log.levels_of(n), merkle_log.levels_of(n) + 2):
            nodes = [str(i) for i in range(n)]
            log = merkle_log.completion_log(nodes, levels)
            for level in range(levels + 1):
                assert [log[i] for i in merkle_log.log_places(n, levels, level)] == nodes
                nodes = [merkle_log.combined(nodes[i:i + 3]) for i in range(0, len(nodes), 3)]


def tree_by_brute_force(leaves):
    """The root, and for each leaf its siblings level by level with its place among them."""
    proofs, owners = [[] for _ in leaves], [[i] for i in range(len(leaves))]
    while len(leaves) > 1:
        for i in range(len(leaves)):
            run = leaves[i - i % 3:i - i % 3 + 3]
            for owner in owners[i]:
                proofs[owner].append((i % 3, run[:i % 3] + run[i % 3 + 1:]))
        owners = [sum(owners[i:i + 3], []) for i in range(0, len(leaves), 3)]
        leaves = [merkle_log.combined(leaves[i:i + 3]) for i in range(0, len(leaves), 3)]
    return leaves[0], proofs


def row_digest(r):
    values = [None if r[c] is None else str(r[c]) for c in merkle_log.FIELDS]
    return merkle_log.combined(["-" if v is None else f"{len(v.encode())}:{v}" for v in values])
