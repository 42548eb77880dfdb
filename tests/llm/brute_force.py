"""Brute-force reference implementations of the corpus operators."""

import re
import string
from collections import Counter, defaultdict
from fractions import Fraction

_TO_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
_NON_WHITESPACE_PATTERN = r"[^\x20\x09-\x0D]+"
_ALPHANUMERIC_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def split_words(text, pattern=_NON_WHITESPACE_PATTERN):
    return re.findall(pattern, (text or "").translate(_TO_LOWER))


def build_ngrams(words, ngram_size):
    return [
        tuple(words[pos : pos + ngram_size])
        for pos in range(len(words) - ngram_size + 1)
    ]


def build_shingle_set(text, shingle_size):
    words = split_words(text)
    return set(build_ngrams(words, min(shingle_size, len(words)))) if words else set()


def find_near_duplicate_groups(texts, shingle_size, threshold):
    """Cluster by exact Jaccard similarity; return each text's shingle count and group's min ID."""
    shingle_sets = {
        doc_id: build_shingle_set(text, shingle_size) for doc_id, text in texts.items()
    }
    num, denom = Fraction(str(threshold)).as_integer_ratio()
    postings = defaultdict(list)
    parent = {doc_id: doc_id for doc_id in texts}

    def find_root(doc_id):
        while parent[doc_id] != doc_id:
            doc_id = parent[doc_id]
        return doc_id

    for doc_id, shingles in shingle_sets.items():
        for other_id, overlap in Counter(
            doc for s in shingles for doc in postings[s]
        ).items():
            if denom * overlap >= num * (
                len(shingles) + len(shingle_sets[other_id]) - overlap
            ):
                min_root, max_root = sorted((find_root(doc_id), find_root(other_id)))
                parent[max_root] = min_root
        for shingle in shingles:
            postings[shingle].append(doc_id)
    return {doc_id: (len(shingle_sets[doc_id]), find_root(doc_id)) for doc_id in texts}


def leaks(texts, benchmark_items, ngram_size=10):
    """Return each text's word count, contaminated positions and item IDs by n-gram matching."""
    item_ids_by_ngram = defaultdict(set)
    for item_id, text in benchmark_items:
        if words := split_words(text, _ALPHANUMERIC_PATTERN):
            for ngram in build_ngrams(words, min(ngram_size, len(words))):
                item_ids_by_ngram[ngram].add(item_id)
    sizes = set(map(len, item_ids_by_ngram))
    results = {}
    for doc_id, text in texts.items():
        words = split_words(text, _ALPHANUMERIC_PATTERN)
        matched_positions = set()
        item_ids = set()
        for size in sizes:
            for pos, ngram in enumerate(build_ngrams(words, size)):
                if ngram in item_ids_by_ngram:
                    matched_positions |= set(range(pos, pos + size))
                    item_ids |= item_ids_by_ngram[ngram] - {None}
        results[doc_id] = (
            len(words),
            sorted(matched_positions),
            sorted(map(str, item_ids)),
        )
    return results


def find_duplicate_ngrams(texts, ngram_size=50):
    """Return each text's start positions of n-grams that also occur in a text with a smaller ID."""
    seen, results = set(), {}
    for doc_id in sorted(texts):
        ngram_hashes = list(
            map(hash, build_ngrams(split_words(texts[doc_id]), ngram_size))
        )
        results[doc_id] = [
            pos for pos, ngram_hash in enumerate(ngram_hashes) if ngram_hash in seen
        ]
        seen.update(ngram_hashes)
    return results
