"""Brute-force Python reference implementations of the corpus operators."""

from __future__ import annotations

import hashlib
import html
import math
import re
import struct
import zlib
from collections import Counter
from functools import cache
from itertools import combinations

import tiktoken
from tokenizers import Tokenizer

from mastline.llm.tokenizing import resolve_tokenizer_path

NOT_BLANK = r"[^\x20\x09-\x0D]+"
ALPHABETIC = r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+"
ALPHANUMERIC = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def lower_words(text, pattern):
    return re.findall(pattern, (text or "").encode().lower().decode())


def quality_counts(text):
    """Count words, word characters, symbols, duplicate lines and words in repeated trigrams."""
    words = re.findall(NOT_BLANK, text := text or "")
    lines = [line for line in text.split("\n") if re.search(NOT_BLANK, line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    symbol_count = len(re.findall("[#*$%&|<>]", text))
    return (
        len(words),
        sum(map(len, words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


@cache
def _tokenizer(name):
    return Tokenizer.from_file(resolve_tokenizer_path(name))


def token_ids(text, tokenizer, end_id):
    return [
        *_tokenizer(tokenizer).encode(text or "", add_special_tokens=False).ids,
        end_id,
    ]


@cache
def _encoding(code):
    return tiktoken.Encoding(
        "ranks", pat_str=code.pattern, mergeable_ranks=code.ranks(), special_tokens={}
    )


def byte_pair_ids(text, code):
    return _encoding(code).encode_ordinary(text or "")


def pack_token_ids(ids):
    return struct.pack(f"<{len(ids)}I", *ids)


def ids_crc32(ids):
    return zlib.crc32(pack_token_ids(ids))


def contamination(texts, items, size=10):
    """Yield each text's word count, number of words covered by benchmark n-grams, and sorted matching item ids."""
    ngram_index = {}
    for item_id, text in items:
        words = lower_words(text, ALPHANUMERIC)
        for start in range(max(len(words) - size + 1, bool(words))):
            ngram_index.setdefault(tuple(words[start : start + size]), set()).add(
                item_id
            )
    lengths = set(map(len, ngram_index))
    for text in texts:
        words, matched_positions, matched_ids = (
            lower_words(text, ALPHANUMERIC),
            set(),
            set(),
        )
        for length in lengths:
            for start in range(len(words) - length + 1):
                if item_ids := ngram_index.get(tuple(words[start : start + length])):
                    matched_positions.update(range(start, start + length))
                    matched_ids |= item_ids
        yield len(words), len(matched_positions), sorted(
            str(item_id) for item_id in matched_ids - {None}
        )


def ngram_buckets(text):
    """Return the hash bucket of every 1- to 5-byte n-gram of each space-padded word."""
    words = [f" {word.lower()} ".encode() for word in lower_words(text, ALPHABETIC)]
    ngrams = (
        word[start : start + size]
        for word in words
        for size in range(1, 6)
        for start in range(len(word) - size + 1)
    )
    return [
        int.from_bytes(ngram) * 0x9E3779B97F4A7C15 % 2**64 >> 46 for ngram in ngrams
    ]


def word_codes(text):
    """Return packed 64-bit hashes of each word's 4-byte prefix, 6-byte prefix and full text."""

    def mix64(value):
        for shift, factor in (
            (30, 0xBF58476D1CE4E5B9),
            (27, 0x94D049BB133111EB),
            (31, 1),
        ):
            value = (value % 2**64 ^ value % 2**64 >> shift) * factor
        return value

    def hash_word(word):
        return mix64(
            sum(mix64(256 * position + byte) for position, byte in enumerate(word, 1))
        )

    words = [word.lower().encode() for word in lower_words(text, ALPHANUMERIC)]
    return [
        struct.pack(
            "<3Q",
            mix64(hash_word(word[:4]) + 4),
            mix64(hash_word(word[:6]) + 6),
            hash_word(word),
        )
        for word in words
    ]


def shingles(text, size):
    words = lower_words(text, NOT_BLANK)
    return {
        tuple(words[start : start + size])
        for start in range(max(len(words) - size + 1, bool(words)))
    }


def smallest_reachable(nodes, edges):
    parents = {node: node for node in nodes}

    def find_root(node):
        while parents[node] != node:
            node = parents[node]
        return node

    for edge in edges:
        low, high = sorted(map(find_root, edge))
        parents[high] = low
    return {node: find_root(node) for node in nodes}


def near_duplicate_groups(docs, size, threshold_percent):
    """Return each document's shingle count and connected component, using all-pairs Jaccard similarity."""
    shingle_sets = {doc_id: shingles(text, size) for doc_id, text in docs}

    def is_similar(left, right):
        if not left or 100 * min(len(left), len(right)) < threshold_percent * max(
            len(left), len(right)
        ):
            return False
        intersection_size = len(left & right)
        return 100 * intersection_size >= threshold_percent * (
            len(left) + len(right) - intersection_size
        )

    roots = smallest_reachable(
        shingle_sets,
        (
            (a, b)
            for a, b in combinations(shingle_sets, 2)
            if is_similar(shingle_sets[a], shingle_sets[b])
        ),
    )
    return {
        doc_id: (len(shingle_sets[doc_id]), roots[doc_id]) for doc_id in shingle_sets
    }


def find_strict_pii(text):
    """Return (kind, start, end) for well-formed emails, IPs, card and phone numbers, ordered by start, then kind."""

    def extract_digits(value):
        return [int(character) for character in value if character.isdigit()]

    def passes_luhn(value):
        doubled = [
            digit * (1 + position % 2)
            for position, digit in enumerate(extract_digits(value)[::-1])
        ]
        return sum(digit - 9 * (digit > 9) for digit in doubled) % 10 == 0

    rules = {
        "email": (
            r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
            lambda value: True,
        ),
        "ip": (
            r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            lambda value: max(map(int, value.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([\x20-]?[0-9])+",
            lambda value: 12 <= len(extract_digits(value)) <= 19 and passes_luhn(value),
        ),
        "phone": (
            r"\+[0-9][\x20().0-9-]+[0-9]",
            lambda value: 9 <= len(extract_digits(value)) <= 15,
        ),
    }
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def article_text(page):
    """Extract the text of a page's ``article`` element, which must hold only headings, paragraphs and bold text."""
    article_html = page.partition("<article>")[2].partition("</article>")[0]
    return " ".join(
        html.unescape(re.sub("<[^>]*>", " ", re.sub("</?b>", "", article_html))).split()
    )


def k_means(rows, settings):
    """Run k-means and return the (id, cluster, distance) of every valid row, and the final centroids."""

    def is_valid(vector):
        return len(vector or ()) == settings.dimensions and all(
            x is not None and math.isfinite(x) for x in vector
        )

    def sampling_key(row):
        return (
            "z"
            if row[0] is None
            else hashlib.sha256(f"{settings.seed}:{row[0]}".encode()).hexdigest()
        ), row[1]

    def find_nearest(vector):
        return min(
            (sum((x - y) ** 2 for x, y in zip(vector, centroid)), index)
            for index, centroid in enumerate(centroids)
        )[::-1]

    rows = [
        (vec_id, [math.floor(settings.scale * x) for x in vector])
        for vec_id, vector in rows
        if is_valid(vector)
    ]
    centroids = [
        vector for _, vector in sorted(rows, key=sampling_key)[: settings.clusters]
    ]
    for _ in range(settings.rounds):
        members = [[] for _ in centroids]
        for _, vector in rows:
            members[find_nearest(vector)[0]].append(vector)
        centroids = [
            [sum(xs) // len(vectors) for xs in zip(*vectors)] or previous
            for vectors, previous in zip(members, centroids)
        ]
    return [(vec_id, *find_nearest(vector)) for vec_id, vector in rows], centroids


def source_audit(docs, audit):
    """Yield the expected audit rows for (text, lang, source) tuples, computing divergences term by term."""
    counts, doc_freqs = {}, {}
    for text, lang, source in docs:
        counts.setdefault(lang or "", {}).setdefault(source or "", Counter()).update(
            lower_words(text, ALPHABETIC)
        )
        doc_freqs.setdefault(lang or "", Counter()).update(
            set(lower_words(text, ALPHABETIC))
        )

    def smoothed_distribution(term_counts, vocabulary):
        total = sum(term_counts[term] + audit.smoothing for term in vocabulary)
        return {
            term: 1 + 10**9 * (term_counts[term] + audit.smoothing) // total
            for term in vocabulary
        }

    def term_divergences(p, q):
        return {term: (p[term] - q[term]) ** 2 // (p[term] + q[term]) for term in p}

    for lang, sources in counts.items():
        vocabulary = [
            term
            for term, doc_freq in doc_freqs[lang].items()
            if doc_freq >= audit.min_documents
        ]
        baseline = smoothed_distribution(sum(sources.values(), Counter()), vocabulary)
        distributions = {
            source: smoothed_distribution(term_counts, vocabulary)
            for source, term_counts in sources.items()
        }
        for source, p in distributions.items():
            pairs = {
                other: sum(term_divergences(p, q).values())
                for other, q in distributions.items()
                if other != source
            }
            terms = {
                term: score
                for term, score in term_divergences(p, baseline).items()
                if sources[source][term] and p[term] > baseline[term]
            }
            for part, values, limit in (
                ("pair", pairs, None),
                ("term", terms, audit.top_terms),
            ):
                ranking = sorted(
                    values, key=lambda item: (-values[item], item.encode())
                )[:limit]
                yield from (
                    (lang, source, part, item, values[item], rank)
                    for rank, item in enumerate(ranking, 1)
                )
