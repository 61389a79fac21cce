"""Brute-force reference implementations used to verify the operators."""

import re
from collections import Counter
from hashlib import sha256
from itertools import combinations
from math import floor, log
from zlib import crc32

import numpy as np
from tokenizers import Tokenizer

from markbook.llm.tokenizing import resolve_tokenizer_path


def _lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def _words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def contamination(
    text, benchmark_items, width=10, slop=0
) -> tuple[int, int, list[int]]:
    def tokenize(value):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", _lower(value))

    words = tokenize(text)
    matched_positions = set()
    matched_ids = set()
    for item_id, item in benchmark_items:
        item = tokenize(item)
        for offset in range(max(len(item) - width + 1, min(len(item), 1))):
            ngram = item[offset : offset + width]
            for start in (i for i, word in enumerate(words) if word == ngram[0]):
                for end in range(start + len(ngram), start + len(ngram) + slop + 1):
                    span_words = iter(words[start:end])
                    if all(word in span_words for word in ngram):
                        matched_positions.update(range(start, end))
                        matched_ids.add(item_id)
                        break
    return len(words), len(matched_positions), sorted(matched_ids - {None})


def text_measures(text) -> tuple:
    words = _words(text)
    lines = [line for line in (text or "").split("\n") if _words(line)]
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    counts = Counter(windows)
    repeated = {
        i + k
        for i, window in enumerate(windows)
        if counts[window] > 1
        for k in range(8)
    }
    return (
        len(words),
        sum(map(len, words)),
        sum(char in "#*$%&|<>" for char in text or ""),
        len(lines) - len(set(lines)),
        len(repeated),
        len(words) < 20 or 100 * len(repeated) > 30 * len(words),
    )


def token_ids(texts, file_name: str, end_id: int) -> list[bytes]:
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(file_name))
    encodings = (
        tokenizer.encode(text or "", add_special_tokens=False) for text in texts
    )
    return [
        np.array([*encoding.ids, end_id], "<u4").tobytes() for encoding in encodings
    ]


def remove_repeated_substrings(texts, length: int) -> list[tuple[int, int, bytes]]:
    """Return the removed byte count, removed span count and remaining bytes for each text."""
    docs = [(text or "").encode() for text in texts]
    counts = Counter(
        doc[i : i + length] for doc in docs for i in range(len(doc) - length + 1)
    )
    results = []
    for doc in docs:
        removal_mask = bytearray(len(doc))
        for i in range(len(doc) - length + 1):
            if counts[doc[i : i + length]] > 1:
                removal_mask[i : i + length] = b"\1" * length
        deduplicated = bytes(
            byte for byte, is_removed in zip(doc, removal_mask) if not is_removed
        )
        results.append(
            (sum(removal_mask), len(re.findall(b"\1+", removal_mask)), deduplicated)
        )
    return results


def shingles(text) -> set[tuple]:
    words = _words(_lower(text))
    return {
        tuple(words[i : i + 5]) for i in range(max(len(words) - 4, min(len(words), 1)))
    }


def near_duplicate_groups(rows) -> list[tuple]:
    shingle_sets = {doc_id: shingles(text) for doc_id, text in rows}
    labels = {doc_id: doc_id for doc_id in shingle_sets}
    for a, b in combinations(shingle_sets, 2):
        if shingle_sets[a] and 100 * len(shingle_sets[a] & shingle_sets[b]) >= 75 * len(
            shingle_sets[a] | shingle_sets[b]
        ):
            low, high = sorted((labels[a], labels[b]))
            labels = {
                doc_id: low if label == high else label
                for doc_id, label in labels.items()
            }
    return [
        (doc_id, len(shingle_sets[doc_id]), label, label == doc_id)
        for doc_id, label in labels.items()
    ]


def round_robin_order(backlogs, quanta, packet_size: int = 1) -> list[int]:
    """Run deficit round-robin sequentially and return each token's queue index in output order."""
    remaining = list(backlogs)
    deficits = [0.0] * len(backlogs)
    order = []
    while any(remaining):
        for queue, quantum in enumerate(quanta):
            deficits[queue] += float(np.float32(quantum))
            while remaining[queue] and deficits[queue] >= packet_size:
                deficits[queue] -= packet_size
                order += [queue] * min(packet_size, remaining[queue])
                remaining[queue] -= min(packet_size, remaining[queue])
    return order


def find_fixed_format_secrets(text, assign_group=2) -> list[tuple[str, int, int]]:
    assign_pattern = r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
    text = text or ""
    assignments = (
        m for m in re.finditer(assign_pattern, _lower(text)) if len(m[2]) >= 12
    )
    findings = [("assign", *m.span(assign_group)) for m in assignments]
    findings += [
        ("access", *m.span())
        for m in re.finditer("AKIA[A-Z0-9]+", text)
        if len(m[0]) >= 18
    ]
    findings += [
        ("hex", *m.span()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 16
    ]
    return sorted(findings, key=lambda finding: finding[1])


def _random_draws(seed: int, doc_id: int | None) -> list[int]:
    digest = sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    return [int(digest[offset : offset + 8], 16) for offset in range(0, 32, 8)]


def infill_document(doc_id, text) -> tuple:
    """Apply the fill-in-the-middle (FIM) transform to a document.

    Return the unit count, format, prefix length, middle length and output text.
    """
    text = text or ""
    units = re.findall("[A-Za-z]+|[^A-Za-z]", text)
    split_draw_a, split_draw_b, fim_draw, format_draw = _random_draws(1, doc_id)
    if not text or re.search("<[PSM]>", text) or fim_draw % 100 >= 90:
        return len(units), "plain", None, None, text
    start, end = sorted(
        [split_draw_a % (len(units) + 1), split_draw_b % (len(units) + 1)]
    )
    prefix, middle, suffix = map(
        "".join, (units[:start], units[start:end], units[end:])
    )
    if format_draw % 100 < 20:
        return (
            len(units),
            "spm",
            len(prefix),
            len(middle),
            f"<S>{suffix}<P>{prefix}<M>{middle}",
        )
    return (
        len(units),
        "psm",
        len(prefix),
        len(middle),
        f"<P>{prefix}<S>{suffix}<M>{middle}",
    )


def ngrams(text, max_words) -> list[bytes]:
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", _lower(text))
    return [
        " ".join(words[start : start + size]).encode()
        for size in range(1, max_words + 1)
        for start in range(len(words) - size + 1)
    ]


def importance_ranks(
    rows, target_texts, max_words=1, num_buckets=10_000, percent=10
) -> list[tuple]:
    """Return the ID, feature count, importance weight, score and rank of each document."""

    def hash_features(text):
        return [crc32(ngram) % num_buckets for ngram in ngrams(text, max_words)]

    raw_counts = Counter(bucket for _, text in rows for bucket in hash_features(text))
    target_counts = Counter(
        bucket for text in target_texts for bucket in hash_features(text)
    )
    raw_total = raw_counts.total() + num_buckets
    target_total = target_counts.total() + num_buckets
    log_ratios = {
        bucket: floor(
            1000
            * log(
                (target_counts[bucket] + 1) * raw_total / ((count + 1) * target_total)
            )
        )
        for bucket, count in raw_counts.items()
    }
    scored = []
    for doc_id, text in rows:
        weight = sum(map(log_ratios.get, hash_features(text)))
        gumbel_noise = floor(
            -1000 * log(-log((_random_draws(2024, doc_id)[0] + 0.5) / 2**32))
        )
        is_short = len(ngrams(text, 1)) < 20
        scored.append(
            (is_short, doc_id, len(hash_features(text)), weight, weight + gumbel_noise)
        )
    scored.sort(key=lambda row: (row[0], -row[4], row[1] is None, row[1]))
    sample_size = percent * sum(not row[0] for row in scored) // 100
    return [
        (*row[1:], rank if rank <= sample_size else None)
        for rank, row in enumerate(scored, start=1)
    ]


def find_fixed_format_pii(text) -> list[tuple[str, int, int]]:
    def extract_digits(value):
        return [int(char) for char in value if char in "0123456789"]

    def passes_luhn(value):
        weighted = (
            digit * (1 + i % 2) for i, digit in enumerate(extract_digits(value)[::-1])
        )
        return sum(x - 9 if x > 9 else x for x in weighted) % 10 == 0

    detectors = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (r"[0-9]+(\.[0-9]+){3}", lambda v: max(map(int, v.split("."))) <= 255),
        "card": (
            r"[0-9]([ -]?[0-9])+",
            lambda v: 12 <= len(extract_digits(v)) <= 19 and passes_luhn(v),
        ),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda v: 9 <= len(extract_digits(v)) <= 15,
        ),
    }
    findings = [
        (pii_type, *match.span())
        for pii_type, (pattern, is_valid) in detectors.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return sorted(findings, key=lambda finding: finding[1])


def text_statistics(text) -> dict[str, float]:
    text, terminators = text or "", set(".!?…。！？؟।")
    words = _words(text)
    lines = [line for line in text.split("\n") if _words(line)]
    ratios = {
        "words": (len(words), 1),
        "word_length": (sum(map(len, words)), len(words)),
        "words_per_line": (len(words), len(lines)),
        "repeated_word_share": (len(words) - len(set(words)), len(words)),
        "stutter_share": (sum(a == b for a, b in zip(words, words[1:])), len(words)),
        "repeated_line_share": (len(lines) - len(set(lines)), len(lines)),
        "finished_line_share": (
            sum(not terminators.isdisjoint(line[-3:]) for line in lines),
            len(lines),
        ),
        "symbol_share": (sum(char in "#*$%&|<>" for char in text), len(text)),
        "sentence_end_share": (sum(char in terminators for char in text), len(text)),
        "capital_share": (sum(map(str.isupper, text)), len(text)),
        "digit_share": (sum(char in "0123456789" for char in text), len(text)),
    }
    return {name: count / max(total, 1) for name, (count, total) in ratios.items()}


def count_removed_words(text) -> int:
    """Count words in navigation menus, licence notices, and non-sentence or symbol-heavy lines."""

    def should_remove(line):
        num_separators = len(re.findall("[|»›•·]| > ", line))
        notice_pattern = "(?i)all rights reserved|copyright ?[0-9]{4}|(licensed|released) under|spdx-"
        return (
            (num_separators >= 2 and len(line) <= 30 * (num_separators + 1))
            or (len(line) <= 200 and re.search(notice_pattern, line))
            or set(".!?").isdisjoint(line[len(line) // 2 :])
            or sum(char in "#*$%&<>!?^~=_" for char in line) > max(3, 0.15 * len(line))
        )

    return sum(
        len(_words(line))
        for line in text.split("\n")
        if should_remove(line.strip(" \t\v\f\r"))
    )
