"""Pure-Python reference implementations that compute each operator's expected output."""

import hashlib
import re
from collections import Counter, defaultdict
from itertools import combinations
from os.path import commonprefix

Texts = dict[int, str | None]


def lines_left(texts: Texts, min_lines: int, min_chars: int) -> dict[int, tuple]:
    suffixes_by_line, result = {}, {}
    for doc_id in sorted(texts):
        lines, removed = texts[doc_id].split("\n") if texts[doc_id] else [], set()
        for i, line in enumerate(lines):
            suffixes = suffixes_by_line.setdefault(line, [])
            run = max(
                (commonprefix([lines[i:], other]) for other in suffixes),
                key=len,
                default=[],
            )
            if len(run) >= min_lines and sum(map(len, run)) >= min_chars:
                removed.update(range(i, i + len(run)))
            suffixes.append(lines[i:])
        deduped_text = "\n".join(
            line for i, line in enumerate(lines) if i not in removed
        )
        result[doc_id] = (texts[doc_id] and deduped_text, len(lines), len(removed))
    return result


def deduplicate_word_spans(texts: Texts, size: int) -> dict[int, tuple]:
    seen, result = set(), {}
    for doc_id in sorted(texts):
        words, removed = (texts[doc_id] or "").encode().split(), set()
        for i in range(len(words) - size + 1):
            if (window := tuple(words[i : i + size])) in seen:
                removed.update(range(i, i + size))
            seen.add(window)
        remaining_words = [word for i, word in enumerate(words) if i not in removed]
        result[doc_id] = (remaining_words, len(words), len(removed))
    return result


def deduplicate_byte_spans(texts: Texts, size: int) -> dict[int, tuple]:
    data = {doc_id: (text or "").encode() for doc_id, text in texts.items()}
    windows = {
        key: [d[i : i + size] for i in range(len(d) - size + 1)]
        for key, d in data.items()
    }
    counts = Counter(
        window for doc_windows in windows.values() for window in doc_windows
    )
    result = {}
    for doc_id, text in data.items():
        mask = bytearray(len(text))
        for i, window in enumerate(windows[doc_id]):
            if counts[window] > 1:
                mask[i : i + size] = b"x" * size
        spans = [
            {"start": run.start(), "end": run.end()} for run in re.finditer(b"x+", mask)
        ]
        result[doc_id] = (
            bytes(byte for byte, removed in zip(text, mask) if not removed),
            spans,
        )
    return result


def measures(text: str | None) -> tuple:
    data = (text or "").encode()
    words = data.split()
    lines = [line for line in data.split(b"\n") if line.split()]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated = {
        i + n for i, gram in enumerate(trigrams) if counts[gram] > 1 for n in range(3)
    }
    return (
        len(words),
        len(b"".join(words).decode()),
        len(re.findall(rb"[#*$%&|<>]", data)),
        len(lines) - len(set(lines)),
        len(repeated),
        len(words) < 50 or 100 * len(repeated) > 50 * len(words),
    )


def cluster_near_duplicates(texts: Texts, shingle_size: int) -> dict[int, tuple]:
    shingle_sets = {}
    for doc_id, text in texts.items():
        words = (text or "").encode().lower().split()
        starts = range(max(len(words) - shingle_size + 1, bool(words)))
        shingle_sets[doc_id] = {tuple(words[i : i + shingle_size]) for i in starts}
    clusters = {doc_id: {doc_id} for doc_id in texts}
    inverted_index = defaultdict(list)
    for doc_id, shingles in shingle_sets.items():
        for shingle in shingles:
            inverted_index[shingle].append(doc_id)
    overlaps = Counter(
        pair for ids in inverted_index.values() for pair in combinations(ids, 2)
    )
    for (left, right), overlap in overlaps.items():
        if 100 * overlap >= 80 * (
            len(shingle_sets[left]) + len(shingle_sets[right]) - overlap
        ):
            merged = clusters[left] | clusters[right]
            clusters.update(dict.fromkeys(merged, merged))
    return {
        i: (len(shingle_sets[i]), min(clusters[i]), i == min(clusters[i]))
        for i in texts
    }


def expected_warc_records(pages: list[tuple]) -> Counter:
    payloads = [(page_id, (html or "").encode()) for page_id, _, html in pages]
    expected = Counter()
    for page_id, payload in payloads:
        ids = [i for i, other in payloads if other == payload and i is not None]
        is_revisit = len(payload) >= 100 and bool(ids) and page_id != min(ids)
        type_and_ref = ("revisit", min(ids)) if is_revisit else ("response", None)
        expected[
            page_id, len(payload), hashlib.sha256(payload).hexdigest(), *type_and_ref
        ] += 1
    return expected


def detect_contamination(texts: Texts, items: list[tuple]) -> dict[int, tuple]:
    def tokenize(text: str | None) -> tuple[bytes, ...]:
        return tuple(
            re.findall(
                rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
            )
        )

    ngram_index = defaultdict(set)
    for item_id, item_text in items:
        words = tokenize(item_text)
        for i in range(max(len(words) - 12, bool(words))):
            ngram_index[words[i : i + 13]].add(item_id)
    result, sizes = {}, set(map(len, ngram_index))
    for doc_id, text in texts.items():
        words, hits, matched_ids = tokenize(text), set(), set()
        for size in sizes:
            for i in range(len(words) - size + 1):
                if words[i : i + size] in ngram_index:
                    hits.update(range(i, i + size))
                    matched_ids |= ngram_index[words[i : i + size]]
        ids = sorted(str(item_id) for item_id in matched_ids - {None})
        result[doc_id] = (
            len(words),
            len(hits),
            ids,
            bool(hits) and 20 * len(hits) >= len(words),
        )
    return result
