"""Brute-force reference implementations of the corpus operators, over id-to-text mappings."""

import itertools
import re
from collections import Counter


def split(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def shingle_set(tokens, size: int) -> set:
    return {
        tuple(tokens[i : i + size])
        for i in range(max(len(tokens) - size + 1, bool(tokens)))
    }


def connected_components(sets: dict, min_percent: int) -> dict:
    """Map each key to the smallest key in its component of the Jaccard similarity graph."""
    roots = {key: key for key in sets}
    for a, b in itertools.combinations(sets, 2):
        overlap = len(sets[a] & sets[b])
        if overlap and 100 * overlap >= min_percent * (
            len(sets[a]) + len(sets[b]) - overlap
        ):
            new_root, old_root = sorted((roots[a], roots[b]))
            if new_root != old_root:
                roots = {
                    key: new_root if root == old_root else root
                    for key, root in roots.items()
                }
    return roots


def find_near_duplicates(texts: dict, min_percent: int) -> dict:
    lowercased = {
        key: (text or "").encode().lower().decode() for key, text in texts.items()
    }
    sets = {key: shingle_set(split(text), 5) for key, text in lowercased.items()}
    return {
        key: (len(sets[key]), root)
        for key, root in connected_components(sets, min_percent).items()
    }


def without_repeated_lines(texts: dict, shingle_size: int, min_percent: int) -> dict:
    lines_by_doc = {
        key: text.split("\n") if text else [] for key, text in sorted(texts.items())
    }
    sets = {
        line: shingle_set(line, shingle_size)
        for lines in lines_by_doc.values()
        for line in lines
        if split(line)
    }
    components = connected_components(sets, min_percent)
    seen = set()
    retained = {key: [] for key in texts}
    for key, lines in lines_by_doc.items():
        for line in lines:
            if line not in components or components[line] not in seen:
                retained[key].append(line)
            seen.add(components.get(line))
    return {
        key: (len(lines_by_doc[key]) - len(lines), "\n".join(lines))
        for key, lines in retained.items()
    }


def words_outside_earlier_passages(texts: dict, window: int) -> dict:
    seen, retained = set(), {}
    for key, text in sorted(texts.items()):
        words = split(text)
        ngrams = [tuple(words[i : i + window]) for i in range(len(words) - window + 1)]
        removed = {
            i + offset
            for i, ngram in enumerate(ngrams)
            if ngram in seen
            for offset in range(window)
        }
        retained[key] = [word for pos, word in enumerate(words) if pos not in removed]
        seen.update(ngrams)
    return retained


def remove_repeated_byte_spans(texts: dict, window: int) -> dict:
    """Return the remaining bytes and the number of removed spans for each text."""
    encoded = {key: (text or "").encode() for key, text in texts.items()}
    ngrams = {
        k: [d[i : i + window] for i in range(len(d) - window + 1)]
        for k, d in encoded.items()
    }
    counts = Counter(itertools.chain(*ngrams.values()))
    result = {}
    for key, doc_bytes in encoded.items():
        duplicate_mask = bytearray(len(doc_bytes))
        for start, ngram in enumerate(ngrams[key]):
            if counts[ngram] > 1:
                duplicate_mask[start : start + window] = b"\1" * window
        retained = bytes(
            byte for byte, masked in zip(doc_bytes, duplicate_mask) if not masked
        )
        result[key] = retained, len(re.findall(b"\1+", duplicate_mask))
    return result


def find_contained_items(texts: dict, items: dict, min_percent: int) -> dict:
    def extract_shingles(text):
        return shingle_set(re.findall(r"[^\W_]+", (text or "").lower()), 5)

    shingles_by_item = {
        item_id: shingles
        for item_id, text in items.items()
        if (shingles := extract_shingles(text))
    }
    shingles_by_doc = {key: extract_shingles(text) for key, text in texts.items()}
    return {
        key: {
            item_id: len(shingles & item_shingles) / len(item_shingles)
            for item_id, item_shingles in shingles_by_item.items()
            if 100 * len(shingles & item_shingles) >= min_percent * len(item_shingles)
        }
        for key, shingles in shingles_by_doc.items()
    }


def find_standard_pii(text: str) -> list[tuple]:
    def get_digits(value):
        return [int(char) for char in value if char.isdigit()]

    def is_valid_card(value):
        luhn_doubled = [0, 2, 4, 6, 8, 1, 3, 5, 7, 9]
        checksum = sum(get_digits(value)[::-2]) + sum(
            luhn_doubled[digit] for digit in get_digits(value)[-2::-2]
        )
        return 16 <= len(get_digits(value)) <= 19 and checksum % 10 == 0

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda value: max(map(int, value.split("."))) <= 255,
        ),
        "card": (r"[0-9]([\x20-]?[0-9])+", is_valid_card),
        "phone": (
            r"\+[0-9][\x20().0-9-]+[0-9]",
            lambda value: 8 <= len(get_digits(value)) <= 15,
        ),
    }
    return [
        (pii_type, *match.span())
        for pii_type, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]
