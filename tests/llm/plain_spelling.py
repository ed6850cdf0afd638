"""Reference implementation of spelling variant detection that tries every single-character edit."""

import re
from collections import Counter

from tests.llm.support import ascii_lower


def extract_words(text):
    return re.findall("[a-z\xc0-\xff]+", ascii_lower(text))


def reference_spelling_variants(occurrences, min_length=6, min_count=5, min_ratio=5):
    counts = Counter(word for word in occurrences if word and len(word) >= min_length)
    vocabulary = {word: count for word, count in counts.items() if count >= min_count}
    letters = {"", *"".join(vocabulary)}
    neighbors = {}
    corrections = {}
    for word, count in vocabulary.items():
        splits = [
            (word[:i], word[i + n_deleted :])
            for i in range(len(word) + 1)
            for n_deleted in (0, 1)
        ]
        candidates = {
            prefix + letter + suffix for prefix, suffix in splits for letter in letters
        } - {word}
        neighbors[word] = sorted(
            candidates & vocabulary.keys(),
            key=lambda neighbor: (-vocabulary[neighbor], neighbor),
        )
        if neighbors[word] and vocabulary[neighbors[word][0]] >= min_ratio * count:
            corrections[word] = neighbors[word][0]
    for word, count in vocabulary.items():
        root, correction = word, corrections.get(word)
        while root in corrections:
            root = corrections[root]
        yield word, correction, root, count, len(neighbors[word]), vocabulary.get(
            correction
        )
