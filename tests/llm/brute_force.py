"""Brute-force reference implementations of the operators, written for clarity rather than scale."""

import re
from collections import Counter
from fractions import Fraction
from itertools import accumulate, combinations

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")


def words(text):
    return WORD_PATTERN.findall(text or "")


def quality_measurements(text):
    """Return (n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words)."""
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    trigrams = list(zip(tokens, tokens[1:], tokens[2:]))
    counts = Counter(trigrams)
    repeated = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(tokens),
        sum(map(len, tokens)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated),
    )


def remove_repeated_runs(texts, min_lines=3, min_words=50, min_documents=100):
    """Return the texts by id, keeping only the first occurrence of each line run or passage that meets a threshold."""
    seen_runs = set()
    seen_passages = set()
    cleaned = {}
    doc_freq = Counter()
    for text in texts.values():
        doc_freq.update({(tuple(words(line)),) for line in (text or "").split("\n")})
    for doc_id, text in sorted(texts.items()):
        nonblank_lines = [
            tuple(words(line)) for line in (text or "").split("\n") if words(line)
        ]
        offsets = [0, *accumulate(map(len, nonblank_lines))]
        removed_indices = set()
        for start in range(len(nonblank_lines)):
            for end in range(
                start + 1, min(start + min_lines, len(nonblank_lines)) + 1
            ):
                run = tuple(nonblank_lines[start:end])
                if (
                    len(run) >= min_lines
                    or sum(map(len, run)) >= min_words
                    or doc_freq[run] >= min_documents
                ):
                    if run in seen_runs:
                        removed_indices.update(range(offsets[start], offsets[end]))
                    seen_runs.add(run)
        tokens = words(text)
        run_indices = set(removed_indices)
        for start in range(len(tokens) - min_words + 1):
            indices = range(start, start + min_words)
            passage = " ".join(tokens[start : start + min_words])
            if not run_indices.issuperset(indices):
                if passage in seen_passages:
                    removed_indices.update(indices)
                seen_passages.add(passage)
        cleaned[doc_id] = text and remove_words(text, removed_indices)
    return cleaned


def remove_words(text, removed_indices):
    """Remove words by index. Emptied lines are dropped; any other removed span keeps one of its two separators."""
    separators = WORD_PATTERN.split(f"\n{text}\n")
    parts = []
    leading_sep = None
    for index, (sep, word) in enumerate(zip(separators, [*words(text), ""])):
        if index in removed_indices:
            leading_sep = leading_sep or sep
            continue
        if leading_sep and "\n" not in sep:
            sep = leading_sep
        elif leading_sep and "\n" in leading_sep:
            sep = leading_sep.rpartition("\n")[0] + "\n" + sep.partition("\n")[2]
        parts.append(sep + word)
        leading_sep = None
    return "".join(parts)[1:-1]


def mix_targets(source_sizes, weights, budget=1, max_repeats=3):
    """Allocate the budget by weight, redistributing any excess until no source exceeds its cap."""
    targets = {}
    remaining = Fraction(budget) * sum(source_sizes.values())
    uncapped = {source for source in source_sizes if weights[source]}
    while uncapped:
        scale = remaining / sum(weights[source] for source in uncapped)
        capped = {
            source
            for source in uncapped
            if scale * weights[source] > max_repeats * source_sizes[source]
        }
        if not capped:
            targets.update({source: scale * weights[source] for source in uncapped})
            break
        targets.update(
            {source: max_repeats * source_sizes[source] for source in capped}
        )
        remaining -= sum(targets[source] for source in capped)
        uncapped -= capped
    return {source: float(targets.get(source, 0)) for source in source_sizes}


def shingles(text):
    tokens = words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    return (
        {tuple(tokens[start : start + 5]) for start in range(max(len(tokens) - 4, 1))}
        if tokens
        else set()
    )


def near_duplicate_components(texts, threshold_pct):
    """Return each text's shingle count and the smallest id in its connected component, using all-pairs Jaccard."""
    shingle_sets = {
        doc_id: set(map(hash, shingles(text))) for doc_id, text in texts.items()
    }
    parent = {doc_id: doc_id for doc_id in texts}

    def find_root(doc_id):
        while parent[doc_id] != doc_id:
            doc_id = parent[doc_id]
        return doc_id

    for (id_a, set_a), (id_b, set_b) in combinations(shingle_sets.items(), 2):
        if set_a and 100 * min(len(set_a), len(set_b)) >= threshold_pct * max(
            len(set_a), len(set_b)
        ):
            overlap = len(set_a & set_b)
            if 100 * overlap >= threshold_pct * (len(set_a) + len(set_b) - overlap):
                min_root, max_root = sorted((find_root(id_a), find_root(id_b)))
                parent[max_root] = min_root
    return {doc_id: (len(shingle_sets[doc_id]), find_root(doc_id)) for doc_id in texts}
