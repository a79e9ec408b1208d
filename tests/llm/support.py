"""Synthetic text generators and brute-force reference helpers for the corpus operator tests."""

import random

DOCS_SCHEMA = "doc_id bigint, text string"
BLANK_TEXTS = (None, "", " \t\r\n ")


def random_words(
    seed: int, count: int, syllables: str = "ka lo mi nu pe ra si tu ve zo"
) -> list:
    """Generate ``count`` synthetic words of one to four syllables."""
    rng = random.Random(seed)
    syllable_pool = syllables.split()
    return [
        "".join(rng.choices(syllable_pool, k=rng.randint(1, 4))) for _ in range(count)
    ]


def random_text(*args, **kwargs) -> str:
    return " ".join(random_words(*args, **kwargs))


def documents(spark, texts):
    """Build a documents DataFrame from ``texts``, with sequential ids starting at 0."""
    return spark.createDataFrame(list(enumerate(texts)), DOCS_SCHEMA).coalesce(2)


def collect_sorted(df, key: str = "doc_id") -> list:
    return sorted(df.collect(), key=lambda row: (row[key] is None, row[key]))


def reference_components(nodes, edges) -> dict:
    """Map each node to the smallest node in its connected component, using label propagation."""
    labels = {node: node for node in nodes}
    changed = True
    while changed:
        changed = False
        for src, dst in edges:
            if labels[src] != labels[dst]:
                labels[src] = labels[dst] = min(labels[src], labels[dst])
                changed = True
    return labels
