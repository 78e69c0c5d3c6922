"""How much disk the search for repeated passages takes."""

import os
import random

import pytest

from encore.llm import repeats
from encore.session import checkpoint_root


def size_of(folder):
    return sum(os.path.getsize(os.path.join(place, name)) for place, _, names in os.walk(folder) for name in names)


@pytest.mark.parametrize("unit", [repeats.WORDS, repeats.BYTES], ids=["words", "bytes"])
def test_near_copies_take_less_disk_than_their_texts(spark, unit):
    """Made-up text in many copies, each with two words changed."""
    pick = random.Random(3)
    words = ["".join(pick.choices("abcdefgh", k=6)) for _ in range(500)]
    texts = []
    for i in range(300):
        copy = list(words)
        for place in pick.sample(range(500), 2):
            copy[place] = f"new{i}at{place}"
        texts.append((i, " ".join(copy)))
    docs = spark.createDataFrame(texts, "doc_id long, text string").repartition(2)
    folder = checkpoint_root(spark).removeprefix("file:")
    before = size_of(folder)
    removed = repeats.remove_repeats(docs, unit).agg({"n_removed": "sum"}).first()[0]
    assert removed > 0
    assert size_of(folder) - before < sum(len(text) for _, text in texts)
