"""Tests for selecting each group's representative document against a brute-force reference."""

import re
from collections import Counter, defaultdict
from math import hypot, log

import pytest

from tallyfit.operators import retrieval
from tests.support import assert_rows, physical_plan

# Synthetic reviews: one large hotel group, several small ones, duplicate and null ids, a null hotel, null/empty text.
ROWS = [
    (i, 0 if i < 20 else i % 3 + 1, f"room view{i % 5} bed{i % 7} bed{i % 2}")
    for i in range(30)
]
ROWS += [
    ROWS[3],
    ROWS[25],
    (None, 4, "spa"),
    (30, None, "spa room"),
    (31, 1, None),
    (32, 5, ""),
]


def brute_force():
    term_counts = [Counter((text or "").split()) for _, _, text in ROWS]
    doc_freq = Counter(word for counts in term_counts for word in counts)
    hotel_vectors = defaultdict(lambda: defaultdict(Counter))
    for (key, hotel, _), counts in zip(ROWS, term_counts):
        weights = {
            word: n * log(len(ROWS) / doc_freq[word]) for word, n in counts.items()
        }
        if weights and hotel is not None:
            hotel_vectors[hotel][key].update(
                {
                    word: weight / hypot(*weights.values())
                    for word, weight in weights.items()
                }
            )
    for hotel, vectors in hotel_vectors.items():
        centroid = sum(vectors.values(), Counter())
        scores = {
            key: sum(weight * centroid[word] for word, weight in vector.items())
            for key, vector in vectors.items()
        }
        best_key = min(scores, key=lambda key: (-round(scores[key], 9), key))
        yield hotel, len(vectors), best_key, scores[best_key] / hypot(
            *centroid.values()
        )


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(ROWS, "id int, hotel int, text string")


@pytest.fixture
def last_stored_plan(monkeypatch):
    """Return a getter for the physical plan of the latest checkpoint, which holds the dot products."""
    original_checkpoint = retrieval.checkpoint
    plans = []

    def checkpoint_spy(df):
        plans.append(physical_plan(df))
        return original_checkpoint(df)

    monkeypatch.setattr(retrieval, "checkpoint", checkpoint_spy)
    return lambda: plans[-1]


def test_small_groups_are_scored_against_centroids_in_one_shuffle(
    docs, last_stored_plan
):
    assert_rows(
        retrieval.find_representative_documents(docs, "id", "text", "hotel"),
        brute_force(),
    )
    assert re.findall(
        r"Exchange hashpartitioning\((\w+)#\d+, \d+\)", last_stored_plan()
    ) == ["hotel"]
    assert last_stored_plan().count("Exchange") == 1


def test_large_group_is_not_shuffled_to_one_partition(docs, monkeypatch):
    original_repartition = type(docs).repartition
    repartitioned_hotels = set()

    def repartition_spy(df, *args):
        repartitioned_hotels.update(row.hotel for row in df.select("hotel").collect())
        return original_repartition(df, *args)

    monkeypatch.setattr(retrieval, "GROUP_CELLS", 40)
    monkeypatch.setattr(type(docs), "repartition", repartition_spy)
    assert_rows(
        retrieval.find_representative_documents(docs, "id", "text", "hotel"),
        brute_force(),
    )
    assert repartitioned_hotels == {1, 2, 3, 4, 5}
