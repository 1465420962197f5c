"""Test tag jobs with approximate or non-unique results against exact reference values."""

import math
from collections import Counter, defaultdict

import numpy as np
import pytest

from tallyfit.plans import tag_reports
from tallyfit.plans.shared_sql import tags
from tests.brute_force import least_squares, mse
from tests.support import assert_rows, assert_saved_model_fits


def artists(tables):
    """Return each artist's mbid, tag set and maximum scrobble count, ordered by mbid."""
    sql = f"SELECT mbid, flatten(list({tags('tags_lastfm')})), max(scrobbles_lastfm) FROM artists GROUP BY 1 ORDER BY 1"
    return [
        (mbid, set(tag_list), scrobbles)
        for mbid, tag_list, scrobbles in tables.rows(sql)
    ]


def artists_with_valid_counts(tables):
    return [
        artist for artist in artists(tables) if artist[2] is not None and artist[2] >= 0
    ]


def test_similar_artists(spark, tables):
    tag_sets = {
        mbid: tag_set for mbid, tag_set, _ in artists(tables) if len(tag_set) >= 3
    }
    artists_by_tag = defaultdict(list)
    for mbid, tag_set in tag_sets.items():
        for tag in tag_set:
            artists_by_tag[tag].append(mbid)

    rows = tag_reports.similar_artists(spark, tables.folder).collect()
    assert sorted(row.mbid for row in rows) == list(tag_sets)
    max_total_similarity = 0
    for mbid, neighbours, similarities in rows:
        overlap_counts = Counter(
            other
            for tag in tag_sets[mbid]
            for other in artists_by_tag[tag]
            if other != mbid
        )
        exact_jaccard = {
            other: n / (len(tag_sets[mbid]) + len(tag_sets[other]) - n)
            for other, n in overlap_counts.items()
        }
        assert len(set(neighbours)) == len(neighbours) <= 5
        assert similarities == sorted(similarities, reverse=True) and all(
            s >= 0.4 for s in similarities
        )
        assert similarities == [exact_jaccard[other] for other in neighbours]
        max_total_similarity += sum(
            sorted(s for s in exact_jaccard.values() if s >= 0.4)[-5:]
        )
    assert sum(sum(row.similarities) for row in rows) >= 0.94 * max_total_similarity


def test_approx_tag_reach(spark, tables):
    union_sql = "FROM artists UNION ALL BY NAME FROM artist_updates"
    artist_tags_sql = (
        f"SELECT mbid, unnest({tags('tags_lastfm')}) AS tag FROM ({union_sql})"
    )
    exact_counts = tables.rows(
        f"SELECT tag, count(DISTINCT mbid) FROM ({artist_tags_sql}) GROUP BY tag"
    )
    estimates = tag_reports.approx_tag_reach(spark, tables.folder).collect()
    assert len(estimates) == len(exact_counts)
    assert dict(estimates) == pytest.approx(dict(exact_counts), rel=0.05)


def test_approx_scrobble_quantiles(spark, tables):
    scrobbles_by_tag = defaultdict(list)
    for _, tag_set, scrobbles in artists_with_valid_counts(tables):
        for tag in tag_set:
            scrobbles_by_tag[tag].append(scrobbles)
    rows = tag_reports.approx_scrobble_quantiles(spark, tables.folder).collect()
    assert sorted(row[:2] for row in rows) == sorted(
        (tag, len(values)) for tag, values in scrobbles_by_tag.items()
    )
    for tag, n, *estimates in rows:
        assert estimates == sorted(estimates) and set(estimates) <= set(
            scrobbles_by_tag[tag]
        )
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            assert (
                sum(value < estimate for value in scrobbles_by_tag[tag])
                <= (quantile + 0.005) * n
            )
            assert (
                sum(value <= estimate for value in scrobbles_by_tag[tag])
                >= (quantile - 0.005) * n
            )


def test_scrobbles_from_tags(spark, tables, tmp_path):
    tag_counts = Counter(tag for _, tag_set, _ in artists(tables) for tag in tag_set)
    top_tags = sorted(tag_counts, key=lambda tag: (-tag_counts[tag], tag))[:100]
    valid_artists = artists_with_valid_counts(tables)
    train_mask = np.arange(len(valid_artists)) >= len(valid_artists) // 5
    result_df = tag_reports.scrobbles_from_tags(spark, tables.folder, str(tmp_path))
    expected = [
        (mbid, "train" if is_train else "validation", math.log1p(s))
        for (mbid, _, s), is_train in zip(valid_artists, train_mask)
    ]
    assert_rows(result_df.drop("prediction"), expected)
    if valid_artists:
        data = np.array(
            [
                [*(tag in tag_set for tag in top_tags), *np.log1p([len(tag_set), s])]
                for _, tag_set, s in valid_artists
            ]
        )
        predictions = np.array([row.prediction for row in sorted(result_df.collect())])
        _, terms, coefficients = zip(
            *sorted(spark.read.parquet(f"{tmp_path}/coefficients").collect())
        )
        assert list(terms) == [*top_tags, "ln(1 + tags)", None]
        assert_saved_model_fits(tmp_path, coefficients, data, train_mask, predictions)
        features_with_predictions = np.column_stack([data[:, :-1], predictions])
        assert (
            mse(features_with_predictions, least_squares(features_with_predictions))
            < 1e-12
        )
        optimal_mse = mse(data[train_mask], least_squares(data[train_mask]))
        assert np.mean((predictions - data[:, -1])[train_mask] ** 2) == pytest.approx(
            optimal_mse, abs=1e-9
        )
