"""Genres passed on along shared credits, against a plain version."""

from collections import Counter

from encore.operators.collaborators import spread_genres
from encore.plans import jobs

CATALOG = "track_id string, artists array<struct<id: string, name: string>>"


def plainly(credits, known):
    """Each pass looks at all artists that had a genre before it."""
    links = {}
    for ids in credits:
        for a in ids:
            links.setdefault(a, set()).update(b for b in ids if b != a)
    found = {artist: (genre, 0) for artist, genre in known.items()}
    distance, grew = 0, True
    while grew:
        distance += 1
        gained = {}
        for artist in links.keys() - found.keys():
            votes = Counter(found[other][0] for other in links[artist] if other in found)
            if votes:
                genre = min(votes, key=lambda g: (-votes[g], len(g), g.encode()))
                gained[artist] = (genre, distance)
        found.update(gained)
        grew = bool(gained)
    return found


def found_in(df):
    rows = df.collect()
    found = {row.artist_id: (row.genre, row.distance) for row in rows}
    assert len(found) == len(rows)
    return found


def test_votes_ties_chains_and_repeats(spark):
    """Made-up artists: w hears rock twice, x ties, y and z follow in a chain, lone ones stay out."""
    credits = [["a", "w"], ["b", "w"], ["c", "w"], ["c", "w"], ["a", "x", "c"], ["x", "y"], ["y", "z", "y"],
               ["lone"], ["p", "q"], [None, "r"], []]
    known = {"a": "rock", "b": "rock", "c": "folk", "unlinked": "jazz"}
    catalog = spark.createDataFrame([(str(i), [(a, a) for a in ids]) for i, ids in enumerate(credits)], CATALOG)
    genres = spark.createDataFrame(list(known.items()), "artist_id string, genre string")
    found = found_in(spread_genres(catalog, genres))
    assert found == plainly([[a for a in ids if a] for ids in credits], known)
    assert (found["w"], found["x"], found["z"]) == (("rock", 1), ("folk", 1), ("folk", 3))
    assert spread_genres(catalog.limit(0), genres.limit(0)).count() == 0


def test_whole_catalog(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    catalog = spark.read.parquet(f"{root}/track_catalog.parquet").select("artists").collect()
    known = {row.artist_id: row.genre for row in jobs.artist_primary_genre(spark, root).collect()}
    credits = [[a.id for a in row.artists if a and a.id] for row in catalog]
    assert found_in(jobs.collaborator_genres(spark, root)) == plainly(credits, known)
