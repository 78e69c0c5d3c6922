"""A warehouse without some listeners equals one built from the other listeners' history."""

from pyspark.sql import functions as F

from encore.plans import append, build, removal
from encore.sources.tables import Sources
from test_append import content


def test_removal_equals_a_build_without_the_listeners(spark, data_dir, scratch):
    sources = Sources.from_dir(spark, f"{data_dir}/sf0.001")
    history = sources.play_history
    first = removal.busiest_listener(history)
    others = [row[0] for row in history.where(~F.col("listener_id").isin(first))
              .select("listener_id").distinct().orderBy("listener_id").limit(2).collect()]
    late = F.col("ts") >= "2023"
    build.build_warehouse(spark, sources.replace(play_history=history.where(~late)), f"{scratch}/old")
    append.append_history(spark, sources, history.where(late), f"{scratch}/old")
    before = build.published_tables(spark, f"{scratch}/old")

    sources = sources.replace(play_history=history.where(~late))
    left = removal.remove_listeners(spark, sources, f"{scratch}/old", first + others * 2, f"{scratch}/new")
    tables = left.tables(spark)
    kept = history.where(~F.col("listener_id").isin(first + others))
    whole = build.build_warehouse(spark, sources.replace(play_history=kept), f"{scratch}/whole").tables(spark)
    assert content(tables) == content(whole)
    same = ["listen_id", "listener_id", "track_id", "played_at"]
    assert tables[build.FACT].join(before[build.FACT], same, "left_anti").count() == 0
    assert tables["dim_genre"].join(before["dim_genre"], ["genre_id", "genre_name"], "left_anti").count() == 0

    clean = sources.replace(play_history=spark.read.parquet(f"{scratch}/new/{removal.HISTORY}"))
    again = removal.remove_listeners(spark, clean, f"{scratch}/new", first, f"{scratch}/again")
    assert (again.root, again.build_id) == (left.root, left.build_id)
    assert removal.remove_listeners(spark, clean, f"{scratch}/new", [], f"{scratch}/again") == left
