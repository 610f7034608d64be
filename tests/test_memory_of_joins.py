"""Joins of the large appearance stats with smaller tables.  All rows are made up."""

from touchline.plans import players, published


def test_stats_are_not_sorted_for_their_season(spark):
    stats = spark.createDataFrame([(1, 7, 1, 0, 90), (1, 8, 2, 1, 45), (None, 7, 3, 0, 9), (2, 9, 1, 1, 1)],
                                  "player_id long, match_id long, goals int, assists int, mins_played int")
    matches = spark.sql("select * from values (7L, date'2020-02-01'), (8L, date'2020-05-01') m(match_id, match_date)")
    totals = players.player_season_totals(stats, matches)
    assert "ShuffledHashJoin" in totals._jdf.queryExecution().executedPlan().toString()
    assert [tuple(row) for row in totals.collect()] == [(1, 2020, 2, 3, 1, 135)]


def test_cards_are_added_up_before_they_meet_players(spark):
    spark.sql("select * from values (1L, 1, 0), (1L, 2, 1), (2L, null, 1), (9L, 1, 1) s(player_id, yellow_cards, red_cards)") \
        .createOrReplaceTempView("cleaned_player_stats")
    spark.sql("select * from values (1L, 'GK'), (2L, 'GK'), (3L, 'MF') p(player_id, position)").createOrReplaceTempView("cleaned_players")
    cards = spark.sql(published.CARDS_BY_POSITION)
    plan = cards._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("Join") < plan.rindex("Aggregate [player_id")
    assert [tuple(row) for row in cards.collect()] == [("GK", 2, 3, 2)]
