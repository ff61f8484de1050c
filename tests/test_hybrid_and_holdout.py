"""Mixed lists and the hidden-game test: equal to plain Python that writes every ranking out."""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pytest

from kestrel.operators.unseen import preferred_unseen
from kestrel.plans import factorization as fac
from kestrel.plans.holdout import hide_least_played, hit_shares, holdout_ranks
from kestrel.plans.hybrid import hybrid_recommendations
from kestrel.plans.library import first_index
from kestrel.sources.tables import read_tables
from tests.conftest import duck, rows

FRIENDS_SQL = """
SELECT f.steamid, e.appid, coalesce(sum(e.playtime_forever), 0)
FROM (SELECT steamid, unnest(friends).steamid AS friend FROM friend_lists) f
JOIN (SELECT steamid, unnest(games) AS e FROM owned_games) o ON o.steamid = f.friend WHERE e.appid IS NOT NULL GROUP BY ALL
"""
GLOBAL_SQL = "SELECT e.appid, coalesce(sum(e.playtime_forever), 0) FROM (SELECT unnest(games) AS e FROM owned_games) WHERE e.appid IS NOT NULL GROUP BY 1"
KNOWN_SQL = """
SELECT DISTINCT steamid, e.appid FROM (SELECT steamid, unnest(games).appid AS appid FROM owned_games
UNION ALL SELECT steamid, unnest(games).appid FROM recent_games) e WHERE e.appid IS NOT NULL
"""


def factors(frame) -> dict[int, np.ndarray]:
    return {r.id: np.array(r.features, np.float32) for r in frame.collect()}


def best_first(scores: dict[int, float]) -> list[int]:
    return [g for g, _ in sorted(scores.items(), key=lambda s: (-s[1], s[0]))]


@pytest.mark.parametrize("name", ["sf01", "odd"])
def test_hybrid_lists_equal_written_out_rankings(spark, request, name):
    folder = request.getfixturevalue(name)
    tables = read_tables(spark, folder, "owned_games", "recent_games", "friend_lists", "game_catalog", "user_index")
    index = first_index(tables[4])
    # A model of the eight games played most, so that lists also need friends' and everybody's games.
    triples = fac.training_triples(tables[1], tables[4])
    common = triples.groupBy("appid").count().orderBy("count", "appid", ascending=[False, True]).limit(8)
    model = fac.als_fit(triples.join(common, "appid", "left_semi") if name == "sf01" else triples)
    got = defaultdict(list)
    for r in hybrid_recommendations(*tables[:4], index, model).orderBy("user_id", "rank").collect():
        got[r.user_id].append((r["rank"], r.source, r.steam_appid))

    catalog = {g for g, in duck(folder, "SELECT DISTINCT steam_appid FROM game_catalog")}
    known, friends = defaultdict(set), defaultdict(dict)
    for user, game in duck(folder, KNOWN_SQL):
        known[user].add(game)
    for user, game, played in duck(folder, FRIENDS_SQL):
        friends[user][game] = played
    everybody = best_first(dict(duck(folder, GLOBAL_SQL)))
    indexes = {r.user_id: r.user_idx for r in index.collect()}
    users, items = factors(model.userFactors), factors(model.itemFactors)
    for user, in duck(folder, "SELECT DISTINCT steamid FROM owned_games"):
        own = indexes.get(user)
        personal = {g: 0.0 for g in items if g in catalog and g not in known[user]} if own in users else {}
        want, taken = [], set()
        for source, ranking in (("personal", list(personal)), ("friends", best_first(friends[user])), ("global", everybody)):
            new = [g for g in ranking if g in catalog and g not in known[user] and g not in taken][:10 - len(want)]
            if source == "personal" and len(ranking) > 10:
                chosen = [g for _, s, g in got[user] if s == source]
                ratings = [float(users[own] @ items[g]) for g in chosen]
                least = sorted((float(users[own] @ items[g]) for g in personal), reverse=True)[:10]
                assert len(set(chosen)) == 10 and set(chosen) <= set(personal)
                assert np.allclose(ratings, least, atol=1e-5)
                new = chosen
            elif source == "personal":
                new = sorted(new, key=lambda g: (-float(users[own] @ items[g]), g))
            taken |= set(new)
            want += [(source, g) for g in new]
        assert got[user] == [(i + 1, *w) for i, w in enumerate(want)]


def test_holdout_ranks_equal_full_rankings(spark, sf01):
    recent, index = read_tables(spark, sf01, "recent_games", "user_index")
    triples = fac.training_triples(recent, index)
    hidden, remaining = (t.checkpoint() for t in hide_least_played(triples))
    model = fac.als_fit(remaining)
    got = {r.user_idx: r for r in holdout_ranks(hidden, remaining, lambda _: model).collect()}
    played = defaultdict(lambda: defaultdict(int))
    for r in triples.where("appid is not null").collect():
        played[r.user_idx][r.appid] += r.playtime_forever
    want = {u: min(g, key=lambda a: (g[a], a)) for u, g in played.items() if len(g) > 1}
    assert {u: r.hidden_appid for u, r in got.items()} == want
    totals = defaultdict(int)
    for user, games in played.items():
        for game, minutes in games.items():
            if want.get(user) != game:
                totals[game] += minutes
    users, items = factors(model.userFactors), factors(model.itemFactors)
    assert set(items) == set(totals)
    for user, game in want.items():
        own = set(played[user]) - {game}
        top = [g for g in best_first(totals) if g not in own][:10]
        assert got[user].popular_rank == (top.index(game) + 1 if game in top else None)
        scores = sorted((float(users[user] @ items[g]) for g in items if g not in own), reverse=True)[:10]
        place = got[user].personal_rank
        if place:
            assert abs(scores[place - 1] - float(users[user] @ items[game])) < 1e-5
        elif game in items:
            assert float(users[user] @ items[game]) < scores[-1] + 1e-5
    shares = hit_shares(spark.createDataFrame(list(got.values()), "user_idx long, hidden_appid long, personal_rank long, popular_rank long")).first()
    assert shares.users == len(want) and shares.popular_share == sum(r.popular_rank is not None for r in got.values()) / len(want)


def test_preferred_items_in_blocks_and_ties(spark):
    items = spark.createDataFrame([(i, [float(i // 3)]) for i in range(50)], "id int, features array<float>")
    users = spark.createDataFrame([("a", [1.0], [48, 3]), ("b", [-1.0], None), ("c", [1.0], list(range(49)))], "user string, features array<float>, seen array<bigint>")
    for at_once in (1000, 7):
        found = preferred_unseen(users, items, 4, at_once).select("user", "rank", "appid")
        assert rows(found) == sorted([("a", 1, 49), ("a", 2, 45), ("a", 3, 46), ("a", 4, 47), ("b", 1, 0), ("b", 2, 1), ("b", 3, 2), ("b", 4, 3), ("c", 1, 49)], key=repr)
    assert preferred_unseen(users, items.limit(0)).count() == 0
