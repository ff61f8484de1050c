"""Crawl normalisers, quarantine, gaps and HTML extraction against plain-Python versions."""

from __future__ import annotations

import json
import re
from html.parser import HTMLParser

import pyarrow.parquet as pq
import pytest

from kestrel.operators.html_members import extract_online_profiles, online_profile_links
from kestrel.plans import crawl as C
from kestrel.sources.tables import read_table
from tests.conftest import duck, rows, same_rows

HOST = "https://community.example.test"


@pytest.fixture(params=["sf01", "odd"])
def folder(request):
    return request.getfixturevalue(request.param)


def table(folder, name):
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


def load(body):
    if body is None:
        return False, None
    try:
        return True, json.loads(body)
    except ValueError:
        return False, None


def typed(obj, name, kind):
    if not isinstance(obj, dict):
        return None
    v = obj.get(name)
    if kind == "string":
        return v if isinstance(v, str) else None
    if kind == "bigint":
        return v if isinstance(v, int) and not isinstance(v, bool) else None
    if kind == "boolean":
        return v if isinstance(v, bool) else None
    raise ValueError(kind)


def py_accept(r):
    ok, doc = load(r["body"])
    if not ok:
        return False
    ep = r["endpoint"]
    if ep == "player_summary":
        players = doc.get("response", {}).get("players") if isinstance(doc, dict) and isinstance(
            doc.get("response"), dict) else None
        return isinstance(players, list) and bool(players) and isinstance(players[0], dict)
    resp = doc.get("response") if isinstance(doc, dict) else None
    if ep == "owned_games":
        return isinstance(resp, dict) and typed(resp, "game_count", "bigint") is not None and isinstance(
            resp.get("games"), list)
    if ep == "friend_list":
        fl = doc.get("friendslist") if isinstance(doc, dict) else None
        return isinstance(fl, dict) and isinstance(fl.get("friends"), list)
    if ep == "recent_games":
        return isinstance(resp, dict) and typed(resp, "total_count", "bigint") is not None
    if ep == "app_details":
        entry = doc.get(r["requested_id"]) if isinstance(doc, dict) else None
        return isinstance(entry, dict) and entry.get("success") is True and isinstance(entry.get("data"), dict)
    raise ValueError(ep)


def test_user_summaries(spark, folder):
    expected = []
    for r in table(folder, "api_responses"):
        if r["endpoint"] != "player_summary":
            continue
        if py_accept(r):
            p = json.loads(r["body"])["response"]["players"][0]
            expected.append((r["fetch_id"], typed(p, "steamid", "string"), typed(p, "personaname", "string"),
                             typed(p, "realname", "string"), typed(p, "profileurl", "string"),
                             typed(p, "loccountrycode", "string"), typed(p, "personastate", "bigint"),
                             typed(p, "communityvisibilitystate", "bigint"), typed(p, "timecreated", "bigint"),
                             typed(p, "lastlogoff", "bigint"), typed(p, "gameid", "string"),
                             typed(p, "gameextrainfo", "string")))
        else:
            expected.append((r["fetch_id"], r["requested_id"]) + (None,) * 10)
    same_rows(C.normalize_user_summaries(read_table(spark, folder, "api_responses")), expected)


def _items(items, fields):
    return [{n: typed(e, n, k) for n, k in fields} for e in items]


def test_owned_friends_recent_details(spark, folder):
    responses = read_table(spark, folder, "api_responses")
    owned, friends, recent, details = [], [], [], []
    for r in table(folder, "api_responses"):
        if not py_accept(r) or r["endpoint"] == "player_summary":
            continue
        doc = json.loads(r["body"])
        if r["endpoint"] == "owned_games":
            resp = doc["response"]
            owned.append((r["fetch_id"], r["requested_id"], resp["game_count"],
                          _items(resp["games"], [("appid", "bigint"), ("playtime_forever", "bigint")])))
        elif r["endpoint"] == "friend_list":
            friends.append((r["fetch_id"], r["requested_id"], _items(
                doc["friendslist"]["friends"],
                [("steamid", "string"), ("friend_since", "bigint"), ("relationship", "string")])))
        elif r["endpoint"] == "recent_games":
            resp = doc["response"]
            games = resp.get("games") if isinstance(resp.get("games"), list) else []
            recent.append((r["fetch_id"], r["requested_id"], resp["total_count"], _items(games, C.RECENT_GAME_FIELDS)))
        else:
            data = doc[r["requested_id"]]["data"]
            details.append((r["fetch_id"], typed(data, "steam_appid", "bigint"), typed(data, "name", "string"),
                            typed(data, "type", "string"), typed(data, "is_free", "boolean"),
                            typed(data, "header_image", "string"), typed(data, "detailed_description", "string")))
    same_rows(C.normalize_owned_games(responses), owned)
    same_rows(C.normalize_friend_lists(responses), friends)
    same_rows(C.normalize_recent_games(responses), recent)
    same_rows(C.normalize_app_details(responses), details)


def test_rejects_and_law(spark, folder):
    responses = read_table(spark, folder, "api_responses")
    expected = []
    for r in table(folder, "api_responses"):
        if r["endpoint"] not in C.QUARANTINED_ENDPOINTS or py_accept(r):
            continue
        body = r["body"]
        reason = "no_body" if not body else ("bad_json" if not load(body)[0] else "missing_field")
        expected.append((r["fetch_id"], r["endpoint"], r["requested_id"], r["http_status"], reason))
    rejects = C.crawl_response_rejects(responses)
    same_rows(rejects, expected)
    accepted = {
        "owned_games": C.normalize_owned_games(responses).count(),
        "friend_list": C.normalize_friend_lists(responses).count(),
        "recent_games": C.normalize_recent_games(responses).count(),
        "app_details": C.normalize_app_details(responses).count(),
    }
    for ep, n in accepted.items():
        total = responses.where(f"endpoint = '{ep}'").count()
        assert n + rejects.where(f"endpoint = '{ep}'").count() == total


def test_crawl_gaps(spark, folder):
    replies = {}
    for r in table(folder, "api_responses"):
        if r["endpoint"] in C.ACCOUNT_ENDPOINTS:
            replies.setdefault((r["requested_id"], r["endpoint"]), []).append(r)
    expected = []
    for user in {r["user_id"] for r in table(folder, "user_index")}:
        for ep in C.ACCOUNT_ENDPOINTS:
            got = replies.get((user, ep), [])
            if any(py_accept(r) for r in got):
                continue
            last = max(got, key=lambda r: (r["fetched_at"], r["fetch_id"]))["http_status"] if got else None
            expected.append((user, ep, len(got), last))
    same_rows(C.crawl_gaps(read_table(spark, folder, "api_responses"), read_table(spark, folder, "user_index")),
              expected)


def test_extract_profile_id(spark, folder):
    same_rows(C.profile_ids(read_table(spark, folder, "crawl_pages")), duck(folder, C.EXTRACT_PROFILE_ID_SQL))


class _Divs(HTMLParser):
    def __init__(self):
        super().__init__()
        self.found = None

    def handle_starttag(self, tag, attrs):
        if tag != "div" or self.found:
            return
        a = dict(attrs)
        tokens = (a.get("class") or "").split()
        m = re.search(r"(\d+)/(\d+)/(\d+)/(\d+)", a.get("data-economy-item") or "", re.ASCII)
        if "showcase_slot" in tokens and "item_showcase_item" in tokens and m:
            self.found = m.group(4)


def test_extract_showcase_id_matches_reference_sql(spark, folder):
    same_rows(C.showcase_ids(read_table(spark, folder, "crawl_pages")), duck(folder, C.EXTRACT_SHOWCASE_ID_SQL))


def test_extract_showcase_id(spark, folder):
    expected = []
    for r in table(folder, "crawl_pages"):
        p = _Divs()
        p.feed(r["html"])
        expected.append((r["page_id"], p.found))
    same_rows(C.showcase_ids(read_table(spark, folder, "crawl_pages")), expected)


def test_online_members_on_made_up_page(spark):
    # A made-up listing page: online, offline, in-game, numeric profile link, odd spacing.
    def member(cls, target, name):
        return (f'<div class="{cls}" onclick="top.location.href=\'{target}\'"><div class="pic"><div class="in">'
                f'<div class="name"><a href="{target}">{name}</a></div></div></div></div>')

    html = "<html><body>" + "".join([
        member("member_block online", f"{HOST}/id/alpha", "a"),
        member("member_block offline", f"{HOST}/id/beta", "b"),
        member("member_block  in-game ", f"{HOST}/id/gamma_1", "c"),
        member("member_block online", f"{HOST}/profiles/70000000000000001", "d"),
        member("member_block online", "https://elsewhere.example.test/id/delta", "e"),
    ]) + "<br></body></html>"
    assert online_profile_links(html, HOST) == [f"{HOST}/id/alpha", f"{HOST}/id/gamma_1"]
    pages = spark.createDataFrame([(1, f"{HOST}/games/x/members?p=1", html), (2, f"{HOST}/id/alpha", html)],
                                  "page_id bigint, url string, html string")
    assert rows(extract_online_profiles(pages, HOST)) == [(1, 1, f"{HOST}/id/alpha"), (1, 2, f"{HOST}/id/gamma_1")]


def test_discover_users_against_plain_python(spark, folder):
    pages = table(folder, "crawl_pages")
    members = []
    for p in sorted(pages, key=lambda p: p["page_id"]):
        if "/members?p=" in p["url"]:
            for pos, link in enumerate(online_profile_links(p["html"], HOST), start=1):
                members.append((p["page_id"], pos, link))
    by_url = {}
    for p in sorted(pages, key=lambda p: p["page_id"]):
        key = p["url"][:-1] if p["url"].endswith("/") else p["url"]
        if key not in by_url:
            m = re.search(r'"steamid":"([0-9]+)"', p["html"])
            by_url[key] = m.group(1) if m else None
    order = []
    for _, _, link in members:
        if link is None:
            continue
        uid = by_url.get(link[:-1] if link.endswith("/") else link)
        if uid is not None and uid not in order:
            order.append(uid)
    got = C.discover_users(read_table(spark, folder, "crawl_pages"), HOST)
    same_rows(got, [(i, u) for i, u in enumerate(order)])


def test_request_urls(spark, folder):
    same_rows(C.request_urls(read_table(spark, folder, "user_index"), "https://api.example.test/player/v2/?steamids="),
              duck(folder, C.REQUEST_URLS_SQL))


def test_rejects_and_gaps_match_reference_sql(spark, folder):
    responses, index = read_table(spark, folder, "api_responses"), read_table(spark, folder, "user_index")
    same_rows(C.crawl_response_rejects(responses), duck(folder, C.CRAWL_RESPONSE_REJECTS_SQL))
    same_rows(C.crawl_gaps(responses, index), duck(folder, C.CRAWL_GAPS_SQL))


def test_normalisers_match_reference_sql(spark, folder):
    responses = read_table(spark, folder, "api_responses")
    same_rows(C.normalize_user_summaries(responses), duck(folder, C.NORMALIZE_USER_SUMMARIES_SQL))
    same_rows(C.normalize_owned_games(responses), duck(folder, C.NORMALIZE_OWNED_GAMES_SQL))
    same_rows(C.normalize_friend_lists(responses), duck(folder, C.NORMALIZE_FRIEND_LISTS_SQL))
    same_rows(C.normalize_recent_games(responses), duck(folder, C.NORMALIZE_RECENT_GAMES_SQL))
    same_rows(C.normalize_app_details(responses), duck(folder, C.NORMALIZE_APP_DETAILS_SQL))


def test_online_members_against_a_flat_scan(spark, folder):
    """A second reading of the listing pages: scan member divs in order with regular
    expressions, then take the first anchor after each qualifying one."""
    expected = []
    onclick = re.compile(r"top\.location\.href='" + re.escape(HOST) + r"/id/[A-Za-z0-9_]+'")
    for p in table(folder, "crawl_pages"):
        if "/members?p=" not in p["url"]:
            continue
        position = 0
        for m in re.finditer(r"<div\b([^>]*)>", p["html"]):
            attrs = dict(re.findall(r'([\w-]+)\s*=\s*"([^"]*)"', m.group(1)) +
                         re.findall(r"([\w-]+)\s*=\s*'([^']*)'", m.group(1)))
            tokens = attrs.get("class", "").split()
            if not any("online" in t or "in-game" in t for t in tokens) or not onclick.search(attrs.get("onclick", "")):
                continue
            position += 1
            anchor = re.search(r'<a\b[^>]*href\s*=\s*"([^"]*)"', p["html"][m.end():])
            expected.append((p["page_id"], position, anchor.group(1) if anchor else None))
    same_rows(extract_online_profiles(read_table(spark, folder, "crawl_pages"), HOST), expected)
