"""Member listings on broken pages, made up for the tests."""

from __future__ import annotations

import time

from kestrel.operators.html_members import extract_online_profiles, online_profile_links

HOST = "https://community.example.test"
MEMBER = f"<div class='online' onclick=\"top.location.href='{HOST}/id/x'\">"
LISTED = MEMBER + "<div><div><div><span><a href='/id/x'>x</a></span></div></div></div></div>"


def test_markup_around_members_changes_nothing():
    for noise in ("<![foo]>", "<![if !x]>", "<!>", "<?x>", "</p></span>", "&#" + "9" * 5000 + ";", "<br/><img>", "<![CDATA[x]]>"):
        assert online_profile_links(noise + LISTED + noise + LISTED, HOST) == ["/id/x", "/id/x"], noise
    assert online_profile_links(LISTED + MEMBER + "<div></div>" + LISTED, HOST) == ["/id/x", None, "/id/x"]


def test_what_never_closes_swallows_the_rest():
    for opened in ("<a href='", "<!-- ", "<a ", "</div ", "<![x "):
        assert online_profile_links(LISTED + opened + LISTED.replace(">", ""), HOST) == ["/id/x"], opened


def test_time_grows_in_proportion_to_the_page():
    for part in ("<a <b ", "<div>", MEMBER, "<!-- ", "<div></p>", "<![x "):
        start = time.perf_counter()
        online_profile_links(part * (1_000_000 // len(part)), HOST)
        assert time.perf_counter() - start < 15, part


def test_a_broken_page_ends_no_job(spark):
    pages = spark.createDataFrame([(1, "u/members?p=1", "<![foo]>" + LISTED), (2, "u/members?p=2", "<a " * 300_000)], "page_id bigint, url string, html string")
    assert [tuple(r) for r in extract_online_profiles(pages, HOST).collect()] == [(1, 1, "/id/x")]
