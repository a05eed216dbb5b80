"""Brute-force reference for poll link discovery, using the standard library's JSON and HTML parsers."""

import json
from collections import Counter, defaultdict
from datetime import datetime, timedelta
from html.parser import HTMLParser

from tests.helpers import read_table_rows


class _AnchorParser(HTMLParser):
    def __init__(self):
        super().__init__()
        self.targets = []

    def handle_starttag(self, tag, attrs):
        href = next((value for name, value in attrs if name == "href"), None)
        if tag == "a" and href:
            self.targets.append(href)


def extract_hrefs(html: str | None) -> list[str]:
    parser = _AnchorParser()
    parser.feed(html or "")
    parser.close()
    return parser.targets


def _extract_feed_links(body: str | None) -> list[str]:
    try:
        entries = json.loads(body or "")
    except ValueError:
        return []
    urls = (
        [entry.get("url") for entry in entries if isinstance(entry, dict)]
        if isinstance(entries, list)
        else []
    )
    return [url for url in urls if isinstance(url, str) and url]


def _extract_page_links(html: str | None) -> set[str]:
    return {
        url
        for url in extract_hrefs(html)
        if url[:4] == "http" and url[-4:] in (".pdf", ".PDF")
    }


def _read_fetches(data_dir: str) -> list[dict]:
    """Return all fetches sorted by fetch time, with feeds before pages on ties."""
    feeds = [
        row
        | {
            "source": "538",
            "address": row["feed_url"],
            "urls": _extract_feed_links(row["body"]),
        }
        for row in read_table_rows(data_dir, "poll_feeds")
    ]
    pages = [
        row
        | {
            "source": "abrapel",
            "address": row["page_url"],
            "urls": _extract_page_links(row["html"]),
        }
        for row in read_table_rows(data_dir, "poll_pages")
    ]
    return sorted(feeds + pages, key=lambda fetch: fetch["fetched_at"])


def _group_fetches_by_url(data_dir: str) -> dict[str, list[dict]]:
    fetches_by_url = defaultdict(list)
    for fetch in _read_fetches(data_dir):
        for url in set(fetch["urls"]):
            fetches_by_url[url].append(fetch)
    return fetches_by_url


def _find_new_links(data_dir: str) -> dict[str, list[dict]]:
    queued_urls = {row["url"] for row in read_table_rows(data_dir, "poll_queue")}
    return {
        url: fetches
        for url, fetches in _group_fetches_by_url(data_dir).items()
        if url not in queued_urls
    }


def links_from_pages(data_dir: str) -> list[dict]:
    pages = read_table_rows(data_dir, "poll_pages")
    return [
        {"fetch_id": page["fetch_id"], "url": url, "source": "abrapel"}
        for page in pages
        for url in _extract_page_links(page["html"])
    ]


def discover_poll_links(data_dir: str) -> list[dict]:
    return read_table_rows(data_dir, "poll_queue") + [
        {
            "url": url,
            "source": min(fetch["source"] for fetch in fetches),
            "added_ts": 1793491200,
            "downloaded": 0,
        }
        for url, fetches in _find_new_links(data_dir).items()
    ]


def stream_poll_link_queue(data_dir: str) -> list[dict]:
    def get_epoch_seconds(fetch: dict) -> int:
        return (fetch["fetched_at"] - datetime(1970, 1, 1)) // timedelta(seconds=1)

    return read_table_rows(data_dir, "poll_queue") + [
        {
            "url": url,
            "source": first_fetch["source"],
            "added_ts": get_epoch_seconds(first_fetch),
            "downloaded": 0,
        }
        for url, (first_fetch, *_) in _find_new_links(data_dir).items()
    ]


def discovery_counts(data_dir: str) -> list[dict]:
    def get_run_key(fetch: dict) -> tuple:
        return (
            fetch["fetched_at"].replace(minute=0, second=0, microsecond=0),
            fetch["source"],
        )

    link_counts_by_run = defaultdict(list)
    for fetch in _read_fetches(data_dir):
        link_counts_by_run[get_run_key(fetch)].append(len(fetch["urls"]))
    added = Counter(
        get_run_key(fetches[0]) for fetches in _find_new_links(data_dir).values()
    )
    return [
        {
            "run_hour": hour,
            "source": source,
            "fetches": len(counts),
            "collected": sum(counts),
            "added": added[hour, source],
        }
        for (hour, source), counts in link_counts_by_run.items()
    ]


def poll_link_lifetimes(data_dir: str) -> list[dict]:
    last_nonempty_fetch_at = {
        fetch["address"]: fetch["fetched_at"]
        for fetch in _read_fetches(data_dir)
        if fetch["urls"]
    }
    downloaded_urls = {
        row["url"]
        for row in read_table_rows(data_dir, "poll_queue")
        if row["downloaded"] == 1
    }
    return [
        {
            "url": url,
            "first_seen": fetches[0]["fetched_at"],
            "last_seen": fetches[-1]["fetched_at"],
            "feed_fetches": sum(fetch["source"] == "538" for fetch in fetches),
            "page_fetches": sum(fetch["source"] == "abrapel" for fetch in fetches),
            "still_listed": any(
                fetch["fetched_at"] == last_nonempty_fetch_at[fetch["address"]]
                for fetch in fetches
            ),
            "downloaded": url in downloaded_urls,
        }
        for url, fetches in _group_fetches_by_url(data_dir).items()
    ]


def stream_links_in_both_sources(data_dir: str) -> list[dict]:
    matches = {
        url: [
            later["fetched_at"]
            for earlier in fetches
            for later in fetches
            if earlier["source"] != later["source"]
            and timedelta(0)
            <= later["fetched_at"] - earlier["fetched_at"]
            <= timedelta(hours=1)
        ]
        for url, fetches in _group_fetches_by_url(data_dir).items()
    }
    return [
        {"url": url, "confirmed_at": min(times)}
        for url, times in matches.items()
        if times
    ]
