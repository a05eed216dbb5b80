"""Test batch runs of link discovery."""

from datetime import datetime

from tallyhouse.plans.discovery import discover_links
from tallyhouse.sinks.link_queue import LinkQueue

NOON = datetime(2026, 10, 1, 12)
SHARED = "https://a.example/1.pdf"
PAGE_ONLY = "https://a.example/2.PDF"


def test_discovery_creates_queue_and_is_idempotent(spark, table, tmp_path):
    bodies = [
        f'[{{"url": "{SHARED}"}}, {{}}, {{"url": "{SHARED}"}}]',
        '[{"url": "https://a.example/cut-off"}',
    ]
    feeds_df = table(
        "poll_feeds",
        [
            {"fetch_id": fetch_id, "fetched_at": NOON, "body": body}
            for fetch_id, body in enumerate(bodies)
        ],
    )
    pages_df = table(
        "poll_pages",
        [
            {
                "fetch_id": 0,
                "fetched_at": NOON,
                "html": f"<a href={SHARED}><a href={PAGE_ONLY}>",
            }
        ],
    )
    queue = LinkQueue(spark, str(tmp_path))
    for now, expected_added in ((100.9, 2), (200, 0)):
        report = discover_links(feeds_df, pages_df, queue, clock=lambda now=now: now)
        assert (report.collected, report.added) == (
            {"538": 2, "abrapel": 2},
            expected_added,
        )
        assert report.unreadable.select("source", "fetch_id").collect() == [("538", 1)]
        assert sorted(queue.read().collect()) == [
            (SHARED, "538", 100, 0),
            (PAGE_ONLY, "abrapel", 100, 0),
        ]
