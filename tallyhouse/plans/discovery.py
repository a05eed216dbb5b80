"""Batch job for poll link discovery."""

import logging
import time
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_or, col, count_if, lit, when

from tallyhouse.polls.links import FEED_SOURCE, PAGE_SOURCE, union_fetches, sightings
from tallyhouse.polls.reports import count_collected_links
from tallyhouse.scratch import materialize
from tallyhouse.sinks.link_queue import LinkQueue, build_pending_entries

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class DiscoveryReport:
    """The number of links ``collected`` per source, the number ``added`` to the queue, and the ``unreadable`` fetches."""

    collected: dict[str, int]
    added: int
    unreadable: DataFrame


def discover_links(
    feeds: DataFrame,
    pages: DataFrame,
    queue: LinkQueue,
    clock: Callable[[], float] = time.time,
) -> DiscoveryReport:
    """Enqueue previously unseen links from saved fetches. The operation is idempotent.

    A link found in both sources is attributed to the feeds. ``clock`` returns the run timestamp in epoch seconds.
    """
    fetches = materialize(union_fetches(feeds, pages), "fetches")
    source = when(bool_or(col("source") == FEED_SOURCE), FEED_SOURCE).otherwise(
        PAGE_SOURCE
    )
    links = sightings(fetches).groupBy("url").agg(source.alias("source"))
    added_count = queue.insert_unseen(build_pending_entries(links, lit(int(clock()))))

    is_unreadable = ~col("readable")
    source_totals = (
        fetches.groupBy("source")
        .agg(count_collected_links(), count_if(is_unreadable))
        .collect()
    )
    for row in source_totals:
        log.info("Source %s: %d links collected, %d fetches unreadable.", *row)
    log.info("%d new links queued.", added_count)
    collected_by_source = {row.source: row.collected for row in source_totals}
    return DiscoveryReport(
        collected_by_source,
        added_count,
        fetches.filter(is_unreadable).drop("readable", "urls"),
    )
