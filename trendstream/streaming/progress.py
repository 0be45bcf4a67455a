"""Progress reports from the metrics that a stream observes while it runs.

A stream counts what it accepts with ``observe``; the counts arrive with the
progress event of each micro-batch.  No counts are stored for the reports.
"""

from __future__ import annotations

import threading

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQueryListener

# Names of observed metrics, both with one column per topic: what a micro-batch
# accepts, and what has been accepted so far.
ACCEPTED = "accepted"
TOTALS = "totals"


class ProgressReports(StreamingQueryListener):
    """Prints a line for every ``every_n``-th status that the next query called ``name`` accepts for a topic.

    A query that observes its totals goes on counting after a restart; one
    that does not counts from its start.
    """

    def __init__(self, spark: SparkSession, name: str, every_n: int = 100):
        self.name = name
        self.every_n = every_n
        self.run_id = None
        self.seen: dict[str, int] = {}
        self.ended = threading.Event()
        self.streams = spark.streams
        self.streams.addListener(self)

    def onQueryStarted(self, event) -> None:
        if event.name == self.name and self.run_id is None:
            self.run_id = event.runId

    def onQueryProgress(self, event) -> None:
        metrics = event.progress.observedMetrics
        if event.progress.runId != self.run_id or ACCEPTED not in metrics:
            return
        totals = metrics[TOTALS].asDict() if TOTALS in metrics else {}
        for topic, added in metrics[ACCEPTED].asDict().items():
            after = totals.get(topic) or self.seen.get(topic, 0) + added
            self.seen[topic] = after
            for passed in range((after - added) // self.every_n + 1, after // self.every_n + 1):
                print(f"{topic}: {passed * self.every_n} statuses accepted", flush=True)

    def onQueryIdle(self, event) -> None:
        pass

    def onQueryTerminated(self, event) -> None:
        if event.runId == self.run_id:
            self.ended.set()

    def wait(self, seconds: float = 30) -> None:
        """Wait for the last reports of a query that has ended, and stop listening."""
        self.ended.wait(seconds)
        self.streams.removeListener(self)
