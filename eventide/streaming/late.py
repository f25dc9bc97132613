"""How many rows running streams drop because their windows have closed."""

from __future__ import annotations

import logging
from collections import defaultdict

from pyspark.sql.streaming import StreamingQuery, StreamingQueryListener

log = logging.getLogger(__name__)


class LateRows(StreamingQueryListener):
    """Counts late rows per run; add it with ``spark.streams.addListener``.

    Spark adds up equal keys of a window before it looks at the watermark, so rows that a task read together
    for one window and key count once, and a row that is late for several windows counts for each.
    """

    def __init__(self) -> None:
        self.batches: dict[str, dict[int, int]] = defaultdict(dict)

    def onQueryStarted(self, event) -> None:
        """Nothing is late yet."""

    def onQueryIdle(self, event) -> None:
        """No rows came."""

    def onQueryTerminated(self, event) -> None:
        log.info("%s ended with %d late rows", event.runId, sum(self.batches[str(event.runId)].values()))

    def onQueryProgress(self, event) -> None:
        late = self._add(event.progress)
        if late:
            log.warning("%s dropped %d late rows in batch %d", event.progress.name or event.progress.runId, late, event.progress.batchId)

    def _add(self, progress) -> int:
        late = sum(state.numRowsDroppedByWatermark for state in progress.stateOperators)
        seen = self.batches[str(progress.runId)]
        seen[progress.batchId] = max(late, seen.get(progress.batchId, 0))
        return late

    def dropped(self, query: StreamingQuery) -> int:
        """Late rows of ``query`` since it was last started, with those whose event is still on its way."""
        for progress in query.recentProgress:
            self._add(progress)
        return sum(self.batches[str(query.runId)].values())
