"""Helpers shared by the streams."""

from __future__ import annotations


def run_available(stream_writer, checkpoint: str) -> None:
    """Process everything available in the source, then stop.

    Progress is kept in ``checkpoint``; rerunning resumes after the last
    committed micro-batch.
    """
    query = (stream_writer.option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
