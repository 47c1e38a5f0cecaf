"""Incrementally refresh derived tables (copies and indexes) from their source table's loads.

Each load of a derived table is tagged with a checkpoint: the number of the last source load it includes. Rows
and tag are published atomically, so an interrupted run never loses a change or applies it twice.
"""

from collections.abc import Callable
from dataclasses import replace

from pyspark.sql import DataFrame

from cvelake.plans.bronze import filter_by_ids
from cvelake.sources.warehouse import Table

_TAG_PREFIX = "upto-"


def refresh_incrementally(
    target: Table,
    source: Table,
    transform: Callable[[DataFrame], DataFrame],
    rebuild: bool = False,
) -> int:
    """Sync `target` with `transform(source)`, processing only changed CVEs. Return the number of rows produced.

    `transform` must process each CVE independently and may emit any number of rows per CVE. Appended CVEs are
    read from their loads and appended. Updated and deleted CVEs have all their previous rows removed. A full
    refresh happens on the first run, after either table is replaced, or if `rebuild` is set. Nothing is written
    if nothing has changed.
    """
    loads = source.folder.published()
    last_synced_load = _get_last_synced_load(target)
    latest_load = loads[-1].number if loads else 0
    # Pin the source so that loads published concurrently are left for the next run.
    source = replace(source, folder=replace(source.folder, until=latest_load))
    pending_loads = [load for load in loads if load.number > (last_synced_load or 0)]
    tag = f"{_TAG_PREFIX}{latest_load}"
    modes = {load.mode for load in pending_loads}
    if (
        rebuild
        or last_synced_load is None
        or last_synced_load > latest_load
        or "replace" in modes
    ):
        written = target.write(transform(source.read()), "replace", tag)
    elif "revise" in modes:
        changed_ids = source.ids_in(pending_loads).distinct()
        written = target.revise(
            transform(filter_by_ids(source.read(), changed_ids)), changed_ids, tag
        )
    elif pending_loads:
        written = target.write(
            transform(source.read_loads(pending_loads)), "append", tag
        )
    else:
        return 0
    return written.publish().count


def _get_last_synced_load(target: Table) -> int | None:
    """Return the last synced source load number, or None if `refresh_incrementally` was not the last writer."""
    loads = target.folder.published()
    return (
        int(loads[-1].tag.removeprefix(_TAG_PREFIX))
        if loads and loads[-1].tag.startswith(_TAG_PREFIX)
        else None
    )
