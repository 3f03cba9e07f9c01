"""Compact the incremental versions in a history folder and expire superseded versions."""

from __future__ import annotations

import logging
from datetime import timedelta

from pyspark.sql import DataFrame

from chaintally.errors import InputError
from chaintally.sources.inputs import Inputs

log = logging.getLogger(__name__)

RETENTION_HOURS = 168.0


def compact_history(
    inputs: Inputs, retention_hours: float = RETENTION_HOURS
) -> DataFrame:
    """Compact all versions of the history folder into one, without reading the ledger.

    Rows and watermarks are unchanged. Readers see the old versions until the compacted one is committed,
    so an interrupted run is safe to retry. A version expires ``retention_hours`` after its replacement
    is committed. This period should exceed the runtime of the longest job that reads the history.

    Nothing is deleted. Return the ``version`` and ``path`` of the expired folders still in storage.
    They are never read again and can be removed manually or by a lifecycle rule.
    """
    folder = inputs.history_folder
    if retention_hours < 0:
        raise InputError("the retention period cannot be negative")
    merged_count = folder.compact()
    folder.versions.expire(timedelta(hours=retention_hours))
    expired = folder.versions.expired_folders()
    log.info(
        "merged %d versions; %d expired ones can be removed", merged_count, len(expired)
    )
    return inputs.spark.createDataFrame(
        sorted(expired.items()), "version bigint, path string"
    )
