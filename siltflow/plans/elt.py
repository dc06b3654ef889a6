"""Main ELT entry point: runs ingestion, staging and marts in sequence."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import partial
from typing import Literal, get_args

from pyspark.sql import Row

from siltflow.operators.lookback import Lookback
from siltflow.operators.staging import StagingModel
from siltflow.plans.ingest import ingest
from siltflow.plans.marts import Mart, run_marts
from siltflow.plans.reports import Step, log, log_skipped_step
from siltflow.plans.resource import Resource, read_raw
from siltflow.plans.staging import StagingRowCounter, refresh_staging, run_staging
from siltflow.session import run_concurrently
from siltflow.sources.deliveries import Extract
from siltflow.sources.files import get_stored_size
from siltflow.storage.lake import LAYERS, Lake

Mode = Literal["merge", "incremental", "append"]
MODES = get_args(Mode)


@dataclass(frozen=True)
class Source:
    """The resource definition, staging model and optional extractor for one record type."""

    resource: Resource
    model: StagingModel
    extract: Extract | None = None


@dataclass(frozen=True)
class RunReport:
    """The ordered steps of a run, and each layer's resulting ``file_count`` and ``size_mib``."""

    steps: tuple[Step, ...]
    layers: tuple[Row, ...]


def run_elt(
    lake: Lake,
    sources: Sequence[Source],
    marts: Sequence[Mart],
    *,
    orgs: Sequence[str] | None = None,
    lookback_days: int = 7,
    as_of: datetime | str | None = None,
    skip_ingest: bool = False,
    mode: Mode = "merge",
) -> RunReport:
    """Ingest ``sources`` for ``orgs``, stage them and rebuild ``marts`` over the lookback window.

    ``merge`` mode deduplicates each record to its latest version. ``incremental`` produces the same
    rows, but stages only the loads since its last run. ``append`` keeps every ingested version.
    Each layer reads the persisted output of the previous one, and a failure aborts the run.
    """
    if mode not in MODES:
        raise ValueError(f"mode must be one of {MODES}, not {mode!r}")
    window = Lookback(lookback_days, as_of or datetime.now(UTC))

    steps: list[Step] = []
    for source in sources:
        if skip_ingest or source.extract is None:
            steps.append(log_skipped_step("raw", source.resource.name, "ingest is off"))
        else:
            steps += ingest(lake, source.resource, source.extract(orgs)).steps
    row_counter = StagingRowCounter(window)
    steps += run_concurrently(
        lake.spark,
        [partial(_stage_source, lake, source, mode, row_counter) for source in sources],
    )
    steps += run_marts(lake, marts, window, row_counter)
    return RunReport(
        tuple(steps), tuple(_measure_layer(lake, layer) for layer in LAYERS)
    )


def _stage_source(
    lake: Lake, source: Source, mode: Mode, tally: StagingRowCounter
) -> Step:
    if mode == "incremental":
        return refresh_staging(lake, source.model, source.resource).step
    merge_resource = None if mode == "append" else source.resource
    return run_staging(
        lake,
        source.model,
        read_raw(lake, source.resource.name),
        merge=merge_resource,
        tally=tally,
    )


def _measure_layer(lake: Lake, layer: str) -> Row:
    size = get_stored_size(lake.spark, lake.layer_folder(layer))
    log.info("%s: %d files, %.2f MiB", layer, *size)
    return Row(layer=layer, **size._asdict())
