"""Incremental ELT on PySpark: load paginated APIs and JSON into raw, staging and mart layers."""

from siltflow.operators.cursors import Cursor
from siltflow.operators.lookback import Lookback
from siltflow.operators.staging import StagedColumn, StagingModel
from siltflow.plans.elt import Source, run_elt
from siltflow.plans.resource import Resource
from siltflow.session import build_session
from siltflow.sources.client import RestApi
from siltflow.sources.deliveries import live_api, saved_pages, typed_records
from siltflow.storage.lake import Lake

__all__ = [
    "Cursor",
    "Lake",
    "Lookback",
    "Resource",
    "RestApi",
    "Source",
    "StagedColumn",
    "StagingModel",
    "build_session",
    "live_api",
    "run_elt",
    "saved_pages",
    "typed_records",
]
