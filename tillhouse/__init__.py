"""tillhouse: a retail sales warehouse on Spark, from CSV uploads to dimensional models."""

from tillhouse.functions.calendar import Calendar
from tillhouse.model import NORMALIZED, STANDALONE_STAR, STAR, Dimension
from tillhouse.plans.appends import append_rows
from tillhouse.plans.catalog import create_tables, run_sql
from tillhouse.plans.deliveries import (
    load_in_turn,
    load_new_lines,
    reload_dropped_lines,
)
from tillhouse.plans.ingest import ingest_export, ingest_folder, ingest_uploads
from tillhouse.plans.loads import Scope, run_load
from tillhouse.plans.settings import LoadSettings
from tillhouse.plans.staging import landed_lines
from tillhouse.session import build_session
from tillhouse.sources.uploads import read_upload_folder
from tillhouse.sources.warehouse import Warehouse

__all__ = [
    "NORMALIZED",
    "STANDALONE_STAR",
    "STAR",
    "Calendar",
    "Dimension",
    "LoadSettings",
    "Scope",
    "Warehouse",
    "append_rows",
    "build_session",
    "create_tables",
    "ingest_export",
    "ingest_folder",
    "ingest_uploads",
    "landed_lines",
    "load_in_turn",
    "load_new_lines",
    "read_upload_folder",
    "reload_dropped_lines",
    "run_load",
    "run_sql",
]
