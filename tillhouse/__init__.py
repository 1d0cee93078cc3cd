"""Tillhouse: a Spark pipeline that loads marketplace order data from CSV into Bronze, Silver and Gold layers."""

from tillhouse.plans.gold import rebuild_gold
from tillhouse.plans.incremental import refresh_gold
from tillhouse.plans.merge import merge_live
from tillhouse.plans.refresh import refresh
from tillhouse.plans.silver import rebuild_silver
from tillhouse.session import build_session
from tillhouse.sources.exports import Exports
from tillhouse.sources.lake import Lake

__all__ = [
    "Exports",
    "Lake",
    "build_session",
    "merge_live",
    "rebuild_gold",
    "rebuild_silver",
    "refresh",
    "refresh_gold",
]
