"""Validate and reconcile the outputs of an old and a new claims system on Spark."""

from twinledger.operators.pairing import PairSpec
from twinledger.session import build_session
from twinledger.sources.store import Store
from twinledger.sources.tables import Tables

__all__ = ["PairSpec", "Store", "Tables", "build_session"]
