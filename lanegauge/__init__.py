"""Road-freight price index on Spark: ingestion, lane rates, market movements and bulletins."""

from lanegauge.rules import BulletinRules, IndexRules, IngestRules, OutlierRules
from lanegauge.session import build_session

__all__ = [
    "BulletinRules",
    "IndexRules",
    "IngestRules",
    "OutlierRules",
    "build_session",
]
