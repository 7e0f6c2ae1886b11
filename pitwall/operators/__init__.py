"""Reusable DataFrame operators."""

from pitwall.operators.medians import grouped_lower_medians
from pitwall.operators.merge import BucketedTable, keep_latest, keep_newest_delivery
from pitwall.operators.ranking import rank_by, top_ranked
from pitwall.operators.versions import distinct_rows, first_versions, latest_delivery_per_group, latest_versions

__all__ = [
    "BucketedTable",
    "keep_latest",
    "keep_newest_delivery",
    "distinct_rows",
    "first_versions",
    "grouped_lower_medians",
    "latest_delivery_per_group",
    "latest_versions",
    "rank_by",
    "top_ranked",
]
