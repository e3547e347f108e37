"""Registry of named queries for the CLI."""

from tillscope.plans import (
    cleaning,
    customers,
    deliveries,
    estimates,
    exploration,
    exports,
    marketing,
    quality,
    segments,
    snapshots,
    statistics,
    streams,
)
from tillscope.plans.inputs import Query

QUERY_MODULES = (
    exports,
    cleaning,
    quality,
    exploration,
    customers,
    segments,
    statistics,
    marketing,
    snapshots,
    deliveries,
    streams,
    estimates,
)

QUERIES: dict[str, Query] = {
    name: member
    for module in QUERY_MODULES
    for name, member in vars(module).items()
    if getattr(member, "is_query", False)
}
