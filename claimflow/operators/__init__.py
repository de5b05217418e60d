"""Generic DataFrame -> DataFrame operators; keys and time columns are arguments."""

from claimflow.operators.asof import asof_lookup
from claimflow.operators.conform import conform
from claimflow.operators.routing import explode_routes, first_route, label, route, route_labels, write_routes
from claimflow.operators.sequence import global_row_number, prior_max
from claimflow.operators.versions import as_of, latest_per_key, with_validity

__all__ = [
    "as_of",
    "asof_lookup",
    "conform",
    "explode_routes",
    "first_route",
    "global_row_number",
    "label",
    "latest_per_key",
    "prior_max",
    "route",
    "route_labels",
    "with_validity",
    "write_routes",
]
