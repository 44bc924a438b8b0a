"""Remaining useful life (RUL) analytics for engine fleets on Spark."""

from fleetlife.panel import FLEET, Panel

__all__ = ["FLEET", "Panel"]
