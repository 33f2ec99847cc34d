"""Demand analytics for purchasing, production planning and the style catalogue."""
