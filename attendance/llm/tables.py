"""Intermediate tables in the cluster's shared folder."""

from attendance.sources.storage import written

__all__ = ["written"]
