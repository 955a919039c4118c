"""Reliability: availability, incidents and root causes."""
