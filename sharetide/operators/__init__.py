"""Analyses implemented as DataFrame transformations. Writing tables is handled by `sharetide.plans`."""
