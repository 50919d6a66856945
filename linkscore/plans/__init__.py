"""Utilities for distributed query plans: materialization, global ordering and group tiling."""
