"""Evaluation of rankings against held-out future collaborations."""
