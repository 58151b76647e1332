"""Boundary-case tests for the standard reports, using small inputs and hand-calculated results."""
