"""Composed builds of the unit values, weights, adjustments and tariff panels."""
