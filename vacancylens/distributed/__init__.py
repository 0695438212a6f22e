"""Joins, ordering, quantiles and connected components that stay exact under heavy key skew."""
