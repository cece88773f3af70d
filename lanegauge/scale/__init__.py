"""Exact, distributed joins, ranks, quantiles and connected components that tolerate key skew."""
