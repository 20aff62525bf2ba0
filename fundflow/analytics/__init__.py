"""Redemption analytics on the fact data: per-fund time series and market-wide aggregates."""
