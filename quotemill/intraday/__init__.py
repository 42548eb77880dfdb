"""Batch analytics on intraday updates captured from the price board."""
