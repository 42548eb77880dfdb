"""Readers and writers: raw inputs, board JSON, CSV folders and the warehouse tables."""
