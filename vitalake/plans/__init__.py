"""Multi-step runs: the daily run, replace re-runs, backfills and request replay."""
