"""Storage layer: catalog tables with idempotent writes that are safe to retry after an interruption."""
