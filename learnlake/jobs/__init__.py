"""Warehouse jobs. All except the plain append are safe to rerun after an interruption."""
