"""Readers for endpoint telemetry: tables, JSON lines and ZIP archives."""
