"""Output layouts of the KPI tables and restart-safe writers."""
