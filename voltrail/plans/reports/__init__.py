"""Reports on metrics, alerts, temperature, reliability and energy."""
