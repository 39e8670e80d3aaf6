"""Loading hourly archives into the event table, and reporting on it."""
