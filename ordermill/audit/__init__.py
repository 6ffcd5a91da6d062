"""Read-only warehouse audits covering incoming data, rejected records and load results."""
