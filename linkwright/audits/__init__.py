"""Read-only audit reports on CRM data, target tables and change feed deliveries."""
